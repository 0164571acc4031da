"""Tests for persisted job outputs and how reruns affect them."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS
from backhaul.jobs import load_result_sql
from backhaul.operators.lines import landed_before
from backhaul.operators.snapshot import (
    TIMESTAMP_COLUMN,
    build_snapshot_from_lines,
    with_snake_case_names,
)
from backhaul.plans.history.changes import get_changes_since, diff_snapshots
from backhaul.plans.history.current_orders import (
    current_orders_table,
    lines_without_id,
    upsert_current_orders,
    upsert_orders,
)
from backhaul.plans.publishing.late_rows import (
    merge_lines,
    merged_snapshot,
    read_pending_returns,
)
from backhaul.plans.publishing.many_pairs import (
    backfill_batch_snapshots,
    launch_requested_runs,
)
from backhaul.plans.publishing.monthly import get_monthly_store, publish_months
from backhaul.plans.quality.gates import quarantine_incomplete_rows, strict_date_gate
from backhaul.plans.runs.alerts import run_status_alerts, workflow_notifications
from backhaul.sources.catalog import TableName
from backhaul.sources.tables import read_feeds, read_table
from backhaul.sources.versioned import VersionedTable
from tests.helpers import query_duckdb, assert_matches_sql, to_multiset
from tests.tables import make_edge_case_tables, split_at_random


@pytest.fixture
def stored(spark, out):
    return lambda *names: VersionedTable(spark, out, *names).read()


@pytest.fixture(scope="module")
def loads():
    """Randomly split the ``awkward_dir`` rows into three loads, ignoring arrival order."""
    return split_at_random(make_edge_case_tables(seed=1), parts=3, seed=5)


def test_stores_runs_by_request_and_rejected_requests_separately(
    spark, awkward_dir, out, stored
):
    report_df = launch_requested_runs(spark, awkward_dir, out)
    written = to_multiset(
        report_df.filter("outcome = 'written'"), "request_id", "joined_rows"
    )
    rejected = to_multiset(
        report_df.filter("status_code = 400"), "request_id", "missing_fields"
    )
    assert written and rejected
    assert to_multiset(stored("run_snapshots").groupBy("request_id").count()) == written
    assert (
        to_multiset(stored("rejected_requests"), "request_id", "missing_fields")
        == rejected
    )


def test_backfill_is_idempotent(spark, awkward_dir, out, stored):
    first_result = to_multiset(
        backfill_batch_snapshots(spark, awkward_dir, out).drop(TIMESTAMP_COLUMN)
    )
    backfill_batch_snapshots(spark, awkward_dir, out)
    assert to_multiset(stored("batch_snapshots").drop(TIMESTAMP_COLUMN)) == first_result


def test_upsert_is_order_independent_idempotent_and_atomic(
    spark, table, loads, awkward_dir, out
):
    for load_index in (2, 0, 2, 1):
        upsert_orders(table("order_feed", loads[load_index]["order_feed"]), out)
    failing_df = read_table(spark, awkward_dir, "order_feed").withColumn(
        "customer_id",
        F.when(F.col("line_no") > 0, F.raise_error("stopped")).cast("string"),
    )
    with pytest.raises(Exception, match="stopped"):
        upsert_orders(failing_df, out)

    current_df = current_orders_table(spark, out).read()
    current_df = current_df.select(
        *ORDERS.columns, "file_id", "landed_at", "first_landed_at"
    )
    assert_matches_sql(current_df, awkward_dir, load_result_sql(upsert_current_orders))
    null_id_rows = query_duckdb(
        awkward_dir, "SELECT file_id, line_no FROM order_lines WHERE order_id IS NULL"
    )
    assert to_multiset(
        lines_without_id(spark, out).read(), "file_id", "line_no"
    ) == to_multiset(null_id_rows)


def test_incremental_merge_matches_full_rebuild_and_is_idempotent(
    spark, table, loads, awkward_dir, out
):
    def merge_load(load):
        merge_lines(*[table(feed.table, load[feed.table]) for feed in FEEDS], out)

    for load in loads:
        merge_load(load)
    before_replay = to_multiset(merged_snapshot(spark, out))
    merge_load(loads[-1])

    assert to_multiset(merged_snapshot(spark, out)) == before_replay
    rebuilt = query_duckdb(awkward_dir, "SELECT * FROM snapshot")
    assert to_multiset(merged_snapshot(spark, out).drop("revised")) == to_multiset(
        rebuilt
    )
    orphans_sql = """SELECT file_id, line_no FROM return_lines ANTI JOIN order_lines USING (order_id)
                 WHERE order_id IS NOT NULL"""
    assert to_multiset(
        read_pending_returns(spark, out), "file_id", "line_no"
    ) == to_multiset(query_duckdb(awkward_dir, orphans_sql))


def test_merge_writes_only_affected_orders(table, out, stored):
    landed_at = datetime(2024, 1, 1)
    orders = [(1, n, landed_at, f"A{n}", "C", "P", None) for n in range(50)]
    merge_lines(table("order_feed", orders), table("return_feed", []), out)
    merge_lines(
        table("order_feed", []),
        table("return_feed", [(2, 1, landed_at, "A7", "x", None)]),
        out,
    )
    written = to_multiset(
        stored("merged_snapshot"), "feed", "order_id", "return_reason"
    )
    assert written == to_multiset([("orders", "A7", "x"), ("returns", "A7", "x")])


def test_monthly_update_does_not_rewrite_unchanged_partitions(spark, table, out):
    initial_time = datetime(2024, 3, 1)
    update_time = datetime(2024, 4, 1)
    orders = [(1, n, initial_time, f"A{n}", "C", "P", f"2024-0{n}-15") for n in (1, 2)]
    name = TableName("default", "by_month")
    publish_months(
        table("order_feed", orders), table("return_feed", []), out, table=name
    )
    store = get_monthly_store(spark, out)
    january_dir = Path(store.folders()["2024-01"].removeprefix("file:"))
    original_mtimes = {path: path.stat().st_mtime_ns for path in january_dir.iterdir()}

    orders = table("order_feed", [*orders, (2, 1, update_time, "B", "C", "P", "soon")])
    returns = table("return_feed", [(3, 1, update_time, "A2", "Torn", None)])
    assert publish_months(orders, returns, out, update_time, name) == [
        "2024-02",
        "unknown",
    ]
    assert publish_months(orders, returns, out, since=date(2024, 5, 1)) == []

    assert store.folders()["2024-01"].endswith(str(january_dir))
    assert {
        path: path.stat().st_mtime_ns for path in january_dir.iterdir()
    } == original_mtimes
    assert to_multiset(
        store.read(), "order_month", "order_id", "Return Reason"
    ) == to_multiset(
        [("2024-01", "A1", None), ("2024-02", "A2", "Torn"), ("unknown", "B", None)]
    )
    assert to_multiset(spark.table(str(name))) == to_multiset(store.read())


@pytest.mark.parametrize(
    "cutoff", [date(2024, 1, 1), date(2024, 10, 1), date(2026, 1, 1)]
)
def test_changes_since_cutoff_match_full_snapshot_diff(spark, awkward_dir, cutoff):
    feeds = read_feeds(spark, awkward_dir)
    previous_df = build_snapshot_from_lines(
        *[df.filter(landed_before(cutoff)) for df in feeds]
    )
    diff_df = with_snake_case_names(
        diff_snapshots(previous_df, build_snapshot_from_lines(*feeds))
    )
    assert to_multiset(get_changes_since(*feeds, cutoff)) == to_multiset(
        diff_df.drop("order_source")
    )


def test_every_row_is_either_valid_or_quarantined_unchanged(
    spark, awkward_dir, out, stored
):
    quarantine_incomplete_rows(spark, awkward_dir, out)
    for feed in FEEDS:
        rejected = to_multiset(stored(feed.name, "quarantine").drop("missing_fields"))
        input_rows = to_multiset(read_table(spark, awkward_dir, feed.table))
        assert (
            rejected
            and to_multiset(stored(feed.name, "valid")) + rejected == input_rows
        )


def test_date_validation_accepts_or_rejects_entire_files(
    spark, awkward_dir, out, stored
):
    report = strict_date_gate(spark, awkward_dir, out).collect()
    for feed in FEEDS:
        rejected_file_ids = {
            row.file_id for row in report if row.feed == feed.name and not row.accepted
        }
        lines = read_table(spark, awkward_dir, feed.table).collect()
        accepted_rows = [
            (*line[:-1], date.fromisoformat(line[-1]) if line[-1] else None)
            for line in lines
            if line.file_id not in rejected_file_ids
        ]
        assert rejected_file_ids and accepted_rows
        assert to_multiset(stored(feed.name, "accepted")) == to_multiset(accepted_rows)
        assert to_multiset(stored(feed.name, "refused")) == to_multiset(
            [x for x in lines if x.file_id in rejected_file_ids]
        )


def read_outcome_partition(spark, out: str, table_name: str, outcome: str):
    folder = VersionedTable(spark, out, table_name).current().path
    return spark.read.parquet(f"{folder}/outcome={outcome}")


def test_partitions_alerts_by_outcome_and_quarantines_polls_without_run(
    spark, awkward_dir, out, stored
):
    alerts_df = run_status_alerts(spark, awkward_dir, out)
    for outcome in ("success", "failure"):
        expected = to_multiset(alerts_df.filter(F.col("outcome") == outcome), "run_id")
        assert (
            to_multiset(
                read_outcome_partition(spark, out, "run_alerts", outcome), "run_id"
            )
            == expected
        )
    polls_without_run = query_duckdb(
        awkward_dir, "SELECT * FROM run_polls ANTI JOIN polls USING (poll_id)"
    )
    assert to_multiset(stored("polls_without_run")) == to_multiset(polls_without_run)


def test_notification_payloads_include_request_and_preserve_nulls(
    spark, awkward_dir, out
):
    workflow_notifications(spark, awkward_dir, out)
    requests_df = read_table(spark, awkward_dir, "run_requests")

    def format_timestamp(timestamp):
        return timestamp.isoformat(timespec="microseconds") + "Z"

    requests_by_id = {
        request.request_id: request.asDict()
        | {"requested_at": format_timestamp(request.requested_at)}
        for request in requests_df.collect()
    }

    def build_base_payload(row):
        default_input = dict.fromkeys(requests_df.columns) | {
            "request_id": row.request_id
        }
        return {
            "message": row.message,
            "input": requests_by_id.get(row.request_id, default_input),
        }

    for row in read_outcome_partition(spark, out, "notifications", "success").collect():
        assert json.loads(row.payload) == build_base_payload(row)
    for row in read_outcome_partition(spark, out, "notifications", "failure").collect():
        assert json.loads(row.payload) == build_base_payload(row) | {
            "error_details": row.error_text,
            "glue_status": row.job_state,
            "timestamp": format_timestamp(row.notified_at),
            "failed_files": {"orders": row.key_orders, "returns": row.key_returns},
        }
