"""Tests for streaming jobs under restarts, crashes and out-of-order delivery, on synthetic data."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from backhaul.jobs import load_result_sql
from backhaul.plans.publishing.snapshot import read_snapshot
from backhaul.sources.tables import stream_table
from backhaul.sources.versioned import IncrementalTable
from backhaul.streaming.batches import (
    PAIR_DECISIONS,
    UPLOAD_BURSTS,
    stream_pair_wait,
    stream_upload_bursts,
)
from backhaul.streaming.ledger import Ledger
from backhaul.streaming.notices import stream_dedupe_notices
from backhaul.streaming.orders import stream_match_returns, stream_order_return_status
from backhaul.streaming.quality import stream_feed_quality_windows
from backhaul.streaming.ready_batches import BATCH_RECORDS, stream_publish_ready_batches
from backhaul.streaming.refresh import start_landing_refresh, stream_refresh_on_arrival
from backhaul.streaming.runner import await_termination
from backhaul.streaming.runs import stream_run_alerts, stream_run_status
from tests.helpers import assert_matches_sql, to_multiset
from tests.tables import make_edge_case_tables, append_input_tables, split_at_random

NOON = datetime(2024, 5, 1, 12)

NON_FINALIZING_JOBS = [
    stream_dedupe_notices,
    stream_run_alerts,
    stream_run_status,
    stream_order_return_status,
    stream_match_returns,
]
TIME_FINALIZED_JOBS = [
    stream_pair_wait,
    stream_upload_bursts,
    stream_feed_quality_windows,
]


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_feed_files_input(*files: tuple[int, str, float]) -> dict[str, list[tuple]]:
    rows = [
        (
            int(seconds) * 100 + n,
            batch_id,
            feed,
            "bucket",
            f"{feed}_{n}.csv",
            at(seconds),
            10,
        )
        for n, (batch_id, feed, seconds) in enumerate(files)
    ]
    return {"feed_files": rows}


def run_and_crash_before_checkpoint(job, *args, **kwargs) -> None:
    """Run a job and inject a failure after a micro-batch is written but before it is checkpointed."""
    original_apply = IncrementalTable.apply

    def apply_then_fail(*apply_args, **apply_kwargs):
        original_apply(*apply_args, **apply_kwargs)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(IncrementalTable, "apply", apply_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(*args, **kwargs)


@pytest.mark.parametrize("job", NON_FINALIZING_JOBS)
def test_result_is_unaffected_by_arrival_order_crashes_and_restarts(
    spark, tmp_path, out, job
):
    tables = make_edge_case_tables(seed=2)
    data_dir = append_input_tables(tmp_path, {"feed_files": tables.pop("feed_files")})
    first_load, second_load, third_load = split_at_random(tables, parts=3)

    job(spark, append_input_tables(tmp_path, first_load), out)
    run_and_crash_before_checkpoint(
        job, spark, append_input_tables(tmp_path, second_load), out
    )
    job(spark, append_input_tables(tmp_path, third_load), out)
    output_files = set(Path(out).rglob("*.parquet"))

    assert_matches_sql(job(spark, data_dir, out), data_dir, load_result_sql(job))
    assert set(Path(out).rglob("*.parquet")) == output_files


@pytest.mark.parametrize("job", TIME_FINALIZED_JOBS)
def test_late_rows_are_included_until_window_is_finalized(spark, tmp_path, out, job):
    cutoff = datetime(2024, 10, 1, 0, 2, 30)
    tables = make_edge_case_tables(seed=2)
    timestamp_indices = {"order_feed": 2, "return_feed": 2, "feed_files": 5}
    through_cutoff = {
        name: [r for r in tables[name] if r[i] <= cutoff]
        for name, i in timestamp_indices.items()
    }
    after_cutoff = {
        name: [r for r in tables[name] if r[i] > cutoff]
        for name, i in timestamp_indices.items()
    }
    first_load, last_load = split_at_random(after_cutoff, parts=2)

    assert job(
        spark, append_input_tables(tmp_path, first_load), out, datetime(2024, 1, 1)
    ).isEmpty()
    partial_result = to_multiset(
        job(spark, append_input_tables(tmp_path, through_cutoff), out, cutoff)
    )
    final_df = job(spark, append_input_tables(tmp_path, last_load), out)

    assert_matches_sql(final_df, str(tmp_path), load_result_sql(job))
    assert partial_result and partial_result < to_multiset(final_df)


def test_pending_batches_persist_across_restarts_and_are_finalized_once(
    spark, tmp_path, out
):
    def run_pair_wait(cutoff_seconds, *files):
        df = stream_pair_wait(
            spark,
            append_input_tables(tmp_path, make_feed_files_input(*files)),
            out,
            at(cutoff_seconds),
        )
        return sorted(to_multiset(df, "batch_id", "feeds", "status").elements())

    assert (
        run_pair_wait(100, (1, "orders", 0), (2, "returns", 0), (3, "orders", 0)) == []
    )
    second_load = make_feed_files_input(
        (1, "returns", 150), (2, "orders", 151), (3, "orders", 140)
    )
    run_and_crash_before_checkpoint(
        stream_pair_wait,
        spark,
        append_input_tables(tmp_path, second_load),
        out,
        at(180),
    )
    initial_decisions = [
        (1, "both", "ready"),
        (2, "returns", "timed_out"),
        (3, "orders", "timed_out"),
    ]
    assert run_pair_wait(180) == initial_decisions

    reuploads = [(1, "orders", 9000), (3, "orders", 9000), (3, "returns", 9001)]
    later_decisions = [(2, "orders", "timed_out"), (3, "returns", "timed_out")]
    assert run_pair_wait(10_000, *reuploads) == sorted(
        initial_decisions + later_decisions
    )


@pytest.mark.parametrize("job", [*TIME_FINALIZED_JOBS, stream_publish_ready_batches])
def test_reruns_with_out_of_order_rows_match_full_recompute(spark, tmp_path, out, job):
    tables = make_edge_case_tables(seed=3)
    if job is stream_publish_ready_batches:
        append_input_tables(
            tmp_path, {name: tables.pop(name) for name in ("order_feed", "return_feed")}
        )
    first_load, second_load, third_load = split_at_random(tables, parts=3)

    job(spark, append_input_tables(tmp_path, first_load), out)
    run_and_crash_before_checkpoint(
        job, spark, append_input_tables(tmp_path, second_load), out
    )
    job(spark, append_input_tables(tmp_path, third_load), out)
    output_files = set(Path(out).rglob("*.parquet"))

    assert_matches_sql(
        job(spark, str(tmp_path), out), str(tmp_path), load_result_sql(job)
    )
    assert set(Path(out).rglob("*.parquet")) == output_files


def test_row_behind_watermark_corrects_only_affected_result(spark, tmp_path, out):
    on_time_files = make_feed_files_input((1, "orders", 0), (2, "orders", 1))
    stream_pair_wait(spark, append_input_tables(tmp_path, on_time_files), out, at(1000))
    late_files = make_feed_files_input((1, "returns", 5), (2, "orders", 6))
    decisions_df = stream_pair_wait(
        spark, append_input_tables(tmp_path, late_files), out, at(2000)
    )

    assert to_multiset(decisions_df, "batch_id", "status") == to_multiset(
        [(1, "ready"), (2, "timed_out")]
    )
    entries_df = Ledger(spark, out, PAIR_DECISIONS).entries.read()
    assert to_multiset(entries_df, "batch_id", "status", "change") == to_multiset(
        [
            (1, "timed_out", 1),
            (2, "timed_out", 1),
            (1, "timed_out", -1),
            (1, "ready", 1),
        ]
    )


def test_running_query_finalizes_bursts_as_event_time_advances_and_includes_late_rows(
    spark, tmp_path, out
):
    data_dir = append_input_tables(
        tmp_path, make_feed_files_input((1, "orders", 0), (1, "returns", 150))
    )
    ledger = Ledger(spark, out, UPLOAD_BURSTS)
    files_df = stream_table(spark, data_dir, "feed_files")
    query = ledger.start(
        files_df, max_delay=timedelta(minutes=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert ledger.settled().isEmpty()
        append_input_tables(tmp_path, make_feed_files_input((2, "orders", 400)))
        query.processAllAvailable()
        assert to_multiset(ledger.settled().drop("revision")) == to_multiset(
            [(1, at(0), at(150), 1, 1, 20)]
        )
        append_input_tables(tmp_path, make_feed_files_input((1, "orders", -150)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(ledger.results()) == to_multiset(
        [(1, at(-150), at(150), 2, 1, 30), (2, at(400), at(400), 1, 0, 10)]
    )


def test_batch_records_identify_both_files_or_missing_feed(spark, tmp_path, out):
    files = make_feed_files_input(
        (1, "orders", 0), (1, "returns", 9), (2, "returns", 0), (2, "orders", 151)
    )
    lines = {"order_feed": [(0, 1, NOON, "A", "C", "P", None)]}
    stream_publish_ready_batches(
        spark, append_input_tables(tmp_path, files | lines), out
    )
    later_files = make_feed_files_input((1, "orders", 900), (3, "orders", 900))
    stream_publish_ready_batches(spark, append_input_tables(tmp_path, later_files), out)

    records_df = Ledger(spark, out, BATCH_RECORDS).results()
    columns = [
        "batch_id",
        "severity",
        "missing_feed",
        "orders.object_key",
        "returns.object_key",
    ]
    assert to_multiset(records_df, *columns) == to_multiset(
        [
            (1, None, None, "orders_0.csv", "returns_1.csv"),
            (2, "High", "orders", None, None),
            (3, "High", "returns", None, None),
        ]
    )
    stored_df = IncrementalTable(spark, out, "batch_rows").read()
    assert to_multiset(stored_df, "batch_id", "order_id") == to_multiset([(1, "A")])


def test_empty_latest_orders_file_returns_no_rows_and_preserves_snapshot(
    spark, tmp_path, out
):
    lines = {"order_feed": [(0, 1, NOON, "A", "C", "P", None)]}
    data_dir = append_input_tables(
        tmp_path, make_feed_files_input((1, "orders", 0), (1, "returns", 0)) | lines
    )
    assert stream_refresh_on_arrival(spark, data_dir, out).count() == 1
    append_input_tables(tmp_path, make_feed_files_input((2, "orders", 60)))
    assert stream_refresh_on_arrival(spark, data_dir, out).isEmpty()
    assert read_snapshot(spark, out).count() == 1


def test_landing_zone_stream_reads_only_file_metadata(spark, tmp_path, out, capsys):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "orders_1.csv").write_text("Order ID\n")
    query = start_landing_refresh(spark, str(tmp_path), out)
    await_termination(query)
    query.explain()
    assert (
        "struct<path:string,modificationTime:timestamp,length:bigint>"
        in capsys.readouterr().out
    )
