"""End-to-end tests for each way of publishing a snapshot from CSV files. All rows are synthetic."""

import logging
import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from backhaul.errors import HeaderError, MissingFeedError, NoDataError
from backhaul.operators.snapshot import TIMESTAMP_COLUMN, build_snapshot
from backhaul.plans.publishing.newest import (
    read_last_run,
    publish_newest_landed,
    run_log,
)
from backhaul.plans.publishing.snapshot import (
    publish_csv_feeds,
    read_snapshot,
    get_snapshot_store,
)
from backhaul.plans.serving.sql_access import query_snapshot_sql
from backhaul.session import run_concurrently
from backhaul.sources.catalog import TableName
from backhaul.sources.formats import read_csv
from backhaul.streaming.refresh import start_landing_refresh
from backhaul.streaming.runner import await_termination
from tests.helpers import query_duckdb, to_multiset

ORDERS_HEADER = "Order ID,Customer ID,Product ID,Order Date\n"
RETURNS_HEADER = "Order ID,Return Reason,Return Date\n"
SINGLE_ORDER_CSV = ORDERS_HEADER + "A,C1,P1,2024-01-01\n"
SINGLE_RETURN_CSV = RETURNS_HEADER + "A,Torn,2024-01-05\n"


@pytest.fixture
def csv_files(tmp_path_factory):
    def write_files(*contents):
        csv_dir = tmp_path_factory.mktemp("csv")
        for index, content in enumerate(contents):
            (csv_dir / f"{index}.csv").write_text(content)
        return [str(csv_dir / f"{index}.csv") for index in range(len(contents))]

    return write_files


@pytest.fixture
def publish(spark, csv_files, out):
    return lambda *contents, **options: publish_csv_feeds(
        spark, *csv_files(*contents), out, **options
    )


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def write_landing_file(
    landing_dir: Path, relative_path: str, content: str, at: int
) -> None:
    path = landing_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    os.utime(path, (at, at))


def test_snapshot_left_joins_orders_to_returns(spark, publish):
    orders = "none,C,P,2024-01-01\ntwice,C,P,2024-01-02\ntwice,C,P,2024-01-02\n"
    orders += "blank,C,,2024-2-3\n,C,P,\n007,C,P,\n"
    returns = (
        "twice,a,2024-02-01\ntwice,b,2024-02-02\nblank,,\n,no id,\n7,zeros,\nlost,x,\n"
    )
    started_at = datetime.now()
    publish(
        ORDERS_HEADER + orders,
        RETURNS_HEADER + returns,
        table=TableName("shop", "joined"),
    )

    snapshot_df = spark.table("shop.joined")
    assert snapshot_df.dtypes == [
        ("order_id", "string"),
        ("Customer ID", "string"),
        ("Product ID", "string"),
        ("order_date", "date"),
        ("order_source", "string"),
        ("Return Reason", "string"),
        ("return_date", "date"),
        ("return_source", "string"),
        ("processing_timestamp", "timestamp"),
    ]
    assert to_multiset(
        snapshot_df, "order_id", "order_date", "return_date", "return_source"
    ) == to_multiset(
        [
            ("none", date(2024, 1, 1), None, None),
            *[
                ("twice", date(2024, 1, 2), date(2024, 2, day), "returns")
                for day in (1, 1, 2, 2)
            ],
            ("blank", None, None, "returns"),
            (None, None, None, None),
            ("007", None, None, None),
        ]
    )
    ((processed_at,),) = to_multiset(snapshot_df, TIMESTAMP_COLUMN)
    assert started_at <= processed_at <= datetime.now()


def test_publish_preserves_all_rows_for_hot_keys(spark, publish, out):
    orders = (
        "PENDING,C,P,\n,C,P,\n" * 60_000 + 'no receipt,"two\nlines",P,\nplain,C,P,\n'
    )
    returns = "no receipt,x,\n" * 60_000 + "PENDING,x,\n" * 2
    publish(ORDERS_HEADER + orders, RETURNS_HEADER + returns)
    assert to_multiset(
        read_snapshot(spark, out).groupBy("order_id", "Customer ID").count()
    ) == to_multiset(
        [
            ("PENDING", "C", 120_000),
            (None, "C", 60_000),
            ("no receipt", "two\nlines", 60_000),
            ("plain", "C", 1),
        ]
    )


def test_processing_timestamp_can_be_overridden(spark, csv_files):
    feed_dfs = [
        read_csv(spark, path) for path in csv_files(SINGLE_ORDER_CSV, SINGLE_RETURN_CSV)
    ]
    assert build_snapshot(*feed_dfs, at=datetime(2024, 5, 6)).first()[
        TIMESTAMP_COLUMN
    ] == datetime(2024, 5, 6)


def test_extra_column_types_are_inferred_and_product_id_is_optional(
    spark, publish, out
):
    orders = "Order Date,Qty.,Order ID,Customer ID\n2024-01-01,3,001,002\n"
    publish(
        orders, "Refund,Order ID,Return Reason,Return Date\n1.5,001,Torn,2024-01-05\n"
    )
    row = read_snapshot(spark, out).first().asDict()
    assert "Product ID" not in row
    assert [row[name] for name in ("order_id", "Customer ID", "Qty.", "Refund")] == [
        "001",
        "002",
        3,
        1.5,
    ]


def test_unnamed_columns_from_spreadsheet_exports_are_accepted(spark, publish, out):
    publish("Order ID,Customer ID,Order Date,,\nA,C1,2024-01-01,,\n", SINGLE_RETURN_CSV)
    assert to_multiset(
        read_snapshot(spark, out), "Customer ID", "Return Reason"
    ) == to_multiset([("C1", "Torn")])


@pytest.mark.parametrize(
    ("orders", "returns", "message"),
    [
        (
            "order id,Product ID,Order Date\n",
            "Order ID\n",
            "in orders: Customer ID, Order ID$",
        ),
        (
            SINGLE_ORDER_CSV,
            "Order ID, Return Date,Return Reason\n",
            "in returns: Return Date$",
        ),
        ("", SINGLE_RETURN_CSV, "in orders: Customer ID, Order Date, Order ID$"),
        (
            "Note," + ORDERS_HEADER,
            "note," + RETURNS_HEADER,
            "twice in the snapshot: Note, note$",
        ),
        (
            "order_source," + ORDERS_HEADER,
            SINGLE_RETURN_CSV,
            "twice in the snapshot: order_source$",
        ),
    ],
)
def test_invalid_headers_are_logged_and_fail_before_any_write(
    publish, out, caplog, orders, returns, message
):
    with pytest.raises(HeaderError, match=message):
        publish(orders, returns)
    assert not Path(out).exists()
    assert caplog.records[-1].levelno == logging.ERROR


def test_invalid_header_fails_before_either_feed_is_scanned(publish, monkeypatch):
    for reader_name in ("read_csv", "read_csv_with_sample"):
        monkeypatch.delattr(f"backhaul.plans.publishing.snapshot.{reader_name}")
    with pytest.raises(HeaderError, match="in returns"):
        publish(SINGLE_ORDER_CSV, "Order ID\nA\n")


def test_concurrent_publishes_leave_rows_from_exactly_one_run(spark, csv_files, out):
    row_counts = (2, 3, 7)
    inputs = [
        csv_files(ORDERS_HEADER + f"A,C{n},P,\n" * n, SINGLE_RETURN_CSV)
        for n in row_counts
    ]
    for _ in range(2):
        runs = [partial(publish_csv_feeds, spark, *paths, out) for paths in inputs]
        versions = run_concurrently(spark, runs)
        assert (
            tuple(spark.read.parquet(version.path).count() for version in versions)
            == row_counts
        )
        assert to_multiset(spark.table("default.joined_data")) == to_multiset(
            read_snapshot(spark, out)
        )


def test_reruns_replace_snapshot_but_empty_and_failed_runs_preserve_it(
    spark, publish, out
):
    def read_return_reasons():
        assert to_multiset(spark.table("default.joined_data")) == to_multiset(
            read_snapshot(spark, out)
        )
        return [row["Return Reason"] for row in read_snapshot(spark, out).collect()]

    with pytest.raises(NoDataError, match="No processed data found"):
        read_snapshot(spark, out)
    publish(SINGLE_ORDER_CSV, RETURNS_HEADER)
    assert read_return_reasons() == [None]
    publish(SINGLE_ORDER_CSV, SINGLE_RETURN_CSV)
    assert read_return_reasons() == ["Torn"]

    assert publish(ORDERS_HEADER, SINGLE_RETURN_CSV) is None
    with pytest.raises(Exception, match="Not a yyyy-MM-dd date: soon"):
        publish(ORDERS_HEADER + "B,C,P,soon\n", SINGLE_RETURN_CSV, strict_dates=True)
    assert read_return_reasons() == ["Torn"]


def test_scheduled_run_uses_latest_file_pair_and_logs_every_outcome(
    spark, landing, out
):
    def run():
        return publish_newest_landed(spark, str(landing), out)

    write_landing_file(landing, "orders/orders_b.csv", SINGLE_ORDER_CSV, at=200)
    write_landing_file(
        landing, "orders/orders_a.csv", "same second, smaller name", at=200
    )
    write_landing_file(landing, "orders/orders_c.csv", "older", at=100)
    write_landing_file(landing, "orders/orders_zero_bytes.csv", "", at=900)
    write_landing_file(landing, "orders/tmp/orders_stray.csv", "not a delivery", at=900)
    with pytest.raises(MissingFeedError, match="No returns file"):
        run()
    write_landing_file(landing, "returns/returns [1].csv", SINGLE_RETURN_CSV, at=5)
    published_version = run()
    write_landing_file(landing, "orders/orders_d.csv", ORDERS_HEADER, at=300)
    assert run() is None
    write_landing_file(landing, "orders/orders_e.csv", "Order ID\nA\n", at=400)
    with pytest.raises(HeaderError):
        run()

    assert get_snapshot_store(spark, out).versions() == [published_version]
    assert to_multiset(
        spark.table("default.joined_data"), "Return Reason"
    ) == to_multiset([("Torn",)])
    run_log_df = run_log(spark, out).read().orderBy("finished_at")
    columns = ("outcome", "both_exist", "key_orders", "key_returns", "snapshot_path")
    assert run_log_df.select(*columns).collect() == [
        ("failure", False, None, None, None),
        ("success", True, "orders_b.csv", "returns [1].csv", published_version.path),
        ("success", True, "orders_d.csv", "returns [1].csv", None),
        ("failure", True, "orders_e.csv", "returns [1].csv", None),
    ]
    assert "Customer ID" in read_last_run(spark, out).first().error_text


def test_streaming_refresh_republishes_only_for_newer_files(spark, landing, out):
    def refresh():
        await_termination(start_landing_refresh(spark, str(landing), out))
        snapshot_df = read_snapshot(spark, out, missing_ok=True)
        reasons = [row["Return Reason"] for row in snapshot_df.collect()]
        return len(get_snapshot_store(spark, out).versions()), reasons

    now = 1_700_000_000
    write_landing_file(landing, "orders/orders_1.csv", SINGLE_ORDER_CSV, at=now)
    assert refresh() == (0, [])
    write_landing_file(
        landing, "returns/returns_years_old.csv", SINGLE_RETURN_CSV, at=now - 10**8
    )
    assert refresh() == (1, ["Torn"])
    assert refresh() == (1, ["Torn"])
    write_landing_file(
        landing, "returns/returns_3.csv", RETURNS_HEADER + "A,Newer,\n", at=now + 2
    )
    assert refresh() == (2, ["Newer"])
    write_landing_file(
        landing, "returns/returns_2.csv", RETURNS_HEADER + "A,Seen late,\n", at=now + 1
    )
    assert refresh() == (2, ["Newer"])
    write_landing_file(landing, "orders/orders_2.csv", ORDERS_HEADER, at=now + 3)
    assert refresh() == (2, ["Newer"])


def test_default_query_returns_ten_snapshot_rows(spark, awkward_dir):
    rows = to_multiset(query_snapshot_sql(spark, awkward_dir).drop(TIMESTAMP_COLUMN))
    assert rows.total() == 10
    assert rows <= to_multiset(query_duckdb(awkward_dir, "SELECT * FROM snapshot"))


def test_custom_query_resolves_published_table_and_column_names(spark, awkward_dir):
    query = 'SELECT "Return Reason", count(*) FROM "default"."joined_data" GROUP BY 1'
    expected = query_duckdb(
        awkward_dir, "SELECT return_reason, count(*) FROM snapshot GROUP BY 1"
    )
    assert to_multiset(
        query_snapshot_sql(spark, awkward_dir, text=query)
    ) == to_multiset(expected)


def test_query_without_orders_uses_previous_or_empty_snapshot(
    spark, awkward_dir, empty_dir, out
):
    count_sql = 'SELECT count(*) FROM "default"."joined_data"'
    assert query_snapshot_sql(spark, empty_dir, out, count_sql).collect() == [(0,)]
    query_snapshot_sql(spark, awkward_dir, out)
    assert query_snapshot_sql(spark, empty_dir, out).count() == 10
