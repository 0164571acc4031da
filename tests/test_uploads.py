"""Tests for raw CSV uploads, each parsed with its own header. The malformed files are synthetic."""

import csv
import io
import itertools
import re
from datetime import date, datetime
from pathlib import Path

from backhaul.feeds import ORDERS, RETURNS
from backhaul.plans.uploads.archive import upload_records
from backhaul.plans.uploads.joining import join_uploaded_pairs, joined_uploads
from backhaul.plans.uploads.open_schema import (
    build_open_schema_snapshot,
    publish_open_schema_snapshot,
)
from backhaul.plans.uploads.repair import recover_refused_uploads
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from tests.helpers import query_duckdb, to_multiset
from tests.tables import EDGE_CASE_TEXTS, append_input_tables

UPLOAD_TIME = datetime(2024, 1, 1)
ORDER_COLUMNS = "Order ID,Customer ID,Order Date"
RETURN_COLUMNS = "Order ID,Return Reason,Return Date"

UPLOADS = [
    (
        1,
        UPLOAD_TIME,
        f"Price,{ORDER_COLUMNS},Gift\n2,A,C,,true",
        f"{RETURN_COLUMNS},Due\nA,x,,2024-02-29",
    ),
    (
        2,
        UPLOAD_TIME,
        f"{ORDER_COLUMNS},Price,price\nA,C,,1.5,cheap\nB,C",
        RETURN_COLUMNS,
    ),
    (
        3,
        UPLOAD_TIME,
        f"{ORDER_COLUMNS},Price,Note\nA,C,,free,",
        f"Note,{RETURN_COLUMNS},Price",
    ),
    (4, UPLOAD_TIME, RETURN_COLUMNS, ORDER_COLUMNS),
    (5, UPLOAD_TIME, ORDER_COLUMNS, ""),
]


def test_parsed_records_match_stdlib_csv_reader(spark, sample_dir):
    uploads_df = read_table(spark, sample_dir, "csv_uploads")
    headers = (ORDERS.headers | RETURNS.headers).values()
    expected = []
    for upload in uploads_df.collect():
        for feed in ("orders", "returns"):
            lines = re.split("\r?\n", upload[f"{feed}_csv"].removeprefix("\ufeff"))
            for record_number, record in enumerate(
                csv.DictReader(filter(None, lines)), start=1
            ):
                values = [record.get(h) or None for h in headers]
                expected.append((upload.upload_id, feed, record_number, *values))
    assert to_multiset(upload_records(uploads_df).drop("record_shape")) == to_multiset(
        expected
    )


def test_rejected_uploads_are_recorded_without_blocking_valid_uploads(
    spark, tmp_path, out
):
    joined_df = join_uploaded_pairs(
        spark, append_input_tables(tmp_path, {"csv_uploads": UPLOADS}), out
    )
    assert to_multiset(
        joined_df, "upload_id", "order_id", "return_reason"
    ) == to_multiset([(1, "A", "x"), (2, "A", None), (2, "B", None)])
    rejected_df = VersionedTable(spark, out, "upload_verdicts").read().filter("refused")
    assert to_multiset(
        rejected_df, "upload_id", "status", "problem_columns"
    ) == to_multiset(
        [
            (3, "clash", "Note,Price"),
            (4, "orders_missing", "Customer ID,Order Date"),
            (5, "returns_missing", "Order ID,Return Date,Return Reason"),
        ]
    )


def test_extra_column_types_are_merged_across_uploads_and_registered_in_catalog(
    spark, tmp_path, out
):
    publish_open_schema_snapshot(
        spark, append_input_tables(tmp_path, {"csv_uploads": UPLOADS[:1]}), out
    )
    assert ("Price", "int") in spark.table("default.joined_uploads").dtypes

    publish_open_schema_snapshot(
        spark, append_input_tables(tmp_path, {"csv_uploads": UPLOADS[1:]}), out
    )
    snapshot_df = spark.table("default.joined_uploads")
    extra_dtypes = {
        "Due": "date",
        "Gift": "boolean",
        "Price": "double",
        "price_2": "string",
    }
    assert snapshot_df.dtypes[-5:-1] == list(extra_dtypes.items())
    assert to_multiset(
        snapshot_df, "upload_id", "order_id", *extra_dtypes
    ) == to_multiset(
        [
            (1, "A", date(2024, 2, 29), True, 2.0, None),
            (2, "A", None, None, 1.5, "cheap"),
            (2, "B", None, None, None, None),
        ]
    )


def test_infers_types_for_all_extra_columns_in_wide_upload(table):
    names = [f"x{n:03}" for n in range(600)]
    values = range(600)
    orders_csv = f"{ORDER_COLUMNS},{','.join(names)}\nA,C,,{','.join(map(str, values))}"
    snapshot_df = build_open_schema_snapshot(
        table("csv_uploads", [(1, UPLOAD_TIME, orders_csv, RETURN_COLUMNS)])
    )
    assert snapshot_df.dtypes[-601:-1] == [(name, "int") for name in names]
    assert snapshot_df.first()[-601:-1] == tuple(values)


def test_open_schema_snapshot_matches_fixed_schema_rows(spark, awkward_dir):
    fixed_schema_df = join_uploaded_pairs(spark, awkward_dir).drop(
        "processing_timestamp"
    )
    assert to_multiset(
        publish_open_schema_snapshot(spark, awkward_dir), *fixed_schema_df.columns
    ) == to_multiset(fixed_schema_df)


def test_repairs_every_combination_of_upload_defects(spark, tmp_path, out):
    orders = [
        ORDER_COLUMNS.split(","),
        *[["A", text, "2024-01-02"] for text in EDGE_CASE_TEXTS],
    ]
    returns = [RETURN_COLUMNS.split(","), ["A", 'torn; "badly", too', ""]]

    def to_csv(records, defects):
        header = (
            [f" {name.upper()}" for name in records[0]]
            if "names" in defects
            else records[0]
        )
        buffer = io.StringIO()
        separator = ";" if "separator" in defects else ","
        csv.writer(buffer, delimiter=separator).writerows([header, *records[1:]])
        return buffer.getvalue()

    cases = [
        c
        for n in range(4)
        for c in itertools.combinations(("separator", "names", "swap"), n)
    ]
    uploads = [(99, UPLOAD_TIME, "order id;order date", "")]
    for upload_id, defects in enumerate(cases):
        pair = (returns, orders) if "swap" in defects else (orders, returns)
        uploads.append(
            (upload_id, UPLOAD_TIME, *[to_csv(records, defects) for records in pair])
        )

    report_df = recover_refused_uploads(
        spark, append_input_tables(tmp_path, {"csv_uploads": uploads}), out
    )
    expected = [
        (n, ",".join(defects), "ok", None) for n, defects in enumerate(cases) if defects
    ]
    unrecoverable = (99, "separator,names", "orders_missing", "Customer ID")
    assert to_multiset(report_df.drop("refused_as")) == to_multiset(
        [*expected, unrecoverable]
    )

    joined_df = joined_uploads(VersionedTable(spark, out, "repaired_uploads").read())
    assert to_multiset(
        joined_df, "upload_id", "Customer ID", "Return Reason"
    ) == to_multiset(
        [(row[0], text, returns[1][1]) for row in expected for text in EDGE_CASE_TEXTS]
    )


def test_every_rejected_upload_is_reported_and_changes_status_only_after_repair(
    spark, awkward_dir
):
    report_df = recover_refused_uploads(spark, awkward_dir)
    rejected = query_duckdb(
        awkward_dir,
        "SELECT upload_id, status FROM upload_verdicts WHERE status <> 'ok'",
    )
    assert to_multiset(report_df, "upload_id", "refused_as") == to_multiset(rejected)
    assert all(
        row.repairs or row.status == row.refused_as for row in report_df.collect()
    )
