"""Tests for file formats, versioned tables, the catalog and the landing zone, on synthetic data."""

import gzip
import itertools
import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backhaul.errors import BackhaulError, NoDataError
from backhaul.frames import create_literal_df, union_all
from backhaul.sources import workspace
from backhaul.sources.catalog import TableName, register_table, run_sql
from backhaul.sources.formats import (
    FORMATS,
    read_csv,
    read_csv_with_sample,
    read_files,
    write_files,
)
from backhaul.sources.versioned import (
    IncrementalTable,
    PartitionedTable,
    VersionedTable,
)
from backhaul.sources.workspace import materialize
from tests.helpers import to_multiset
from tests.tables import EDGE_CASE_TEXTS


def make_failing_df(spark):
    return spark.range(10).filter(
        F.when(F.col("id") == 9, F.raise_error("stopped")).isNull()
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_values(spark, out, file_format):
    texts = [
        "".join(chars) for chars in itertools.product('",\n\r \\a\0\ufeff#', repeat=3)
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    rows = [
        (text, date(2024, 2, 29), timestamp, text)
        for text in [*texts, *EDGE_CASE_TEXTS, None]
    ]
    df = create_literal_df(
        spark, rows, "`a b` string, day date, at timestamp_ntz, last string"
    )
    write_files(df, out, file_format)
    assert to_multiset(read_files(spark, out, file_format, df.schema)) == to_multiset(
        rows
    )


def test_csv_round_trip_preserves_values_without_multiline(spark, out):
    texts = [
        "".join(chars) for chars in itertools.product('", \\\0\ufeff#\x85', repeat=3)
    ]
    rows = [("first", "last"), *zip(texts, texts), (None, None)]
    write_files(create_literal_df(spark, rows, "first string, last string"), out, "csv")
    assert (
        to_multiset(read_csv(spark, out, multiline=False))
        == to_multiset(read_csv(spark, out))
        == to_multiset(rows)
    )


def test_csv_schema_inference_handles_bom_mixed_line_endings_and_ragged_rows(
    spark, tmp_path
):
    path = tmp_path / "mixed.csv"
    path.write_bytes(
        b"\xef\xbb\xbfn,unit.price,day\r\n1,2,2024-01-02\n\r\n2,1.5\r\n3,,,surplus"
    )
    df = read_files(spark, path, "csv")
    assert df.dtypes == [("n", "int"), ("unit.price", "double"), ("day", "date")]
    assert to_multiset(df) == to_multiset(
        [(1, 2.0, date(2024, 1, 2)), (2, 1.5, None), (3, None, None)]
    )


def test_csv_sample_preserves_columns_and_distribution(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Order ID,`b`.c\n" + '"x,1",1\ny,2\ny,3\ny,4\n' * 5000
    )
    df, sample_df = read_csv_with_sample(spark, tmp_path, rate=0.1)
    assert (df.count(), sample_df.columns) == (20_000, df.columns)
    counts = dict(sample_df.groupBy("Order ID").count().collect())
    assert [counts["x,1"], counts["y"]] == pytest.approx([500, 1500], rel=0.2)


def test_rejects_csv_files_with_mismatched_header_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path).collect()


def test_rejects_unsupported_format(spark, out):
    with pytest.raises(ValueError, match="xlsx"):
        read_files(spark, out, "xlsx")


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    store = VersionedTable(spark, tmp_path / "odd [name] {1}")
    with pytest.raises(NoDataError, match="No processed data found"):
        store.read()
    first_version = store.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(make_failing_df(spark))
    assert VersionedTable(spark, store.path).read().count() == 3

    store.write(spark.range(0, 50, 1, 4).withColumn("added", F.lit("x")))
    reloaded_df = VersionedTable(spark, store.path).read()
    assert (reloaded_df.count(), reloaded_df.columns) == (50, ["id", "added"])
    assert store.superseded() == [first_version.path]


def test_replace_partitions_overwrites_only_incoming_partitions(spark, out):
    store = PartitionedTable(spark, out, by="month")
    schema = "n int, month string"
    store.replace_partitions(
        create_literal_df(spark, [(1, "2024-01"), (2, "2024-02")], schema)
    )
    original_paths = store.folders()
    replaced = store.replace_partitions(
        create_literal_df(spark, [(3, "2024-02"), (4, "2025")], schema)
    )
    assert replaced == ["2024-02", "2025"]
    assert to_multiset(store.read()) == to_multiset(
        [(1, "2024-01"), (3, "2024-02"), (4, "2025")]
    )
    assert store.folders()["2024-01"] == original_paths["2024-01"]
    assert store.superseded() == [original_paths["2024-02"]]


def test_changes_are_applied_once_and_compacted_without_rewriting_base(spark, out):
    def sum_by_id(parts):
        return union_all(parts).groupBy("id").agg(F.sum("n").alias("n"))

    def make_ones_df(row_count):
        return spark.range(row_count).withColumn("n", F.lit(1).cast("bigint"))

    store = IncrementalTable(spark, out, merge=sum_by_id, max_parts=3)
    store.apply(make_ones_df(100_000))
    base_version = store.current()
    for batch_id in (0, 1, 1, 2, 3, 4, 0):
        store.apply(make_ones_df(1), once_as=f"batch-{batch_id}")
    assert len(store.parts()) <= 3
    assert store.parts()[0] == base_version
    assert to_multiset(store.read().filter("id < 2")) == to_multiset([(0, 6), (1, 1)])

    compacted = store.compact()
    assert to_multiset(
        spark.read.parquet(compacted.path).filter("id < 2")
    ) == to_multiset([(0, 6), (1, 1)])
    assert len(store.superseded()) == len(store.versions()) - 1


def test_materialize_writes_to_shared_folder(spark):
    folder = workspace.get_shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(folder in path for path in files)


def test_registered_table_reflects_data_and_schema_changes(spark, tmp_path):
    name = TableName("made_for_test", "snap")
    store = VersionedTable(spark, tmp_path / "it's here")
    for df in (
        spark.range(2),
        spark.range(5),
        spark.range(1).withColumn("Unit Price", F.lit(2)),
    ):
        register_table(spark, name, store.write(df).path)
        assert to_multiset(spark.table(str(name))) == to_multiset(df)
    assert [store.read_version(version).count() for version in store.versions()] == [
        2,
        5,
        1,
    ]

    sql = """SELECT "Unit Price", 'text' FROM "made_for_test"."snap" WHERE "id" = :id"""
    assert to_multiset(run_sql(spark, sql, {"id": 0})) == to_multiset([(2, "text")])
    assert spark.sql('SELECT "still a string"').first()[0] == "still a string"


def test_register_table_does_not_replace_managed_table(spark, out):
    spark.range(4).write.saveAsTable("managed_numbers")
    folder = VersionedTable(spark, out).write(spark.range(1)).path
    with pytest.raises(BackhaulError, match="not an external table"):
        register_table(spark, TableName("default", "managed_numbers"), folder)
    assert spark.table("managed_numbers").count() == 4
