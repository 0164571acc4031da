"""Test that shards are ordered, balanced and complete."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from backhaul.llm.queries import balanced_shards
from backhaul.llm.sharding import shard_by_bytes, write_shards
from backhaul.sources.tables import read_table
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected = {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in rows} == expected


def test_balances_skewed_keys_and_splits_only_the_hot_key(spark, out):
    key = (
        F.when(F.col("id") % 3 == 0, 5)
        .otherwise((F.col("id") % 4000 - 2000) ** 3)
        .cast("long")
    )
    df = spark.range(12_000).select(
        "id", key.alias("key"), (1 + F.col("id") % 50).alias("size")
    )
    sharded_df = shard_by_bytes(
        df, 7, F.col("size"), F.col("key"), F.col("id"), tolerance=0.01
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, out)
    stored_rows = spark.read.parquet(out).orderBy("shard", "slot").collect()

    assert [row[:3] for row in stored_rows] == df.orderBy("key", "id").collect()
    assert_contiguous_slots(stored_rows)
    sizes = [
        sum(row.size for row in stored_rows if row.shard == shard) for shard in range(7)
    ]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.01)
    shards_per_key = Counter(
        key for key, _ in {(row.key, row.shard) for row in stored_rows}
    )
    assert [key for key, count in shards_per_key.items() if count > 1] == [5]


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(make_edge_case_rows(), 40), (make_edge_case_rows(), 1), ([], 3)],
)
def test_assigns_each_edge_case_row_to_one_shard_and_slot(spark, rows, shards):
    docs_df = documents(spark, rows)
    sharded_df = shard_by_bytes(
        docs_df, shards, F.octet_length("text"), F.col("doc_id"), F.col("doc_id")
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    assignments = sharded_df.select("shard", "slot").collect()
    assert_contiguous_slots(assignments)
    assert all(0 <= row.shard < shards for row in assignments)


def test_sample_documents_are_balanced_across_forty_shards(spark, large_sample_dir):
    rows = balanced_shards(spark, large_sample_dir).collect()
    docs = read_table(spark, large_sample_dir, "documents").collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 16, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert to_multiset([row[:3] for row in rows]) == to_multiset(expected)
    assert_contiguous_slots(rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row.size for row in rows)
    )
