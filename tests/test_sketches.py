"""Tests for sketch accuracy against exact counts and for linked sampling invariants."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS
from backhaul.functions.dates import timestamp_ntz_literal
from backhaul.plans.sketches.distinct_counts import (
    approx_distinct_customers,
    approx_feed_overlap,
    customer_sketches,
    estimate_customers,
    estimate_monthly_overlaps,
)
from backhaul.plans.sketches.distributions import approx_heavy_keys, find_heavy_hitters
from backhaul.plans.sketches.linked_sample import sample_by_order, sample_linked_feeds
from backhaul.sources.formats import read_csv
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from tests.helpers import query_duckdb, to_multiset


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    values_by_key = {
        tuple(row[:2]): row[2:] if len(row) > 3 else row[2] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_customer_estimates_are_accurate_and_sketch_merge_is_idempotent(
    spark, data_dir, out
):
    exact_counts = index_by_key(
        query_duckdb(
            data_dir,
            """SELECT product_id, strftime(order_date, '%Y-%m') AS m, count(DISTINCT customer_id)
               FROM order_lines WHERE customer_id || product_id || order_date IS NOT NULL
               GROUP BY CUBE (product_id, m)""",
        )
    )
    expected = pytest.approx(exact_counts, rel=0.05, abs=1)
    assert (
        index_by_key(approx_distinct_customers(spark, data_dir, out).collect())
        == expected
    )

    stored_df = VersionedTable(spark, out, "customer_sketches").read()
    recomputed_df = customer_sketches(read_table(spark, data_dir, "order_feed"))
    assert (
        index_by_key(estimate_customers(stored_df.unionByName(recomputed_df)).collect())
        == expected
    )


def test_feed_overlap_matches_exact_counts_for_every_month_pair(spark, data_dir):
    ids_sql = """SELECT feed, strftime(landed_at, '%Y-%m'), list(DISTINCT order_id)
             FROM feed_lines WHERE order_id IS NOT NULL GROUP BY ALL"""
    id_sets = {
        key: set(order_ids)
        for key, order_ids in index_by_key(query_duckdb(data_dir, ids_sql)).items()
    }
    exact_counts = {
        (a[1], b[1]): (len(id_sets[a]), len(id_sets[b]), len(id_sets[a] & id_sets[b]))
        for a in id_sets
        for b in id_sets
        if (a[0], b[0]) == ("orders", "returns")
    }
    assert index_by_key(approx_feed_overlap(spark, data_dir).collect()) == exact_counts


def test_overlap_estimates_stay_accurate_beyond_sketch_capacity(spark):
    def make_feed_df(start, end):
        landed_at = timestamp_ntz_literal(datetime(2024, 1, 1)).alias("landed_at")
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("order_id"), landed_at
        )

    overlap = estimate_monthly_overlaps(
        make_feed_df(0, 1_500_000), make_feed_df(500_000, 2_000_000)
    ).first()
    assert overlap.approx_orders == pytest.approx(1_500_000, rel=0.02)
    assert overlap.approx_returns == pytest.approx(1_500_000, rel=0.02)
    assert overlap.approx_shared == pytest.approx(1_000_000, abs=20_000)


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    ((n_rows,),) = query_duckdb(data_dir, "SELECT count(*) FROM order_lines")
    counts_sql = """SELECT name, value, count(*) FROM order_lines
                UNPIVOT (value FOR name IN (order_id, customer_id, product_id)) GROUP BY ALL"""
    exact_counts = index_by_key(query_duckdb(data_dir, counts_sql))
    estimates = index_by_key(approx_heavy_keys(spark, data_dir).collect())
    assert {key for key, n in exact_counts.items() if n >= 0.002 * n_rows} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * n_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * n_rows


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 500 == 0, "heavy")
        .when(id_col % 1100 == 1, "light")
        .otherwise(id_col.cast("string"))
    )
    (heavy_hitter,) = find_heavy_hitters(
        spark.range(1_000_000).select(value.alias("x")), ["x"]
    ).collect()
    assert heavy_hitter.key_value == "heavy"
    assert heavy_hitter.approx_rows == pytest.approx(2000, abs=400)


def test_linked_sample_contains_all_lines_for_five_percent_of_order_ids(
    spark, data_dir, out
):
    sample = sample_linked_feeds(spark, data_dir, out).collect()
    sampled_ids = {row.order_id for row in sample}
    lines = query_duckdb(
        data_dir, "SELECT feed, file_id, line_no, order_id FROM feed_lines"
    )
    n_ids = len({line[3] for line in lines} - {None})
    assert None not in sampled_ids
    assert abs(len(sampled_ids) - 0.05 * n_ids) <= n_ids**0.5 + 1
    assert to_multiset(sample) == to_multiset(
        [line for line in lines if line[3] in sampled_ids]
    )
    assert to_multiset(sample_linked_feeds(spark, data_dir, out)) == to_multiset(sample)
    for feed in FEEDS:
        exported_df = read_csv(
            spark, VersionedTable(spark, out, f"{feed.name}_sample").current().path
        )
        assert exported_df.columns == list(feed.headers.values())
        expected_ids = [(row.order_id,) for row in sample if row.feed == feed.name]
        assert to_multiset(exported_df, "Order ID") == to_multiset(expected_ids)


def test_sampled_ids_are_stable_as_input_grows(spark):
    def get_sampled_ids(n_ids):
        lines_df = spark.range(n_ids).select(
            F.col("id").cast("string").alias("order_id")
        )
        return {
            int(row.order_id)
            for row in sample_by_order(lines_df.repartition(3), 0.1).collect()
        }

    assert get_sampled_ids(1000) == {
        order_id for order_id in get_sampled_ids(5000) if order_id < 1000
    }
