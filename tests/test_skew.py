"""Tests that skew handling preserves results and distributes hot keys across partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.operators import set_overlap
from backhaul.operators.lines import current_orders, orders_with_outcome
from backhaul.operators.sequences import as_of_join, with_window_columns
from backhaul.operators.skew import (
    fan_out,
    find_hot_keys,
    lookup,
    salted_join,
    salted_left_join,
    salted_lookup,
    sample_for_skew,
)
from backhaul.plans.history.versions import order_versions
from backhaul.plans.publishing.monthly import publish_months
from backhaul.plans.returns.trends import build_reason_cube
from backhaul.session import session_settings
from backhaul.sources.tables import read_feeds, read_table
from tests.helpers import to_multiset, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower Spark's size thresholds so small test inputs get the same plans as large datasets."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def get_max_partition_fraction(df) -> float:
    row_counts = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(row_counts) / sum(row_counts)


def test_find_hot_keys_returns_only_keys_that_skew_the_shuffle(spark):
    skewed_df = make_skewed_df(spark, -1)
    ((key, n_salt_buckets, _),) = find_hot_keys(
        ["key"], sample_for_skew(skewed_df, 500), hot_rows=500
    ).collect()
    assert key == -1 and n_salt_buckets >= 8
    uniform_df = spark.range(30_000).select((F.col("id") % 100).alias("key"))
    assert (
        find_hot_keys(["key"], sample_for_skew(uniform_df, 100), hot_rows=100) is None
    )


@pytest.mark.parametrize(
    ("on_left", "on_right"), [(7, -1), (None, None), (-1, 7), (7, 8)]
)
def test_salted_left_join_balances_hot_key_on_either_side_without_aqe(
    spark, on_left, on_right
):
    left_df = make_skewed_df(spark, on_left)
    right_df = make_skewed_df(spark, on_right).withColumnRenamed("payload", "other")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plain_df = left_df.join(right_df, "key", "left")
        salted_df = salted_left_join(left_df, right_df, ["key"], 500)
        assert to_multiset(salted_df) == to_multiset(plain_df)
        assert (
            get_max_partition_fraction(salted_df)
            < 0.22
            < 0.3
            < get_max_partition_fraction(plain_df)
        )


def test_salted_left_join_balances_infrequent_key_with_high_fan_out(spark):
    key = F.when(F.col("id") % 60 == 0, -1).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        spark.range(30_000).select(key, F.col("id").alias(name)) for name in "ab"
    )
    salted_df = salted_left_join(left_df, right_df, ["key"], hot_rows=1000)
    assert salted_df.count() == 29_500 + 500 * 500
    assert get_max_partition_fraction(salted_df) < 0.3


def test_salted_inner_join_balances_hot_key_on_both_sides(spark):
    key = F.when(F.col("id") % 60 == 0, -1).otherwise(F.col("id")).alias("key")
    left_df, right_df = (
        spark.range(30_000).select(key, F.col("id").alias(name)) for name in "ab"
    )
    hot_keys_df = find_hot_keys(
        ["key"], sample_for_skew(left_df, 1000), sample_for_skew(right_df, 1000), 1000
    )
    salted_df = salted_join(left_df, right_df, ["key"], hot_keys_df)
    assert salted_df.count() == salted_df.distinct().count() == 29_500 + 500 * 500
    assert get_max_partition_fraction(salted_df) < 0.3


def test_fan_out_balances_file_read_by_many_runs(spark):
    lines_df = spark.range(30_000).select((F.col("id") % 100).alias("file_id"), "id")
    runs_df = create_literal_df(
        spark, [(max(n - 60, 0), n) for n in range(150)], "file_id long, run int"
    )
    plain_df = lines_df.join(runs_df, "file_id")
    balanced_df = fan_out(lines_df, runs_df, "file_id", hot_rows=500)
    assert to_multiset(balanced_df) == to_multiset(plain_df)
    assert (
        get_max_partition_fraction(balanced_df)
        < 0.22
        < 0.4
        < get_max_partition_fraction(plain_df)
    )


def test_reason_cube_salts_placeholder_id_present_in_both_feeds(spark):
    lines_df = spark.range(40_000).withColumn("order_id", F.lit("PENDING"))
    label = (F.col("id") % 20).cast("string")
    returns_df = lines_df.withColumns(
        {"return_reason": label, "return_date": F.lit("2024-01-01")}
    )
    cube_df = build_reason_cube(lines_df.withColumn("product_id", label), returns_df)
    assert "_lane" in get_physical_plan(cube_df)
    assert cube_df.agg(F.count("*"), F.max("n_rows")).first() == (
        2 * 21 * 21,
        40_000**2,
    )


def test_salted_left_join_matches_plain_left_join(spark):
    left = [("hot", 1), ("hot", 1), ("copies", 2), ("cold", 3), ("alone", 4)]
    left += [(key, n) for key in ("busy", "busy alone", None) for n in range(80)]
    right = (
        [("hot", n) for n in range(300)] + [("copies", 0)] * 90 + [("orphan", 0)] * 50
    )
    right += [("cold", None), (None, 9), ("busy", 1), ("busy", 1)]
    left = create_literal_df(spark, left, "key string, a int")
    right = create_literal_df(spark, right, "key string, `b.c` int")
    salted_df = salted_left_join(left, right, ["key"], hot_rows=10)
    assert "_lane" in get_physical_plan(salted_df)
    assert salted_df.columns == ["key", "a", "b.c"]
    assert to_multiset(salted_df) == to_multiset(left.join(right, "key", "left"))


def test_salted_left_join_supports_map_columns(spark):
    right_df = spark.range(50).select(
        F.lit(1).alias("key"), F.create_map("id", "id").alias("extras")
    )
    left_df = create_literal_df(spark, [(1,), (2,)], "key int")
    assert salted_left_join(left_df, right_df, ["key"], hot_rows=10).count() == 51


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_triggers_aqe_skew_join_when_plain_join_does_not(spark, how):
    skewed_df = make_skewed_df(spark, 7)
    totals_df = spark.range(2000).groupBy((F.col("id") % 1000).alias("key")).count()
    plain_df = skewed_df.join(totals_df, "key", how)
    result_df = lookup(skewed_df, totals_df, ["key"], how)
    assert to_multiset(result_df) == to_multiset(plain_df)
    assert "skew=true" in get_physical_plan(result_df)
    assert "skew=true" not in get_physical_plan(plain_df)


@pytest.mark.parametrize("hot_key", [7, -1, None])
def test_salted_lookup_matches_plain_join_and_is_balanced_without_aqe(spark, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    totals_df = (
        spark.range(2000).groupBy(F.nullifzero(F.col("id") % 1000).alias("key")).count()
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for how in ("inner", "left_semi", "left_anti", "left"):
            salted_df = salted_lookup(skewed_df, totals_df, ["key"], how, hot_rows=500)
            assert to_multiset(salted_df) == to_multiset(
                skewed_df.join(totals_df, "key", how)
            )
        assert get_max_partition_fraction(salted_df) < 0.22


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_literal_df(spark, [(None,)], "key int")
    names_df = create_literal_df(spark, [(None, "none")], "key int, name string")
    assert lookup(df, names_df, ["key"]).first()["name"] is None
    assert lookup(df, names_df, ["key"], match_nulls=True).first()["name"] == "none"


def test_current_orders_deduplicates_and_prunes_before_shuffle(spark, sample_dir):
    products_df = current_orders(read_table(spark, sample_dir, "order_feed")).select(
        "product_id"
    )
    after_shuffle, before_shuffle = get_physical_plan(products_df).split("Exchange")
    assert "WindowGroupLimit" in after_shuffle
    assert "WindowGroupLimit" in before_shuffle
    assert "PushedFilters: [IsNotNull(order_id)" in before_shuffle
    assert "customer_id" not in before_shuffle


def test_feeds_bucketed_by_order_id_join_without_shuffle(spark, awkward_dir):
    for name in ("order_feed", "return_feed"):
        feed_df = read_table(spark, awkward_dir, name)
        feed_df.write.bucketBy(4, "order_id").saveAsTable(f"bucketed_{name}")
    feed_dfs = [
        spark.table(f"bucketed_{name}") for name in ("order_feed", "return_feed")
    ]
    assert "Exchange" not in get_physical_plan(orders_with_outcome(*feed_dfs))


@pytest.mark.parametrize("sliced", [True, False])
def test_window_columns_propagate_values_and_row_numbers_across_slices(spark, sliced):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabcz"), t, t if rng.random() < 0.02 else None)
        for t in range(600)
    ]
    expected = []
    for key, time, value in rows:
        key_rows = [(t, v) for k, t, v in rows if k == key]
        prev_value = max(
            (v for t, v in key_rows if t < time and v is not None), default=None
        )
        next_value = min(
            (v for t, v in key_rows if t > time and v is not None), default=None
        )
        expected.append(
            (
                key,
                time,
                value,
                prev_value,
                next_value,
                key_rows.index((time, value)) + 1,
                -key_rows[0][0],
            )
        )
    df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "key string, time int, value int"
    )
    result_df = with_window_columns(
        df,
        ["key"],
        ["time"],
        previous={"before": F.col("value")},
        following={"after": F.col("value")},
        running={"place": F.lit(1)},
        highest={"peak": -F.col("time")},
        sliced=sliced,
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_as_of_join_selects_highest_tiebreaker_with_skewed_timestamps(spark):
    rng = random.Random(1)
    history = [
        (rng.choice([50, rng.randrange(5, 100)]), tiebreaker)
        for tiebreaker in range(300)
    ]
    expected = [
        (t, max((h for h in history if h[0] <= t), default=None)) for t in range(100)
    ]
    times_df = create_literal_df(spark, [(t,) for t in range(100)], "time int")
    history_df = create_literal_df(spark, history, "time int, tie int")
    assert to_multiset(
        as_of_join(times_df, history_df, [], "time", "match", ["tie"])
    ) == to_multiset(expected)


def test_sliced_order_versions_match_unsliced_for_hot_placeholder_id(table):
    rng = random.Random(2)
    rows = [
        (
            n,
            1,
            datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(300)),
            rng.choice(["PENDING", f"A{n % 40}"]),
            rng.choice(["C1", "C1", None]),
            "P1",
            None,
        )
        for n in range(600)
    ]
    orders_df = table("order_feed", rows)
    sliced_df = order_versions(orders_df, hot_rows=20)
    assert "_slice" in get_physical_plan(sliced_df)
    assert to_multiset(sliced_df) == to_multiset(order_versions(orders_df))


def test_small_month_partition_writes_one_file_regardless_of_input_partitioning(
    spark, sample_dir, out
):
    orders_df, returns_df = read_feeds(spark, sample_dir)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    }
    with session_settings(spark, settings):
        months = publish_months(orders_df.repartition(8), returns_df, out)
    file_counts = Counter(
        path.parent.name for path in Path(out).rglob("part-*.parquet")
    )
    assert len(months) > 12
    assert {file_counts[f"order_month={month}"] for month in months} == {1}


def test_set_pairs_sharing_many_items_are_compared_only_once(spark, monkeypatch):
    pairs_per_call = []
    original_similar = set_overlap._similar

    def spy_similar(pairs_df, *args):
        pairs_per_call.append(to_multiset(pairs_df, "small.set_id", "large.set_id"))
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(set_overlap, "_similar", spy_similar)
    rng = random.Random(0)
    rows = [
        (set_id, item) for set_id in range(30) for item in rng.sample(range(40), 12)
    ]
    set_overlap.find_overlap_edges(
        create_literal_df(spark, rows, "set_id long, item long"), Fraction(1, 2)
    )
    assert len(pairs_per_call) > 1
    assert set(sum(pairs_per_call, Counter()).values()) == {1}
