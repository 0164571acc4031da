"""Streaming jobs that join orders and returns, handling out-of-order and late-arriving data.

Both jobs keep their history in Parquet rather than the state store. That history is as large as
the feeds and must never expire, and a stream-stream join would send all rows for a hot key to a
single task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.feeds import LANDING_ORDER, LINE_KEY, ORDERS, RETURNS, Feed, union_feeds
from backhaul.frames import union_all
from backhaul.functions.dates import extract_date, to_timestamp_ltz
from backhaul.operators.lines import clean_identified
from backhaul.operators.skew import salted_left_join
from backhaul.sources.tables import stream_feeds
from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.runner import await_termination, for_each_batch

ORDER_STATUS_TABLE = "order_status"
MATCHES_TABLE = "return_matches"

# How long before and after its order a return may arrive and still be matched to it.
EARLIEST_RETURN = timedelta(hours=24)
LATEST_RETURN = timedelta(days=60)


def order_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each order's current status. Returns with no order yet stay stored but are excluded."""
    status_df = (
        _get_status_table(spark, output_dir).read().filter(F.col("order").isNotNull())
    )
    return status_df.select(
        "order_id",
        "order.customer_id",
        "order.product_id",
        "order.order_date",
        "return_rows",
        "first_return_date",
        F.col("last_return.return_reason").alias("last_reason"),
    )


def start_order_status(
    order_lines: DataFrame,
    return_lines: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts orders, corrections and returns for ``order_status`` to read.

    Each micro-batch is aggregated to one summary per order ID, and only those are written. Merging
    summaries is commutative and associative, so arrival order does not matter.
    """
    table = _get_status_table(order_lines.sparkSession, output_dir)
    is_order = F.col("feed") == ORDERS.name
    summaries = union_feeds(order_lines, return_lines, clean_identified).select(
        "order_id",
        F.when(is_order, F.struct(*LANDING_ORDER, *ORDERS.value_columns)).alias(
            "order"
        ),
        F.when(~is_order, F.struct(*LANDING_ORDER, "return_reason")).alias(
            "last_return"
        ),
        (~is_order).cast("bigint").alias("return_rows"),
        F.col("return_date").alias("first_return_date"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(_combine_summaries([batch_df]), once_as=f"batch-{batch_id}")

    return for_each_batch(
        summaries, upsert_batch, output_dir, ORDER_STATUS_TABLE, trigger_interval
    )


def return_matches(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Get the matches table, which has one row per matched pair of return and order lines."""
    return IncrementalTable(spark, output_dir, MATCHES_TABLE)


def start_matching(
    order_lines: DataFrame,
    return_lines: DataFrame,
    output_dir: str,
    max_lead: timedelta = EARLIEST_RETURN,
    max_lag: timedelta = LATEST_RETURN,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that joins return lines to order lines on order ID and appends the matches.

    A return matches if it arrives at most ``max_lead`` before or ``max_lag`` after the order line.
    Each pair is written by the micro-batch that contains its second line. History reads are
    limited to the date range that could match that micro-batch.
    """
    spark = order_lines.sparkSession
    history_table = IncrementalTable(spark, output_dir, "lines_to_match")
    matches_table = return_matches(spark, output_dir)
    max_gap_days = max(max_lead, max_lag).days + 1

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = f"batch-{batch_id}"
        epoch_day = F.unix_date(extract_date("landed_at"))
        history_table.apply(
            batch_df.withColumns({"batch_no": F.lit(batch_id), "day": epoch_day}),
            once_as=idempotency_key,
        )
        is_current_batch = F.col("batch_no") == batch_id
        new_df = history_table.read().filter(is_current_batch)
        match_dfs = [_join_within_time_bounds(new_df, new_df, max_lead, max_lag)]
        min_day, max_day = (
            new_df.agg(F.min("day"), F.max("day")).first() if batch_id else (None, None)
        )
        if min_day is not None:
            history_df = history_table.read().filter(
                ~is_current_batch
                & F.col("day").between(min_day - max_gap_days, max_day + max_gap_days)
            )
            match_dfs += [
                _join_within_time_bounds(*join_sides, max_lead, max_lag)
                for join_sides in ((history_df, new_df), (new_df, history_df))
            ]
        matches_table.apply(union_all(match_dfs), once_as=idempotency_key)

    lines = union_feeds(order_lines, return_lines, clean_identified).drop("order_date")
    return for_each_batch(
        lines, match_batch, output_dir, MATCHES_TABLE, trigger_interval
    )


def stream_order_return_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one status row per order, updated as corrections or returns arrive."""
    output_dir = output_dir or new_scratch_path(spark, "order-status")
    await_termination(start_order_status(*stream_feeds(spark, data_dir), output_dir))
    return order_status(spark, output_dir)


def stream_match_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich returns with the customer and product of orders from 60 days before to 1 day after."""
    output_dir = output_dir or new_scratch_path(spark, "matches")
    await_termination(start_matching(*stream_feeds(spark, data_dir), output_dir))
    return return_matches(spark, output_dir).read()


def _get_status_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    return IncrementalTable(
        spark, output_dir, ORDER_STATUS_TABLE, merge=_combine_summaries
    )


def _combine_summaries(parts: Sequence[DataFrame]) -> DataFrame:
    agg_funcs = {
        "order": F.max,
        "last_return": F.max,
        "return_rows": F.sum,
        "first_return_date": F.min,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return union_all(parts).groupBy("order_id").agg(*agg_exprs)


def _join_within_time_bounds(
    order_source_df: DataFrame,
    return_source_df: DataFrame,
    max_lead: timedelta,
    max_lag: timedelta,
) -> DataFrame:
    """Range-join the orders in ``order_source_df`` to the returns in ``return_source_df``.

    Arrival times are bucketed by the length of the match window, and the bucket is part of the join
    key. Each return is compared with at most two buckets, even if its order ID is reused for years.
    """
    bucket_seconds = int((max_lead + max_lag).total_seconds()) + 1

    def get_time_bucket(offset: timedelta = timedelta()) -> Column:
        return F.floor(
            F.unix_seconds(to_timestamp_ltz(F.col("landed_at") + offset))
            / bucket_seconds
        )

    def build_join_side(
        lines: DataFrame, feed: Feed, prefix: str, bucket_col: Column, *value_cols: str
    ) -> DataFrame:
        lineage_cols = [F.col(name).alias(f"{prefix}_{name}") for name in LANDING_ORDER]
        feed_df = lines.filter(F.col("feed") == feed.name)
        return feed_df.select(
            "order_id", bucket_col.alias("period"), *lineage_cols, *value_cols
        )

    candidate_buckets = F.explode(
        F.sequence(get_time_bucket(-max_lag), get_time_bucket(max_lead))
    )
    returns = build_join_side(
        return_source_df,
        RETURNS,
        "return",
        candidate_buckets,
        "return_reason",
        "return_date",
    )
    orders = build_join_side(
        order_source_df, ORDERS, "order", get_time_bucket(), "customer_id", "product_id"
    )
    delay = F.col("return_landed_at") - F.col("order_landed_at")
    return (
        salted_left_join(returns, orders, ["order_id", "period"])
        .filter(delay.between(F.lit(-max_lead), F.lit(max_lag)))
        .select(
            *[
                f"{prefix}_{name}"
                for prefix in ("return", "order")
                for name in LINE_KEY
            ],
            "order_id",
            "customer_id",
            "product_id",
            "return_reason",
            "return_date",
        )
    )
