"""Check whether each delivery triggered a run and, if not, which step failed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS
from backhaul.operators.listing import OBJECT_KEY, filter_deliveries
from backhaul.operators.skew import lookup
from backhaul.sources.tables import read_table


def get_trigger_status(
    files: DataFrame, notices: DataFrame, requests: DataFrame
) -> DataFrame:
    """Classify each delivery as ``requested``, ``not_started`` (notice only) or ``not_noticed``."""
    notice_counts = notices.groupBy(*OBJECT_KEY).agg(
        F.count_distinct("notice_id").alias("n_notices")
    )
    file_structs = [
        F.struct(
            F.lit(feed.name).alias("feed"),
            F.col(f"bucket_{feed.name}").alias("bucket_name"),
            F.col(f"key_{feed.name}").alias("object_key"),
        )
        for feed in FEEDS
    ]
    request_stats = (
        requests.select("requested_at", F.inline(F.array(*file_structs)))
        .groupBy("feed", *OBJECT_KEY)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    status = (
        F.when(F.col("n_requests") > 0, "requested")
        .when(F.col("n_notices") > 0, "not_started")
        .otherwise("not_noticed")
    )
    return (
        filter_deliveries(files)
        .transform(lookup, notice_counts, OBJECT_KEY)
        .transform(lookup, request_stats, ["feed", *OBJECT_KEY])
        .select(
            "file_id",
            "feed",
            F.zeroifnull("n_notices").alias("n_notices"),
            F.zeroifnull("n_requests").alias("n_requests"),
            "first_requested_at",
            status.alias("status"),
        )
    )


def missed_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that never triggered a run, and whether the notice or request is missing."""
    return get_trigger_status(
        read_table(spark, data_dir, "feed_files"),
        read_table(spark, data_dir, "arrival_notices"),
        read_table(spark, data_dir, "run_requests"),
    )
