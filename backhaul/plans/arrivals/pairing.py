"""Select a run's input files: the latest overall, per batch, and as of each arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS, RETURNS
from backhaul.functions.dates import seconds_between
from backhaul.operators.listing import (
    ARRIVAL_ORDER,
    filter_deliveries,
    get_latest_file_pair,
)
from backhaul.operators.sequences import as_of_join
from backhaul.sources.tables import read_table


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return each feed's latest delivery and delivery count.

    ``newest_overall`` flags the latest delivery across both feeds.
    """
    per_feed = (
        filter_deliveries(files)
        .groupBy("feed")
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, "bucket_name")).alias("file"),
            F.count("*").alias("n"),
        )
    )
    latest_first = F.sort_array(
        F.collect_list(F.struct("file", "feed", "n")), asc=False
    )
    return per_feed.select(F.posexplode(latest_first).alias("index", "newest")).select(
        "newest.feed",
        "newest.file.file_id",
        "newest.file.bucket_name",
        "newest.file.object_key",
        "newest.file.modified_at",
        F.col("newest.n").alias("n_files"),
        (F.col("index") == 0).alias("newest_overall"),
    )


def pair_files_by_batch(files: DataFrame) -> DataFrame:
    """Return whether each batch has both feeds and, only if so, their latest file locations."""
    location_cols = [
        F.when(F.col("both_exist"), F.col(feed.name)[field]).alias(
            f"{prefix}_{feed.name}"
        )
        for feed in FEEDS
        for prefix, field in (("bucket", "bucket_name"), ("key", "object_key"))
    ]
    pairs = get_latest_file_pair(
        files.filter(F.col("batch_id").isNotNull()), by=["batch_id"]
    )
    return pairs.select("batch_id", "both_exist", *location_cols)


def pair_files_at_arrival(files: DataFrame) -> DataFrame:
    """Return the other feed's latest file, and that file's age, as of each delivery."""
    arrivals = filter_deliveries(files).select("feed", "batch_id", *ARRIVAL_ORDER)
    other_feed = F.when(F.col("feed") == ORDERS.name, RETURNS.name).otherwise(
        ORDERS.name
    )
    paired = as_of_join(
        arrivals.drop("object_key").withColumn("partner_feed", other_feed),
        arrivals.withColumnRenamed("feed", "partner_feed"),
        keys=["partner_feed"],
        time="modified_at",
        name="partner",
        ties=ARRIVAL_ORDER[1:],
    )
    age = seconds_between(F.col("partner.modified_at"), "modified_at")
    same_batch = F.coalesce(
        F.col("batch_id") == F.col("partner.batch_id"), F.lit(False)
    )
    return paired.select(
        "file_id",
        "feed",
        "modified_at",
        F.col("partner.file_id").alias("partner_file_id"),
        F.floor(age).cast("bigint").alias("partner_age_seconds"),
        same_batch.alias("same_batch"),
    )


def newest_file_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest landed file, per feed and overall, from the full file listing."""
    return get_latest_files(read_table(spark, data_dir, "feed_files"))


def pair_feeds_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch has both feeds, along with the latest file of each."""
    return pair_files_by_batch(read_table(spark, data_dir, "feed_files"))


def pair_as_of_each_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which file each arrival would be paired with in a triggered run, and its staleness."""
    return pair_files_at_arrival(read_table(spark, data_dir, "feed_files"))
