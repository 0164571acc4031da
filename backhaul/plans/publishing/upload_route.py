"""Upload pipeline: write two uploads to the landing zone, publish their join, export a sample."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backhaul.feeds import ORDERS, RETURNS, Feed
from backhaul.operators.snapshot import with_csv_headers, with_snake_case_names
from backhaul.plans.publishing.snapshot import publish_csv_feeds, read_snapshot
from backhaul.plans.serving.samples import export_sample
from backhaul.session import run_concurrently
from backhaul.sources.catalog import SNAPSHOT_TABLE, TableName
from backhaul.sources.landing import land_copy, land_rows
from backhaul.sources.storage import join_path
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import new_scratch_path


def process_upload(
    spark: SparkSession,
    orders: DataFrame | str,
    returns: DataFrame | str,
    landing_dir: str,
    output_dir: str,
    table: TableName | None = SNAPSHOT_TABLE,
    uploaded_at: datetime | None = None,
) -> DataFrame:
    """Land both uploads, publish the join of exactly those two, and return the exported sample.

    An upload is either a DataFrame or the path of a CSV file, which is copied byte for byte.
    The join starts only once both have landed, and reads the landed copies, so that the snapshot
    can always be rebuilt from the landing zone. The sample is written to
    ``exports/<yyyyMMdd_HHmmss>/joined_data_sample`` in ``output_dir``.
    """
    uploaded_at = uploaded_at or datetime.now(UTC)

    def land_upload(upload: DataFrame | str, feed: Feed) -> str:
        if isinstance(upload, DataFrame):
            return land_rows(upload, landing_dir, feed, uploaded_at)
        return land_copy(spark, upload, landing_dir, feed, uploaded_at)

    landed_paths = run_concurrently(
        spark,
        [partial(land_upload, orders, ORDERS), partial(land_upload, returns, RETURNS)],
    )
    publish_csv_feeds(spark, *landed_paths, output_dir, table)
    export_path = join_path(
        output_dir, "exports", f"{uploaded_at:%Y%m%d_%H%M%S}", "joined_data_sample"
    )
    return export_sample(read_snapshot(spark, output_dir, missing_ok=True), export_path)


def upload_publish_and_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run both full feeds through the upload pipeline and return the 100-row CSV sample."""
    output_dir = output_dir or new_scratch_path(spark, "upload")
    orders, returns = read_feeds(spark, data_dir)
    sample = process_upload(
        spark,
        with_csv_headers(orders, ORDERS),
        with_csv_headers(returns, RETURNS),
        join_path(output_dir, "landing"),
        output_dir,
    )
    return with_snake_case_names(sample)
