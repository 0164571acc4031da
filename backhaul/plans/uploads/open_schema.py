"""Build one snapshot from uploads with different headers, preserving all extra columns.

Extra fields are packed into one map per row for the join, so only the columns present in each
file are shuffled. The maps are expanded into typed columns after the join.
"""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, Feed, run_for_both_feeds
from backhaul.frames import union_all
from backhaul.functions.csv_text import field_at
from backhaul.functions.value_types import STORAGE_TYPES, infer_column_type
from backhaul.operators.snapshot import (
    TIMESTAMP_COLUMN,
    build_snapshot,
    with_csv_headers,
    with_snake_case_names,
)
from backhaul.operators.uploads import accepted_files, explode_records
from backhaul.plans.publishing.snapshot import register_snapshot, get_snapshot_store
from backhaul.plans.uploads.joining import write_validation_results
from backhaul.session import run_concurrently
from backhaul.sources.catalog import TableName
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize, new_scratch_path


def build_open_schema_snapshot(uploads: DataFrame) -> DataFrame:
    """Join each accepted upload and add a column for every extra header.

    Each column gets the narrowest type that fits its values across all uploads, so ``1.5`` in one
    file and ``2`` in another produce a double. Headers that collide with another column name,
    ignoring case, get a numeric suffix.
    """
    spark = uploads.sparkSession
    orders, returns = run_for_both_feeds(
        spark, lambda feed: materialize(_parse_feed_records(uploads, feed))
    )
    types = _infer_extra_column_types([orders, returns])
    joined_df = build_snapshot(orders, returns, within=["upload_id"])
    base_cols = [
        name
        for name in joined_df.columns
        if name not in (TIMESTAMP_COLUMN, *map(_extras, FEEDS))
    ]

    used_names = {
        name.lower() for name in (*base_cols, *with_snake_case_names(joined_df).columns)
    }
    extra_cols = [
        F.col("_extras")[header]
        .try_cast(STORAGE_TYPES[types[header]])
        .alias(_make_unique_column_name(header, used_names))
        for header in sorted(types)
    ]
    extras_map = F.map_concat(
        *[F.coalesce(_extras(feed), F.create_map()) for feed in FEEDS]
    )
    return joined_df.withColumn("_extras", extras_map).select(
        *base_cols, *extra_cols, TIMESTAMP_COLUMN
    )


def publish_open_schema_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "default",
    table: str = "joined_uploads",
) -> DataFrame:
    """Publish all accepted uploads, including extra columns, and update the catalog table."""
    output_dir = output_dir or new_scratch_path(spark, "open-schema")
    uploads = read_table(spark, data_dir, "csv_uploads")
    snapshot, _ = run_concurrently(
        spark,
        [
            lambda: build_open_schema_snapshot(uploads),
            lambda: write_validation_results(uploads, output_dir),
        ],
    )
    if snapshot.isEmpty():
        return with_snake_case_names(snapshot)
    table_name = TableName(database, table)
    get_snapshot_store(spark, output_dir).write(snapshot)
    register_snapshot(spark, output_dir, table_name)
    return with_snake_case_names(spark.table(str(table_name)))


def _extras(feed: Feed) -> str:
    return f"_{feed.name}_extras"


def _parse_feed_records(uploads: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's records into its known columns and a map of all extra fields."""
    files = (
        accepted_files(uploads, feed)
        .withColumn(
            "names", F.array_except("header", F.lit(list(feed.headers.values())))
        )
        .withColumn(
            "positions", F.transform("names", lambda n: F.array_position("header", n))
        )
    )
    values = F.transform("positions", lambda position: field_at("fields", position))
    records = explode_records(files, feed.headers)
    records = records.withColumn(_extras(feed), F.map_from_arrays("names", values))
    return with_csv_headers(records, feed, keep=["upload_id", _extras(feed)])


def _infer_extra_column_types(feed_dfs: Iterable[DataFrame]) -> dict[str, str]:
    """Infer the type of each extra column, collecting only one row per column to the driver."""
    cells = union_all(
        [df.select(F.explode(_extras(feed))) for df, feed in zip(feed_dfs, FEEDS)]
    )
    return dict(cells.groupBy("key").agg(infer_column_type("value")).collect())


def _make_unique_column_name(header: str, used_names: set[str]) -> str:
    """Return a case-insensitively unique name for ``header`` and record it in ``used_names``."""
    base = header or "unnamed"
    candidates = (base if n == 1 else f"{base}_{n}" for n in count(1))
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name
