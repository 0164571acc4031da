"""Profile and validate upload headers. Schema mismatches are the usual cause of a failed run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.csv_text import field_at
from backhaul.functions.value_types import infer_column_type
from backhaul.operators.uploads import (
    explode_records,
    split_files,
    uploaded_files,
    with_header_status,
)
from backhaul.sources.tables import read_table


def infer_file_schemas(uploads: DataFrame) -> DataFrame:
    """Return the name, inferred type and non-null count of each column in each uploaded file."""
    files = split_files(uploaded_files(uploads))
    # Append a blank record so header-only files produce rows. It does not affect types or counts.
    files = files.withColumn("records", F.array_append("records", ""))
    cells = explode_records(files, {}).select(
        "upload_id",
        "feed",
        "fields",
        F.posexplode_outer("header").alias("index", "column_name"),
    )
    return (
        cells.filter(F.col("index").isNotNull())
        .withColumn("ordinal", F.col("index") + 1)
        .withColumn("value", field_at("fields", "ordinal"))
        .groupBy("upload_id", "feed", "ordinal", "column_name")
        .agg(
            infer_column_type("value").alias("data_type"),
            F.count("value").alias("n_filled"),
        )
    )


def summarize_header_layouts(uploads: DataFrame) -> DataFrame:
    """Return file and record counts and first and last upload times per feed and header layout."""
    layout = F.when(F.array_size("header") > 0, F.array_join("header", "|"))
    layouts = (
        split_files(uploaded_files(uploads))
        .withColumn("layout", layout)
        .groupBy("feed", "layout")
        .agg(
            F.count("layout").alias("n_files"),
            F.sum(F.array_size("records")).alias("n_records"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )
    return layouts.filter(F.col("n_files") > 0)


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's schema from its header and all of its values."""
    return infer_file_schemas(read_table(spark, data_dir, "csv_uploads"))


def check_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file pair for required columns and report any that fail validation."""
    validated_df = with_header_status(read_table(spark, data_dir, "csv_uploads"))
    return validated_df.select("upload_id", "status", "problem_columns")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by summarizing the header layouts received for each feed."""
    return summarize_header_layouts(read_table(spark, data_dir, "csv_uploads"))
