"""Validation checks that quarantine invalid rows and files before they reach the snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, Feed, run_for_both_feeds, union_feeds
from backhaul.functions.dates import parse_date
from backhaul.functions.text import is_blank
from backhaul.operators.skew import salted_lookup
from backhaul.operators.validation import split_incomplete
from backhaul.sources.storage import join_path
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import replace_tables
from backhaul.sources.workspace import new_scratch_path

FeedValidator = Callable[[DataFrame, Feed, str], DataFrame]


def quarantine_rows(lines: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Write complete lines to ``valid`` and the rest to ``quarantine``; return the latter."""
    valid, rejected = split_incomplete(lines, feed.required_columns)
    return replace_tables(folder, valid=valid, quarantine=rejected)["quarantine"]


def date_report(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's blank and invalid date counts, first invalid value and date range."""
    text = F.col(feed.date_column)
    is_invalid = ~is_blank(text) & F.col("_day").isNull()
    invalid_line_no = F.when(is_invalid, F.col("line_no"))
    return (
        lines.withColumn("_day", parse_date(text))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_blank(text)).alias("n_blank"),
            F.count_if(is_invalid).alias("n_bad"),
            F.min(invalid_line_no).alias("first_bad_line"),
            F.min_by(text, invalid_line_no).alias("first_bad_value"),
            F.min("_day").alias("min_date"),
            F.max("_day").alias("max_date"),
        )
        .withColumn("accepted", F.col("n_bad") == 0)
    )


def gate_dates(lines: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Accept a file only if all its dates are parseable or blank, and return the date report.

    Lines of valid files are written to ``accepted`` with parsed dates. Other files are written to
    ``refused`` in full and unchanged, since a few unparseable dates make the rest unreliable too.
    """
    report = replace_tables(folder, date_report=date_report(lines, feed))["date_report"]
    rejected_files = report.filter(~F.col("accepted")).select("file_id")
    accepted = salted_lookup(lines, rejected_files, ["file_id"], "left_anti")
    replace_tables(
        folder,
        accepted=accepted.withColumn(feed.date_column, parse_date(feed.date_column)),
        refused=salted_lookup(lines, rejected_files, ["file_id"], "left_semi"),
    )
    return report


def quarantine_incomplete_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split both feeds into valid and rejected rows; report each rejected row's missing fields."""
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    rejected = _validate_both_feeds(spark, data_dir, output_dir, quarantine_rows)
    return rejected.select("feed", *LINE_KEY, "missing_fields")


def strict_date_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject files with unparseable dates instead of publishing nulls, and report on every file."""
    output_dir = output_dir or new_scratch_path(spark, "date-gate")
    return _validate_both_feeds(spark, data_dir, output_dir, gate_dates)


def _validate_both_feeds(
    spark: SparkSession, data_dir: str, output_dir: str, validator: FeedValidator
) -> DataFrame:
    def validate_feed(feed: Feed) -> DataFrame:
        return validator(
            read_table(spark, data_dir, feed.table),
            feed,
            join_path(output_dir, feed.name),
        )

    return union_feeds(*run_for_both_feeds(spark, validate_feed))
