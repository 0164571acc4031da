"""Recover dates that the snapshot stores as null because they use an unexpected format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, Feed, union_feeds
from backhaul.functions.dates import extract_date, parse_date
from backhaul.functions.text import is_blank
from backhaul.operators.skew import lookup
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import materialize

# Three numeric date parts, with an optional time suffix and surrounding spaces.
_DATE_PATTERN_TEMPLATE = r"\A *{}(?:[ T][0-9]{{1,2}}:[0-9:.]+Z?)? *\z"
_YEAR_FIRST_PATTERN = _DATE_PATTERN_TEMPLATE.format(
    r"([1-9][0-9]{3})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})"
)
_COMPACT_PATTERN = _DATE_PATTERN_TEMPLATE.format(r"([1-9][0-9]{3})([0-9]{2})([0-9]{2})")
_YEAR_LAST_PATTERN = _DATE_PATTERN_TEMPLATE.format(
    r"([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([1-9][0-9]{3})"
)

_PARSED_DATE_TYPE = "struct<layout: string, recovered_date: date>"


def recover_dates(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Return the most likely format (``layout``) and date for each line with an unparseable date.

    Whether ``04/03/2024`` is day-first or month-first is inferred per file. The format that yields
    more valid dates is chosen; ties go to the one whose dates are closer to the landing date, then
    to day-first. A value that is invalid in its file's format falls back to the other one. Layout
    and date are null if no format yields a valid date.
    """

    def parse_candidates(lines: DataFrame, feed: Feed) -> DataFrame:
        text = F.col(feed.date_column)
        return lines.filter(~is_blank(text) & parse_date(text).isNull()).select(
            *LINE_KEY,
            extract_date("landed_at").alias("landed_on"),
            text.alias("date_text"),
            F.coalesce(
                _parse_date_with_pattern(text, _YEAR_FIRST_PATTERN),
                _parse_date_with_pattern(text, _COMPACT_PATTERN),
            ).alias("year_first"),
            _parse_date_with_pattern(text, _YEAR_LAST_PATTERN, "$3-$2-$1").alias(
                "day_first"
            ),
            _parse_date_with_pattern(text, _YEAR_LAST_PATTERN, "$3-$1-$2").alias(
                "month_first"
            ),
        )

    def score_format(format_name: str) -> Column:
        distance = F.sum(F.abs(F.datediff("landed_on", format_name)))
        return F.array(F.count(format_name), -F.zeroifnull(distance))

    candidates = materialize(union_feeds(order_lines, return_lines, parse_candidates))
    inferred_formats = candidates.groupBy("feed", "file_id").agg(
        (score_format("month_first") > score_format("day_first")).alias(
            "month_comes_first"
        )
    )
    year_first, day_first, month_first = (
        F.when(
            F.col(name).isNotNull(),
            F.struct(F.lit(name), F.col(name)).cast(_PARSED_DATE_TYPE),
        )
        for name in ("year_first", "day_first", "month_first")
    )
    preferred_candidate = F.when(F.col("month_comes_first"), month_first).otherwise(
        day_first
    )
    return (
        lookup(candidates, inferred_formats, ["feed", "file_id"])
        .withColumn(
            "reading",
            F.coalesce(year_first, preferred_candidate, day_first, month_first),
        )
        .select("feed", *LINE_KEY, "date_text", "reading.*")
    )


def recover_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a replacement for each unparseable date by inferring its file's date format."""
    return recover_dates(*read_feeds(spark, data_dir))


def _parse_date_with_pattern(
    text: Column, pattern: str, ymd_replacement: str = "$1-$2-$3"
) -> Column:
    normalized = F.regexp_replace(text, pattern, ymd_replacement)
    return F.when(text.rlike(pattern), normalized.try_cast("date"))
