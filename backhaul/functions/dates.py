"""Expressions for dates and UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.text import column

# Matches yyyy-MM-dd, excluding the invalid year 0000.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a valid calendar date in exactly ``yyyy-MM-dd`` format.

    Invalid values become null. With ``strict``, invalid non-blank values fail the query.
    """
    text = column(text)
    parsed = F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Not a yyyy-MM-dd date: "), text))
    return F.coalesce(parsed, F.when(text != "", parse_error))


def timestamp_ntz_literal(moment: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def extract_date(moment: Column | str) -> Column:
    """Extract the date from a ``timestamp_ntz`` value."""
    return column(moment).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(column(date_col), "week")


def format_year_month(moment: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(extract_date(moment).cast("string"), 1, 7)


def period_start(moment: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    offset_micros = F.pmod(
        F.unix_micros(to_timestamp_ltz(moment)), interval // timedelta(microseconds=1)
    )
    return F.timestamp_add("MICROSECOND", -offset_micros, column(moment))


def compact_stamp(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, truncating fractional seconds."""
    return F.translate(F.substring(column(moment).cast("string"), 1, 19), " -:", "_")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between ``timestamp_ntz`` values as a microsecond-precision decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def to_timestamp_ltz(moment: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal("1970-01-01"), moment)
    )


def to_timestamp_ntz(moment: Column | str) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(column(moment)),
        timestamp_ntz_literal("1970-01-01"),
    )
