"""Schema and row-level validation."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.errors import HeaderError
from backhaul.functions.text import blank_to_null, is_blank


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the missing required columns, sorted. Matching is case- and whitespace-sensitive."""
    return sorted(name for name in required if name not in df.columns)


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``HeaderError`` listing any required columns that the table is missing."""
    missing = missing_columns(df, required)
    if missing:
        raise HeaderError(
            f"Missing required columns in {table_name}: {', '.join(missing)}"
        )


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise ``HeaderError`` on duplicate column names, ignoring case as Spark does."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if name_counts[name.lower()] > 1})
    if duplicates:
        raise HeaderError(
            f"Columns would occur twice in the snapshot: {', '.join(duplicates)}"
        )


def missing_fields(required: Sequence[str]) -> Column:
    """Return a row's null or empty required fields as comma-separated names, or null if none."""
    return blank_to_null(
        F.concat_ws(",", *[F.when(is_blank(name), name) for name in required])
    )


def split_incomplete(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into complete rows, unchanged, and rejected rows with their ``missing_fields``."""
    is_incomplete = F.lit(False)
    for name in required:
        is_incomplete |= is_blank(name)
    rejected = df.filter(is_incomplete).withColumn(
        "missing_fields", missing_fields(required)
    )
    return df.filter(~is_incomplete), rejected
