"""Expressions for string columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: Column | str) -> Column:
    """Resolve a literal column name, or return a Column expression unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty. Whitespace does not count as blank."""
    return column(text).isNull() | (column(text) == "")


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.when(column(text) != "", column(text))


def fold_spelling(text: Column | str) -> Column:
    """Lowercase ASCII letters, trim and collapse spaces, and return null if the result is empty."""
    trimmed = F.trim(column(text))
    lowercased = F.when(_is_ascii(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    return F.when(trimmed != "", F.regexp_replace(lowercased, " {2,}", " "))


def loose_id(text: Column | str) -> Column:
    """Normalize an ID: trim spaces, strip leading zeros and uppercase ASCII; null if empty."""
    stripped = F.ltrim(F.trim(column(text)), F.lit("0"))
    uppercased = F.when(_is_ascii(stripped), F.upper(stripped)).otherwise(
        F.translate(stripped, ascii_lowercase, ascii_uppercase)
    )
    return F.when(stripped != "", uppercased)


def _is_ascii(text: Column) -> Column:
    """Check for ASCII text, where ``lower``/``upper`` can replace the much slower ``translate``."""
    return F.octet_length(text) == F.length(text)
