"""Type inference for string columns.

Each value maps to a bitmask of compatible types. ``bit_and`` intersects the masks across a
column, map-side and in any order, and the narrowest remaining type becomes the column type.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.dates import DATE_PATTERN, parse_date
from backhaul.functions.text import column, is_blank

# Inferable types, narrowest first, mapped to their Spark storage types.
STORAGE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(38,0)",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

# Any other leading character implies a string, so most values skip the regexes below.
_VALID_LEADING_CHARS = "0123456789+-.tTfF"

# Sample size for choosing a column's fast-path check. It does not affect the inferred type.
_INFERENCE_SAMPLE_ROWS = 1_000

_INTEGER = r"\A[+-]?(?=[0-9])0*+[0-9]{0,38}\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_TIMESTAMP = rf"\A{DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def infer_column_type(text: Column | str, known_mask: int | None = None) -> Column:
    """Aggregate to the narrowest type that fits all non-blank values, defaulting to ``string``.

    ``known_mask`` is the bitmask of other values in the column, from ``sample_type_masks``.
    """
    mask = F.bit_and(_compatible_type_mask(column(text)))
    if known_mask is not None:
        mask = F.coalesce(mask.bitwiseAND(known_mask), F.lit(known_mask))
    candidates = [
        F.when(mask.bitwiseAND(_to_type_mask(name)) != 0, name)
        for name in STORAGE_TYPES
    ]
    return F.coalesce(*candidates, F.lit("string"))


def sample_type_masks(df: DataFrame, columns: Sequence[str]) -> dict[str, int | None]:
    """Return each column's type bitmask over its first rows, or None if they are all blank.

    Additional values can only clear bits, so a mask of 0 guarantees a string column.
    """
    sample = df.select([_compatible_type_mask(column(name)) for name in columns]).take(
        _INFERENCE_SAMPLE_ROWS
    )
    non_null_masks = (
        [row[i] for row in sample if row[i] is not None] for i in range(len(columns))
    )
    return {
        name: reduce(and_, masks) if masks else None
        for name, masks in zip(columns, non_null_masks)
    }


def matches_known_types(text: Column | str, known_mask: int | None) -> Column:
    """Cheaply check that a value cannot narrow ``known_mask``. Padded numbers never match."""
    text = column(text)
    if known_mask and known_mask & _to_type_mask("double"):
        max_digits = 9 if known_mask & _to_type_mask("int") else 18
        fraction_pattern = (
            "" if known_mask & _to_type_mask("decimal") else r"(?:\.[0-9]+)?"
        )
        number_pattern = (
            rf"\A(?:0|-?[1-9][0-9]{{0,{max_digits - 1}}}){fraction_pattern}\z"
        )
        return text.isNull() | text.rlike(number_pattern)
    if known_mask and known_mask & _to_type_mask("timestamp"):
        return text.isNull() | parse_date(text).isNotNull()
    return text.isNull()


def _to_type_mask(*type_names: str) -> int:
    return sum(1 << list(STORAGE_TYPES).index(name) for name in type_names)


def _compatible_type_mask(text: Column) -> Column:
    is_timestamp = (
        text.rlike(_TIMESTAMP) & parse_date(F.substring(text, 1, 10)).isNotNull()
    )
    return (
        F.when(is_blank(text), None)
        .when(~F.lit(_VALID_LEADING_CHARS).contains(F.substring(text, 1, 1)), 0)
        .when(
            text.rlike(_INTEGER),
            _integer_type_mask(text.try_cast(STORAGE_TYPES["decimal"])),
        )
        .when(text.rlike(_NUMBER), _to_type_mask("double"))
        .when(text.rlike(_BOOLEAN), _to_type_mask("boolean"))
        .when(parse_date(text).isNotNull(), _to_type_mask("date", "timestamp"))
        .when(is_timestamp, _to_type_mask("timestamp"))
        .otherwise(0)
    )


def _integer_type_mask(value: Column) -> Column:
    """Build the mask with range checks, since ``try_cast`` incurs an exception per overflow."""
    return (
        F.when(
            value.between(-(2**31), 2**31 - 1),
            _to_type_mask("int", "bigint", "decimal", "double"),
        )
        .when(
            value.between(-(2**63), 2**63 - 1),
            _to_type_mask("bigint", "decimal", "double"),
        )
        .otherwise(_to_type_mask("decimal", "double"))
    )
