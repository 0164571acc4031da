"""Column expressions for parsing and formatting CSV text.

``from_csv`` requires a single schema for all rows. These expressions split text without a schema,
so each file in a table of files can be parsed using its own header.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.text import blank_to_null, column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_OPEN_QUOTE = '"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|[^",][^,]*+)?+,)*+{_OPEN_QUOTE}\z'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_MULTILINE_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FIRST_LINE = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def records_of(text: Column | str, multiline: bool = False) -> Column:
    """Split text on LF or CRLF into non-empty records, stripping any leading byte-order mark.

    With ``multiline``, a line break inside a quoted field does not end the record.
    """
    text = column(text)
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    lines = F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")
    if multiline:
        records = F.regexp_extract_all(body, F.lit(_MULTILINE_RECORD), 1)
        lines = F.when(text.contains('"'), records).otherwise(lines)
    return F.array_remove(lines, "")


def parse_header(text: Column | str) -> Column:
    """Parse the first record, as defined by ``records_of``, without splitting the remaining text."""
    line = F.regexp_extract(column(text), _FIRST_LINE, 1)
    return F.flatten(
        F.transform(F.array_remove(F.array(line), ""), lambda header: fields_of(header))
    )


def fields_of(record: Column | str, separator: Literal[",", ";"] = ",") -> Column:
    """Split a record into unquoted fields, unescaping doubled quotes inside quoted fields."""
    record = column(record)
    pattern = f'({_OPEN_QUOTE}"|[^{separator}]*+){separator}'
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(pattern), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, separator))


def to_csv_record(fields: Column | str) -> Column:
    """Join fields into a comma-separated record, quoting them where needed."""
    return F.array_join(F.transform(column(fields), _quote), ",")


def field_at(fields: Column | str, position: Column | str) -> Column:
    """Return the field at a 1-based position; null if it is empty, missing or the position is 0."""
    return blank_to_null(F.get(column(fields), column(position).cast("int") - 1))


def ends_inside_quotes(line: Column | str) -> Column:
    """Check whether a line ends inside a quoted field that continues on the next line."""
    return column(line).contains('"') & column(line).rlike(_ENDS_INSIDE_QUOTES)


def _quote(field: Column) -> Column:
    quoted_field = F.format_string('"%s"', F.replace(field, F.lit('"'), F.lit('""')))
    return F.when(field.contains(",") | field.contains('"'), quoted_field).otherwise(
        field
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
