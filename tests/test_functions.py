"""Test column expressions. The malformed values are synthetic."""

import csv
import io
import itertools
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.functions.csv_text import ends_inside_quotes, fields_of, records_of
from backhaul.functions.dates import (
    compact_stamp,
    parse_date,
    to_timestamp_ltz,
    to_timestamp_ntz,
)
from backhaul.functions.fingerprints import multiset_fingerprint
from backhaul.functions.text import fold_spelling, loose_id
from backhaul.functions.value_types import infer_column_type
from tests.tables import BAD_DATES


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression("x")).collect()]

    return evaluate


def test_parse_date_accepts_only_valid_dates_in_exact_format(apply):
    assert apply(parse_date, ["2024-02-29", "0001-01-01"]) == [
        date(2024, 2, 29),
        date.min,
    ]
    assert set(apply(parse_date, [*BAD_DATES, "2024-03-04\n", "2024-13-01"])) == {None}


def test_strict_parse_date_raises_on_malformed_input_but_allows_null_and_empty(apply):
    def parse_strict(column):
        return parse_date(column, strict=True)

    assert apply(parse_strict, [None, "", "2024-01-02"]) == [
        None,
        None,
        date(2024, 1, 2),
    ]
    with pytest.raises(SparkRuntimeException, match="2024-3-4"):
        apply(parse_strict, ["2024-3-4"])


def test_timestamps_are_independent_of_session_time_zone(apply):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30, 0, 999_999)]

    def evaluate(expression):
        return apply(expression, dst_gap_timestamps, "timestamp_ntz")

    assert evaluate(compact_stamp) == ["20240310_023000"]
    assert evaluate(lambda column: F.unix_micros(to_timestamp_ltz(column))) == [
        1_710_037_800_999_999
    ]
    assert (
        evaluate(lambda column: to_timestamp_ntz(to_timestamp_ltz(column)))
        == dst_gap_timestamps
    )


def test_text_normalization_affects_only_ascii_characters(apply):
    texts = ["  Too   SMALL ", "\u00c9T\u00c9\t", "   ", None]
    assert apply(fold_spelling, texts) == ["too small", "\u00c9t\u00c9\t", None, None]
    assert apply(loose_id, [" 00a10 ", "\u00e9b", "000", "0 1"]) == [
        "A10",
        "\u00e9B",
        None,
        " 1",
    ]


def test_record_splitting_drops_only_leading_bom_and_empty_lines(apply):
    texts = ["\ufeff\r\na\r\n\n \nb\rc\n\ufeffd", "", "\n"]
    assert apply(records_of, texts) == [["a", " ", "b\rc", "\ufeffd"], [], []]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_field_parsing_round_trips_with_stdlib_csv_writer(apply, quoting):
    values = [
        "".join(chars)
        for n in range(3)
        for chars in itertools.product('a," \\', repeat=n)
    ]
    records = [list(pair) for pair in itertools.product(values, repeat=2)]
    records.append(['x", ' * 200_000, "after a huge field"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(fields_of, buffer.getvalue().splitlines()) == records


def test_distinguishes_unclosed_quotes_from_literal_quotes(apply):
    lines = ['a,"b', 'a,"b""', '"', 'a,"b"', 'a,12" frame', '"a,""b",c', "plain"]
    assert apply(ends_inside_quotes, lines) == [True] * 3 + [False] * 4


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        ("int", ["+007", "-2147483648", "0", "0" * 50 + "1", "", None]),
        ("bigint", ["1", "2147483648", "-9223372036854775808"]),
        ("decimal", ["1", "9223372036854775808", "9" * 38]),
        ("double", ["9" * 39]),
        ("double", ["1", ".5", "5.", "-1E-3"]),
        ("boolean", ["TRUE", "false"]),
        ("date", ["2024-02-29"]),
        ("timestamp", ["2024-02-29", "2024-03-10 02:30:00"]),
        ("string", ["1", "true"]),
        ("string", [None, ""]),
        *[
            ("string", [text])
            for text in (" 1", "NaN", "1d", ".", "2023-02-29 00:00:00", "1\n")
        ],
    ]
    rows = [
        (case_id, value)
        for case_id, (_, values) in enumerate(cases)
        for value in values
    ]
    types_df = (
        create_literal_df(spark, rows, "n int, x string")
        .groupBy("n")
        .agg(infer_column_type("x"))
    )
    assert [data_type for _, data_type in sorted(types_df.collect())] == [
        case[0] for case in cases
    ]


def test_fingerprints_ignore_row_order_but_not_duplicates_or_field_boundaries(spark):
    groups = [
        [("a", "b"), ("c", "")],
        [("c", ""), ("a", "b")],
        [("a", "b"), ("", "c")],
        [("ab", ""), ("c", "")],
        [("a", "b"), ("a", "b"), ("c", "")],
        [("a", "b"), ("c", ""), ("c", "")],
    ]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    df = create_literal_df(spark, rows, "n int, x string, y string")
    fingerprints = dict(df.groupBy("n").agg(multiset_fingerprint("x", "y")).collect())
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == len(groups) - 1
