"""Test writing a DataFrame in every supported format, using synthetic rows."""

from pathlib import Path

from pyspark.sql import functions as F

from backhaul.plans.serving.format_copies import write_copies
from backhaul.sources.formats import FORMATS
from tests.helpers import to_multiset


def test_text_format_copies_are_lossless_and_compressed(spark, out):
    reasons = [
        ' said "no", twice ',
        "two\r\nlines",
        "back\\slash",
        "größer",
        "NULL",
        None,
    ]
    df = spark.range(20_000, numPartitions=2).select(
        F.format_string("SO%010d", "id").alias("order_id"),
        F.get(F.array(*map(F.lit, reasons)), (F.col("id") % 6).cast("int")).alias(
            "reason"
        ),
    )
    expected = df.collect()
    copies_df = write_copies(df, out)
    assert to_multiset(copies_df) == to_multiset(
        [(*row, fmt) for row in expected for fmt in FORMATS]
    )

    raw_size = sum(len(value or "") for row in expected for value in row)
    for fmt in ("json", "csv"):
        compressed_size = sum(
            part.stat().st_size for part in Path(out, fmt).glob("*/part-*")
        )
        assert 0 < compressed_size < raw_size / 3
