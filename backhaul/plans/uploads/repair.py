"""Repair uploads that were rejected for formatting mistakes rather than missing data.

Handles semicolon-delimited spreadsheet exports, retyped headers, and files swapped in the upload
form. All of these can be fixed without changing any data values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS, ORDERS, RETURNS, Feed
from backhaul.functions.csv_text import to_csv_record, fields_of, records_of
from backhaul.functions.text import blank_to_null, fold_spelling
from backhaul.operators.uploads import text_column, with_header_status
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path


def repair_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads with both texts mended, and the ``repairs`` made: separator, names and swap.

    A header with semicolons and no commas sets its file's separator. A name that equals a known
    one but for case and spaces becomes that name. Two texts change places if each then has the
    required columns.
    """
    for feed in FEEDS:
        uploads = _repair_csv_text(uploads, text_column(feed))
    orders, returns = (F.col(text_column(feed)) for feed in FEEDS)
    is_swapped = (
        _has_required_headers(orders, RETURNS)
        & _has_required_headers(returns, ORDERS)
        & ~_has_required_headers(orders, ORDERS)
    )
    repair_labels = [
        F.when(orders[repair] | returns[repair], repair)
        for repair in ("separator", "names")
    ]
    return uploads.withColumns(
        {
            text_column(ORDERS): F.when(is_swapped, returns["text"]).otherwise(
                orders["text"]
            ),
            text_column(RETURNS): F.when(is_swapped, orders["text"]).otherwise(
                returns["text"]
            ),
            "repairs": blank_to_null(
                F.concat_ws(",", *repair_labels, F.when(is_swapped, "swap"))
            ),
        }
    )


def recover_refused_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix delimiters, header names and swapped files in rejected uploads, then revalidate them."""
    validated_df = with_header_status(read_table(spark, data_dir, "csv_uploads"))
    rejected_df = validated_df.filter(F.col("status") != "ok").withColumnRenamed(
        "status", "refused_as"
    )
    store = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "repairs"), "repaired_uploads"
    )
    repaired_df = store.replace(
        with_header_status(repair_uploads(materialize(rejected_df)))
    )
    return repaired_df.select(
        "upload_id", "refused_as", "repairs", "status", "problem_columns"
    )


def _repair_csv_text(uploads: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with a struct of the repaired ``text``, ``header`` and repair flags."""
    lines, uses_semicolons, raw_header, header = map(
        F.col, ("_lines", "_semicolons", "_names", "_header")
    )
    header_line = F.coalesce(F.get(lines, 0), F.lit(""))
    records = F.transform(
        F.slice(lines, 2, F.array_size(lines)),
        lambda line: F.when(
            uses_semicolons, to_csv_record(fields_of(line, ";"))
        ).otherwise(line),
    )
    repaired_csv = F.struct(
        F.concat_ws("\n", to_csv_record(header), records).alias("text"),
        header.alias("header"),
        uses_semicolons.alias("separator"),
        (raw_header != header).alias("names"),
    )
    return (
        uploads.withColumn("_lines", records_of(text_col))
        .withColumn(
            "_semicolons", header_line.contains(";") & ~header_line.contains(",")
        )
        .withColumn(
            "_names",
            F.when(uses_semicolons, fields_of(header_line, ";")).otherwise(
                fields_of(header_line)
            ),
        )
        .withColumn("_header", F.transform(raw_header, _normalize_header_name))
        .withColumn(text_col, repaired_csv)
        .select(*uploads.columns)
    )


def _normalize_header_name(name: Column) -> Column:
    known_headers = (ORDERS.headers | RETURNS.headers).values()
    return F.coalesce(
        *[
            F.when(fold_spelling(name) == header.lower(), header)
            for header in known_headers
        ],
        name
    )


def _has_required_headers(repaired_csv: Column, feed: Feed) -> Column:
    return (
        F.array_size(
            F.array_except(F.lit(feed.required_headers), repaired_csv["header"])
        )
        == 0
    )
