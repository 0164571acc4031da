"""Read and write Parquet, JSON, CSV and ORC with options for lossless round trips."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.functions.csv_text import ends_inside_quotes
from backhaul.functions.text import column
from backhaul.functions.value_types import STORAGE_TYPES, infer_column_type
from backhaul.sources.storage import is_single_file
from backhaul.sources.workspace import materialize

FORMATS = ("parquet", "json", "csv", "orc")

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180: a header row, with quotes escaped by doubling. Backslashes are treated literally.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Files with multiline fields are not splittable, so keep part files small.
        "maxRecordsPerFile": "1000000",
    },
    "json": _TIMESTAMP_OPTIONS,
}

# Parquet and ORC have built-in compression. Gzip is not splittable, so keep part files small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "1000000",
}

# Without enforceSchema=false, a file with reordered headers would be read with its values swapped.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "enforceSchema": "false"}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    compress_text: bool = False,
) -> None:
    """Write part files and then a ``_SUCCESS`` marker to ``path``. Fails if it already exists.

    With ``compress_text``, CSV and JSON output is gzipped. ``read_files`` can read it directly.
    """
    _check_format(file_format)
    writer = df.write.options(
        **_SUCCESS_MARKER_OPTIONS, **WRITE_OPTIONS.get(file_format, {})
    )
    if compress_text and file_format in ("csv", "json"):
        writer = writer.options(**_GZIP_OPTIONS)
    writer.save(str(path), file_format, partitionBy=list(partition_by))


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a file or folder, inferring the schema if none is given.

    ``multiline`` applies to CSV only; see ``read_csv``.
    """
    _check_format(file_format)
    if file_format != "csv":
        return spark.read.load(str(path), format=file_format, schema=schema)
    df = read_csv(spark, path, schema, multiline)
    return df if schema else infer_types(df)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with a header. Without a schema, all columns are strings.

    Short records are padded with nulls, long records are truncated, and empty fields are null.

    Args:
        multiline: Whether quoted fields contain line breaks. Spark cannot split multiline files
            across tasks, so by default this is detected with a quick scan of the lines. Pass an
            explicit value to skip the scan.
    """
    if multiline is None:
        multiline = has_multiline_fields(spark, path)
    # A single file cannot have conflicting headers, and the check rejects blank or duplicate names.
    skip_header_check = schema is None and is_single_file(spark, path)
    if schema is None and multiline:
        schema = read_header(spark, path).schema
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(
        str(path), schema, multiLine=multiline, enforceSchema=skip_header_check
    )


def read_header(spark: SparkSession, path: str) -> DataFrame:
    """Return an empty DataFrame with the ``read_csv`` columns, reading only the first record."""
    # Avoid multiline mode where possible: its header detection fails on file names with brackets.
    first_line = spark.read.text(str(path)).select(ends_inside_quotes("value")).first()
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(str(path), multiLine=bool(first_line and first_line[0])).limit(0)


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field in the CSV files contains a line break."""
    return not spark.read.text(str(path)).filter(ends_inside_quotes("value")).isEmpty()


def read_csv_with_sample(
    spark: SparkSession, path: str, rate: float
) -> tuple[DataFrame, DataFrame]:
    """Return the CSV data as strings and a rough sample taken during multiline detection.

    Sampled lines are parsed individually, so the sample may include headers and fragments of
    multiline records. This is acceptable for estimates.
    """
    sampled_line = F.when(F.rand(seed=1) < rate, F.col("value")).alias("drawn")
    lines = spark.read.text(str(path)).select(
        sampled_line, ends_inside_quotes("value").alias("is_open")
    )
    scan_df = materialize(lines.filter(F.col("drawn").isNotNull() | F.col("is_open")))
    df = read_csv(spark, path, multiline=not scan_df.filter("is_open").isEmpty())
    if not df.columns:
        return df, df
    record = F.from_csv("drawn", df.schema.toDDL(), _CSV_DIALECT).alias("record")
    return df, scan_df.dropna().select(record).select("record.*")


def infer_types(df: DataFrame, keep_text: Collection[str] = ()) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values.

    Columns in ``keep_text`` are left unchanged. The scan is skipped if no columns need inference.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep_text
    ]
    if not string_cols:
        return df
    types = df.agg(*[infer_column_type(name) for name in string_cols]).first()
    return df.withColumns(
        {
            name: column(name).try_cast(STORAGE_TYPES[dtype])
            for name, dtype in zip(string_cols, types)
        }
    )


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
