"""Register folders as external catalog tables and query them with SQL."""

from collections.abc import Mapping, Sequence
from itertools import takewhile
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from backhaul.errors import BackhaulError
from backhaul.functions.text import quoted
from backhaul.session import session_settings
from backhaul.sources import storage
from backhaul.sources.versioned import PartitionedTable

_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


class TableName(NamedTuple):
    database: str = "default"
    table: str = "joined_data"

    def __str__(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"


class FolderLayout(NamedTuple):
    """Metadata needed to read a folder as an external table."""

    location: str
    file_format: str
    schema: StructType
    partitions: Sequence[str]
    options: Mapping[str, str]


SNAPSHOT_TABLE = TableName()

# Checking for a table and creating it is not atomic, so concurrent runs must hold this lock.
_CATALOG_LOCK = Lock()


def register_table(spark: SparkSession, name: TableName, folder: str) -> None:
    """Register an unpartitioned Parquet folder as an external table, without copying the data.

    The schema is inferred from the files, and the database is created if needed. An existing table
    with the same schema has its location updated atomically, so it stays available to queries.
    """
    location = storage.qualify_path(spark, folder)
    schema = spark.read.parquet(location).schema
    with _CATALOG_LOCK:
        if _reuse_or_drop_table(spark, name, schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_string_literal(location)}")
            spark.catalog.refreshTable(str(name))
        else:
            spark.catalog.createTable(
                str(name), path=location, source="parquet", schema=schema
            )


def register_folder(spark: SparkSession, name: TableName, layout: FolderLayout) -> None:
    """Register a folder of any file format as an external table and sync its partitions."""
    options = {**layout.options, "path": storage.qualify_path(spark, layout.location)}
    options_sql = ", ".join(
        f"{key} {_string_literal(value)}" for key, value in sorted(options.items())
    )
    source_sql = f"USING {layout.file_format} OPTIONS ({options_sql})"
    if layout.partitions:
        source_sql += f" PARTITIONED BY ({', '.join(map(quoted, layout.partitions))})"
    with _CATALOG_LOCK:
        if not _reuse_or_drop_table(spark, name, layout.schema, description=source_sql):
            columns = layout.schema.toDDL()
            comment = _string_literal(source_sql)
            spark.sql(f"CREATE TABLE {name} ({columns}) {source_sql} COMMENT {comment}")
    if layout.partitions:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(str(name))


def register_partitions(name: TableName, store: PartitionedTable) -> None:
    """Register the current location of each partition, enabling partition pruning in SQL."""
    spark = store.spark
    partition_col = quoted(store.by)
    schema = store.read().schema
    if not _reuse_or_drop_table(spark, name, schema):
        root = _string_literal(storage.qualify_path(spark, store.path))
        table_ddl = f"({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_col})"
        spark.sql(f"CREATE TABLE {name} {table_ddl} LOCATION {root}")
    for value, folder in store.folders().items():
        partition_spec = f"PARTITION ({partition_col} = {_string_literal(value)})"
        location = _string_literal(folder)
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_spec} LOCATION {location}"
        )
        spark.sql(f"ALTER TABLE {name} {partition_spec} SET LOCATION {location}")
    spark.catalog.refreshTable(str(name))


def run_sql(
    spark: SparkSession, query: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL with ANSI double-quoted identifiers, as in ``SELECT "Customer ID" FROM ...``.

    ``args`` binds named parameters such as ``:day``.
    """
    with session_settings(spark, _ANSI_QUOTING_SETTINGS):
        return spark.sql(query, args=dict(args) if args else None)


def _reuse_or_drop_table(
    spark: SparkSession,
    name: TableName,
    schema: StructType,
    description: str | None = None,
) -> bool:
    """Return whether the table exists and matches ``schema`` and, if given, ``description``.

    Creates the database if it is missing and drops a mismatched table so it can be recreated.
    """
    if not spark.catalog.databaseExists(quoted(name.database)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name.database)}")
    if not spark.catalog.tableExists(str(name)):
        return False
    # Dropping an external table removes only metadata; dropping a managed table deletes its data.
    table = spark.catalog.getTable(str(name))
    if table.tableType != "EXTERNAL":
        raise BackhaulError(f"{name} exists and is not an external table")
    # In DESCRIBE output, the first row without a data type starts the partition section.
    column_rows = takewhile(
        lambda row: row.data_type, spark.sql(f"DESCRIBE {name}").collect()
    )
    actual_cols = [(row.col_name, row.data_type) for row in column_rows]
    expected_cols = [(field.name, field.dataType.simpleString()) for field in schema]
    if actual_cols == expected_cols and description in (None, table.description):
        return True
    spark.sql(f"DROP TABLE {name}")
    return False


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
