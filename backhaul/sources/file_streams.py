"""Stream uploads from a folder that may contain a large number of small files."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.sources import storage
from backhaul.sources.tables import MAX_FILE_AGE_OPTIONS

_DISCOVERY_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_CACHE_SIZE_KEY = "spark.sql.hive.filesourcePartitionFileCacheSize"

# File systems where fetching file status on the driver is faster than launching a task for it.
_FAST_LISTING_SCHEMES = ("file:", "hdfs:", "viewfs:")


def stream_uploads(
    spark: SparkSession,
    folder: str,
    prefix: str,
    file_format: str,
    schema: StructType | None = None,
    **options: object,
) -> DataFrame:
    """Stream the files and part-file directories in ``folder`` whose names start with ``prefix``.

    Each row includes its ``source_file`` and ``split_start``, the byte offset of its input split.
    Non-matching files are never opened.
    """
    folder = storage.qualify_path(spark, folder)
    reader = _create_listing_session(spark, folder).readStream.options(
        **MAX_FILE_AGE_OPTIONS, **options
    )
    # List the whole folder. With a glob, Spark would look up each match individually on every
    # poll for new files, including those already processed.
    df = reader.load(
        storage.escape_glob(folder), file_format, schema, recursiveFileLookup=True
    )
    df = df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    return _bind_to_session(
        spark,
        df.filter(F.col("source_file").rlike(_build_path_pattern(folder, prefix))),
    )


def _build_path_pattern(folder: str, prefix: str) -> str:
    """Build a regex for upload paths, matching ``folder`` by depth since paths are URL-encoded."""
    depth = len(re.findall("[^/]+", folder))
    part_pattern = "(?:/[^/=]*+=[^/]*+)*/[^/]++"
    return rf"\A(?:[^/]++/++){{{depth}}}{re.escape(prefix)}[^/]*+(?:{part_pattern})?\z"


def _create_listing_session(spark: SparkSession, folder: str) -> SparkSession:
    """Copy the session with settings that avoid one listing task per file in a micro-batch.

    Spark lists a micro-batch's files again before reading them, using the config of the session
    that created the reader. On object stores each lookup is a request, so lookups are spread over
    one task per core. The file status cache is disabled because each file is read only once.
    Values set explicitly on ``spark`` take precedence.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {_DISCOVERY_PARALLELISM_KEY: str(cores), _FILE_CACHE_SIZE_KEY: "0"}
    if folder.startswith(_FAST_LISTING_SCHEMES):
        settings[_DISCOVERY_THRESHOLD_KEY] = str(2**31 - 1)
    session = spark.newSession()
    for key, value in (
        settings | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a stream to ``spark`` so its query is visible to ``spark.streams`` and its listeners."""
    view_name = f"uploads_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
