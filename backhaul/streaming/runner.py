"""Helpers to start streaming queries with consistent settings and await their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from backhaul.session import session_settings
from backhaul.sources.storage import join_path

# Use RocksDB because state that is never evicted would outgrow the executor heap. Values already
# set on the session take precedence over these defaults.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to(
    df: DataFrame, output_dir: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name`` with exactly-once semantics across restarts."""
    writer = df.writeStream.format("parquet").option(
        "path", join_path(output_dir, name)
    )
    return _start_query(df.sparkSession, writer, output_dir, name, trigger_interval)


def read_appended(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the committed rows of a table written by ``append_to``."""
    return spark.read.parquet(join_path(output_dir, name))


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its id to ``process_batch``. A restart may replay the last one."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, output_dir, name, trigger_interval)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise its exception if it failed."""
    query.awaitTermination()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint = join_path(output_dir, "checkpoints", name)
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
