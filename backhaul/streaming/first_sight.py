"""Streaming deduplication that stores each row once, however often or late duplicates arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import materialize
from backhaul.streaming.runner import for_each_batch


def append_distinct(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``transform`` to unseen rows and append them to the incremental table ``table_name``.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation
    combines duplicates before the shuffle, so it is used instead: a row is new if its first and
    last micro-batch are the same. There is no watermark, so state is retained indefinitely.
    """
    spark = df.sparkSession
    table = IncrementalTable(spark, output_dir, table_name)
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across replays.
    deduplicated_df = (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # A replayed micro-batch is computed even if it is already stored, to rebuild its state.
        table.apply(
            transform(materialize(batch_df, spark)), once_as=f"batch-{epoch_id}"
        )

    return for_each_batch(
        deduplicated_df, process_batch, output_dir, table_name, every, "update"
    )
