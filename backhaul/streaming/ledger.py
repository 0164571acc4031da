"""Streaming results that are emitted once when their window closes and corrected for late data.

A watermark drops rows that arrive past its threshold and never closes the last window of an idle
feed. This module drops no rows. Each micro-batch is stored as summaries (partial aggregates) that
can be merged in any order, and the results for the affected keys are recomputed from them.

A result is *settled* once the event-time clock reaches its ``due_at``, and is then appended to the
ledger. If a late row changes it, a retraction and the new result are appended. Results that are not
yet due are stored separately as *open*. The clock is the maximum event time minus the allowed
lateness, or the latest time through which the producer has declared the input complete.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.frames import union_all
from backhaul.functions.dates import timestamp_ntz_literal
from backhaul.operators.skew import lookup
from backhaul.sources.storage import join_path, make_folder
from backhaul.sources.versioned import IncrementalTable, VersionedTable
from backhaul.streaming.runner import await_termination, for_each_batch

NO_DELAY = timedelta()


class Report(NamedTuple):
    """The definition of a two-stage aggregation over a stream.

    Attributes:
        name: The folder that holds the report's tables.
        keys: The non-null grouping columns shared by summaries and results.
        summarize: Aggregates rows into summaries, each with its latest event time in ``last_at``.
        derive: Computes results, each with a ``due_at``, from all summaries for a set of keys.
    """

    name: str
    keys: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]


class Ledger:
    """Manages a report's tables in an output folder.

    ``entries`` is the changelog for downstream consumers. Each row is a result with ``change`` set
    to 1 (insert) or -1 (retraction), and its micro-batch id as ``revision``.
    """

    def __init__(self, spark: SparkSession, output_dir: str, report: Report):
        self.spark = spark
        self.output_dir = output_dir
        self.report = report
        self.entries = IncrementalTable(spark, output_dir, report.name, "entries")
        self._summaries = IncrementalTable(spark, output_dir, report.name, "summaries")
        self._last_derived = VersionedTable(
            spark, output_dir, report.name, "last_derived"
        )
        self._marks = join_path(output_dir, "completeness_marks")

    def declare_complete(self, cutoff: datetime) -> None:
        """Mark the input as complete through ``cutoff`` (UTC) for all jobs in the output folder."""
        marker_df = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(cutoff).alias("clock")
        )
        marker_df.write.mode("append").parquet(self._marks)

    def start(
        self,
        df: DataFrame,
        max_delay: timedelta | None = NO_DELAY,
        every: str | None = None,
        on_settled: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Start the query. If ``max_delay`` is None, only ``declare_complete`` advances the clock.

        ``on_settled`` is called with each micro-batch's new results and its id. It may be called
        twice for the same micro-batch if a run is interrupted.
        """
        make_folder(self.spark, self._marks)
        markers_df = self.spark.readStream.schema("clock timestamp_ntz").parquet(
            self._marks
        )

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            is_marker = F.col("clock").isNotNull()
            summaries_df = self.report.summarize(batch_df.filter(~is_marker))
            if max_delay is not None:
                summaries_df = summaries_df.withColumn(
                    "clock", F.col("last_at") - max_delay
                )
            updates_df = union_all(
                [summaries_df, batch_df.filter(is_marker).select("clock")]
            )
            self._summaries.apply(
                updates_df.withColumn("revision", F.lit(epoch_id)), f"batch-{epoch_id}"
            )
            self._settle(epoch_id)
            if on_settled:
                is_new = (F.col("revision") == epoch_id) & (F.col("change") > 0)
                on_settled(self.entries.read().filter(is_new), epoch_id)

        stream_df = union_all([df, markers_df])
        return for_each_batch(
            stream_df, process_batch, self.output_dir, self.report.name, every
        )

    def catch_up(
        self, df: DataFrame, complete_through: datetime | None = None
    ) -> DataFrame:
        """Process the available data and return all results.

        With ``complete_through``, settle and return only the results that are final by that time.
        """
        if complete_through is None:
            await_termination(self.start(df))
            return self.results()
        self.declare_complete(complete_through)
        await_termination(self.start(df, max_delay=None))
        return self.settled().drop("revision")

    def settled(self) -> DataFrame:
        """Return the ledger's active results, each with the ``revision`` that wrote it."""
        return _get_active_entries(self.entries.read())

    def open(self) -> DataFrame:
        """Return the provisional results that are not yet due, based on the rows seen so far."""
        return self._last_derived.read().filter("is_open").drop("is_open")

    def results(self) -> DataFrame:
        """Return the settled and open results, which together cover every input row."""
        return self.settled().drop("revision").unionByName(self.open())

    def _settle(self, epoch_id: int) -> None:
        """Recompute results for the updated and open keys, and append the changes to the ledger."""
        keys = list(self.report.keys)
        label = f"batch-{epoch_id}"
        if not self._last_derived.has(label):
            summaries_df = self._summaries.read()
            affected_dfs = [summaries_df.filter(F.col("revision") == epoch_id)]
            affected_dfs += [self.open()] if self._last_derived.exists() else []
            affected_summaries_df = lookup(
                summaries_df,
                union_all(affected_dfs).select(keys).distinct(),
                keys,
                "left_semi",
            )
            is_due = F.col("due_at") <= summaries_df.agg(F.max("clock")).scalar()
            derived_df = self.report.derive(affected_summaries_df).withColumn(
                "is_open", ~is_due.eqNullSafe(True)
            )
            self._last_derived.write(derived_df.drop("due_at"), label)

        derived_df = self._last_derived.read()
        due_df = derived_df.filter(~F.col("is_open")).drop("is_open")
        changes_df = due_df.withColumn("change", F.lit(1))
        if self.entries.exists():
            derived_keys_df = derived_df.select(keys).distinct()
            existing_df = lookup(
                self.entries.read(), derived_keys_df, keys, "left_semi"
            )
            changes_df = (
                changes_df.union(existing_df.select(*due_df.columns, -F.col("change")))
                .groupBy(due_df.columns)
                .agg(F.sum("change").cast("int").alias("change"))
                .filter(F.col("change") != 0)
            )
        self.entries.apply(changes_df.withColumn("revision", F.lit(epoch_id)), label)


def _get_active_entries(entries_df: DataFrame) -> DataFrame:
    return (
        entries_df.groupBy(entries_df.drop("change", "revision").columns)
        .agg(F.sum("change").alias("change"), F.max("revision").alias("revision"))
        .filter(F.col("change") > 0)
        .drop("change")
    )
