"""Monitor job runs from a stream of polls. Late and duplicate polls are processed normally."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from backhaul.frames import union_all
from backhaul.functions.dates import seconds_between
from backhaul.operators.ranking import latest_per_group
from backhaul.operators.runs import (
    build_alerts,
    filter_polls_with_run_id,
    summarize_runs,
)
from backhaul.sources.tables import stream_table
from backhaul.sources.versioned import IncrementalTable
from backhaul.sources.workspace import new_scratch_path
from backhaul.streaming.first_sight import append_distinct
from backhaul.streaming.runner import await_termination, for_each_batch

ALERTS_TABLE = "live_alerts"
RUN_STATUS_TABLE = "run_status"
OVERRUN_AFTER = timedelta(minutes=30)


def get_alert_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the alert table, which has one row per job, run and outcome."""
    return IncrementalTable(spark, output_dir, ALERTS_TABLE)


def start_alerts(
    polls: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append an alert the first time a run reports each outcome. Alerts are never retracted."""
    raw_alerts = build_alerts(filter_polls_with_run_id(polls))
    alerts = raw_alerts.select("job_name", "run_id", "outcome", "severity", "subject")
    return append_distinct(alerts, output_dir, ALERTS_TABLE, trigger_interval)


def get_run_status_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table that stores the latest status of each run."""
    return IncrementalTable(
        spark, output_dir, RUN_STATUS_TABLE, merge=_get_latest_status
    )


def start_run_status(
    polls: DataFrame,
    output_dir: str,
    overrun_after: timedelta = OVERRUN_AFTER,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one status row per run. Each micro-batch upserts only the runs it has polls for."""
    table = get_run_status_table(polls.sparkSession, output_dir)
    elapsed_seconds = seconds_between(
        "first_seen", F.coalesce("finished_at", "observed_at")
    )
    status_df = summarize_runs(polls).select(
        "run_id",
        "job_name",
        "run_state",
        "first_seen",
        F.col("observed_at").alias("last_seen"),
        "finished_at",
        (elapsed_seconds > overrun_after.total_seconds()).alias("overran"),
    )
    return for_each_batch(
        status_df,
        lambda updates, _: table.apply(updates),
        output_dir,
        RUN_STATUS_TABLE,
        trigger_interval,
        "update",
    )


def stream_run_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as a run reports a terminal state, once per outcome."""
    output_dir = output_dir or new_scratch_path(spark, "live-alerts")
    await_termination(
        start_alerts(stream_table(spark, data_dir, "run_polls"), output_dir)
    )
    return get_alert_table(spark, output_dir).read()


def stream_run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live status table of all runs, flagging those that exceed 30 minutes."""
    output_dir = output_dir or new_scratch_path(spark, "run-status")
    await_termination(
        start_run_status(stream_table(spark, data_dir, "run_polls"), output_dir)
    )
    return get_run_status_table(spark, output_dir).read()


def _get_latest_status(parts: Sequence[DataFrame]) -> DataFrame:
    indexed_parts = [
        part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
    ]
    return latest_per_group(union_all(indexed_parts), ["run_id"], ["_part"]).drop(
        "_part"
    )
