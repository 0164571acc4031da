"""Alerts for finished runs and notifications for finished workflow executions.

Both are partitioned by outcome (``outcome=success`` and ``outcome=failure``) so that each
channel's sender reads only its own partition. The sender is responsible for delivery.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import FEEDS
from backhaul.operators.runs import (
    FAILURE_SEVERITY,
    POLL_ORDER,
    build_alerts,
    polled_run_id,
    summarize_runs,
)
from backhaul.operators.skew import lookup
from backhaul.session import run_concurrently
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

# Terminal workflow steps and their notification messages.
SUCCESS_STEP = "notify_success"
FAILURE_STEP = "notify_failure"
SUCCESS_MESSAGE = "ETL pipeline completed successfully"
FAILURE_MESSAGE = "ETL pipeline failed"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def run_alerts(polls: DataFrame) -> DataFrame:
    """Build exactly one alert for each run whose latest poll shows a terminal state."""
    return build_alerts(
        summarize_runs(polls).select("run_id", "job_name", "run_state", "observed_at")
    )


def notifications(steps: DataFrame, requests: DataFrame, polls: DataFrame) -> DataFrame:
    """Build one notification per execution that reached a notify step, using the last such step.

    Failures include the last step with an error. ``job_state`` is the latest state polled as of
    the notification time. ``payload`` contains the notification details and the request as JSON.
    """
    terminal_steps = materialize(_get_terminal_steps(steps))
    job_states = (
        lookup(
            polls,
            terminal_steps.select("request_id", "notified_at"),
            ["request_id"],
            "inner",
        )
        .filter(F.col("observed_at") <= F.col("notified_at"))
        .groupBy("request_id")
        .agg(F.max_by("run_state", F.struct(*POLL_ORDER)).alias("job_state"))
    )
    is_failure = F.col("outcome") == "failure"
    return (
        terminal_steps.join(job_states, "request_id", "left")
        .join(requests, "request_id", "left")
        .withColumn("input", F.struct(*requests.columns))
        .withColumn(
            "message", F.when(is_failure, FAILURE_MESSAGE).otherwise(SUCCESS_MESSAGE)
        )
        .select(
            "request_id",
            "notified_at",
            "message",
            F.when(is_failure, FAILURE_SEVERITY).alias("severity"),
            F.col("error.step_name").alias("failed_step"),
            "error.error_text",
            "job_state",
            "key_orders",
            "key_returns",
            _build_payload(is_failure).alias("payload"),
            "outcome",
        )
    )


def run_status_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one success or failure alert per finished run and quarantine polls without a run ID."""
    output_dir = output_dir or new_scratch_path(spark, "run-alerts")
    polls = read_table(spark, data_dir, "run_polls")
    alerts_table = VersionedTable(spark, output_dir, "run_alerts")
    quarantine_table = VersionedTable(spark, output_dir, "polls_without_run")
    alerts, _ = run_concurrently(
        spark,
        [
            lambda: alerts_table.replace(run_alerts(polls), partition_by=["outcome"]),
            lambda: quarantine_table.write(polls.filter(polled_run_id().isNull())),
        ],
    )
    return alerts


def workflow_notifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one notification per finished execution, with its failed step, job state and files."""
    notifications_df = notifications(
        read_table(spark, data_dir, "workflow_steps"),
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "run_polls"),
    )
    table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "workflow"), "notifications"
    )
    return table.replace(notifications_df, partition_by=["outcome"]).drop("outcome")


def _get_terminal_steps(steps: DataFrame) -> DataFrame:
    is_terminal = F.col("step_name").isin(SUCCESS_STEP, FAILURE_STEP)
    has_error = F.col("error_text").isNotNull()
    is_failure = F.col("ending.step_name") == FAILURE_STEP

    def get_last_step(condition: Column, *fields: str) -> Column:
        return F.max_by(F.struct(*fields), F.when(condition, F.col("step_no")))

    return (
        steps.filter(is_terminal | has_error)
        .groupBy("request_id")
        .agg(
            get_last_step(is_terminal, "step_name", "entered_at").alias("ending"),
            get_last_step(has_error, "step_name", "error_text").alias("error"),
        )
        .filter(F.col("ending").isNotNull())
        .select(
            "request_id",
            F.col("ending.entered_at").alias("notified_at"),
            F.when(is_failure, "failure").otherwise("success").alias("outcome"),
            F.when(is_failure, F.col("error")).alias("error"),
        )
    )


def _build_payload(is_failure: Column) -> Column:
    file_keys = F.struct(
        *[F.col(f"key_{feed.name}").alias(feed.name) for feed in FEEDS]
    )
    failure_payload = F.struct(
        "message",
        "input",
        F.col("error.error_text").alias("error_details"),
        F.col("job_state").alias("glue_status"),
        F.col("notified_at").alias("timestamp"),
        file_keys.alias("failed_files"),
    )
    return F.when(is_failure, F.to_json(failure_payload, _JSON_OPTIONS)).otherwise(
        F.to_json(F.struct("message", "input"), _JSON_OPTIONS)
    )
