"""Job and workflow health metrics. Runs may be heavily skewed toward a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.dates import extract_date, seconds_between
from backhaul.functions.text import blank_to_null
from backhaul.operators.runs import (
    POLL_ORDER,
    filter_polls_with_run_id,
    outcome,
    summarize_runs,
)
from backhaul.operators.sequences import with_window_columns
from backhaul.sources.tables import read_table
from backhaul.sources.workspace import materialize

NO_SUCCESSOR = "(none)"
UNKNOWN_CAUSE = "(no error text)"


def compute_run_health(polls: DataFrame) -> DataFrame:
    """Compute run counts by outcome and median and max duration, per job and first poll date."""
    keys = ["job_name", "run_date"]
    runs = materialize(
        summarize_runs(polls).select(
            "run_id",
            "job_name",
            extract_date("first_seen").alias("run_date"),
            outcome().alias("outcome"),
            seconds_between("first_seen", "finished_at")
            .cast("double")
            .alias("seconds"),
        )
    )
    daily_stats = runs.groupBy(*keys).agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("outcome") == "success").alias("n_succeeded"),
        F.count_if(F.col("outcome") == "failure").alias("n_failed"),
        F.count_if(F.col("outcome").isNull()).alias("n_open"),
        F.ceil(F.count("seconds") / 2).alias("rank"),
        F.max("seconds").alias("max_seconds"),
    )
    durations = runs.select(*keys, "seconds", "run_id").dropna()
    ranked = with_window_columns(
        durations, keys, ["seconds", "run_id"], running={"rank": F.lit(1)}
    )
    medians = ranked.join(daily_stats, [*keys, "rank"], "left_semi")
    return daily_stats.join(medians.drop("rank"), keys, "left").select(
        *keys,
        "n_runs",
        "n_succeeded",
        "n_failed",
        "n_open",
        F.col("seconds").alias("p50_seconds"),
        "max_seconds",
    )


def find_incidents(polls: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of consecutive failed runs by grouping failures on the next successful run."""
    finished_runs = (
        summarize_runs(polls)
        .select("job_name", "run_id", *POLL_ORDER, outcome().alias("outcome"))
        .dropna(subset=["outcome"])
    )
    success_poll = F.when(F.col("outcome") == "success", F.struct(*POLL_ORDER))
    return (
        with_window_columns(
            finished_runs,
            ["job_name"],
            POLL_ORDER,
            following={"recovery": success_poll},
        )
        .filter(F.col("outcome") == "failure")
        .groupBy("job_name", "recovery")
        .agg(
            F.min_by("run_id", F.struct(*POLL_ORDER)).alias("first_run_id"),
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.count("*").alias("n_runs"),
        )
        .filter(F.col("n_runs") >= min_runs)
        .withColumn("recovered_at", F.col("recovery.observed_at"))
        .select(
            "first_run_id",
            "job_name",
            "started_at",
            "ended_at",
            "n_runs",
            "recovered_at",
        )
    )


def count_failures_by_cause(polls: DataFrame) -> DataFrame:
    """Count failed runs per job and cause, where the cause is the run's last error signature.

    The signature strips stack frames (indented lines) and masks every word containing a digit, so
    occurrences of the same error are grouped together regardless of the task or file affected.
    """
    message = F.regexp_replace("error_text", r"\n[ \t][^\n]*+", "")
    masked_message = F.regexp_replace(message, r"(?<!\w)[A-Za-z_]*+[0-9]\w*+", "#")
    signature = blank_to_null(
        F.trim(F.regexp_replace(masked_message, r"[ \t\r\n]++", " "))
    )
    causes = (
        filter_polls_with_run_id(polls.filter(F.col("error_text") != ""))
        .groupBy("run_id")
        .agg(F.max_by(signature, F.struct(*POLL_ORDER)).alias("cause"))
    )
    return (
        summarize_runs(polls)
        .filter(outcome() == "failure")
        .join(causes, "run_id", "left")
        .fillna({"cause": UNKNOWN_CAUSE})
        .groupBy("job_name", "cause")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct(extract_date("observed_at")).alias("n_days"),
            F.min("observed_at").alias("first_failed_at"),
            F.max("observed_at").alias("last_failed_at"),
            F.max_by("run_id", F.struct(*POLL_ORDER)).alias("last_run_id"),
        )
    )


def compute_daily_peak_concurrency(polls: DataFrame) -> DataFrame:
    """Compute overlapping run starts and peak concurrency at any run start, per job and day.

    A run is active from its first poll to its first terminal poll, or its last poll if unfinished.
    A sweep line over the start and stop events counts overlapping runs without a self-join.
    """
    start_time = F.col("first_seen")
    stop_time = F.coalesce("finished_at", "observed_at")
    event_counts = (
        summarize_runs(polls)
        .unpivot(
            ["job_name"],
            [start_time.alias("start"), stop_time.alias("stop")],
            "event",
            "at",
        )
        .groupBy("job_name", "at", "event")
        .agg(F.count("*").alias("n"))
    )
    n_events = F.col("n")
    is_start = F.col("event") == "start"
    delta = F.when(is_start, n_events).otherwise(-n_events)
    return (
        with_window_columns(
            event_counts, ["job_name"], ["at", "event"], running={"going": delta}
        )
        .filter(is_start)
        .groupBy("job_name", extract_date("at").alias("run_date"))
        .agg(
            F.sum(n_events).alias("n_started"),
            F.sum(F.when(F.col("going") > 1, n_events).otherwise(0)).alias(
                "n_overlapping"
            ),
            F.max("going").alias("peak_runs"),
            F.min_by("at", F.struct(-F.col("going"), "at")).alias("peak_at"),
        )
    )


def compute_step_timings(steps: DataFrame) -> DataFrame:
    """Compute the frequency, duration and error count of each workflow step transition."""
    keys = ["request_id", "step_no"]
    # Emit each row under its own step number and the previous one, so that a single aggregation
    # deduplicates and pairs consecutive steps, regardless of execution length.
    exploded_steps = steps.withColumn("ahead", F.explode(F.lit([0, 1]))).withColumn(
        "step_no", F.col("step_no") - F.col("ahead")
    )
    step = F.struct(
        "step_name", "entered_at", F.col("error_text").isNotNull().alias("failed")
    )
    transitions = (
        exploded_steps.withColumn("step", step)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("step"))).alias("this"),
            F.max(F.when(F.col("ahead") == 1, F.col("step"))).alias("next"),
        )
        .filter(F.col("this").isNotNull())
    )
    duration = seconds_between(F.col("this.entered_at"), F.col("next.entered_at"))
    next_step = F.coalesce("next.step_name", F.lit(NO_SUCCESSOR))
    return transitions.groupBy("this.step_name", next_step.alias("next_step")).agg(
        F.count("*").alias("n_steps"),
        F.count_distinct("request_id").alias("n_executions"),
        F.count_if("this.failed").alias("n_errors"),
        F.try_divide(F.sum(duration).cast("double"), F.count(duration)).alias(
            "mean_seconds"
        ),
        F.max(duration).cast("double").alias("max_seconds"),
    )


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily successes, failures and durations to spot slow or failing days."""
    return compute_run_health(read_table(spark, data_dir, "run_polls"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed runs into incidents, with the time at which the job recovered."""
    return find_incidents(read_table(spark, data_dir, "run_polls"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by cause to distinguish recurring errors from one-off outages."""
    return count_failures_by_cause(read_table(spark, data_dir, "run_polls"))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily peak concurrency. Concurrent runs race to write the same snapshot."""
    return compute_daily_peak_concurrency(read_table(spark, data_dir, "run_polls"))


def workflow_step_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report durations and error counts for workflow steps."""
    return compute_step_timings(read_table(spark, data_dir, "workflow_steps"))
