"""Job run status derived from state polls with the ``run_polls`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.text import blank_to_null
from backhaul.operators.ranking import latest_per_group

# Terminal run states, matched exactly.
SUCCESS_STATES = ("SUCCEEDED",)
FAILURE_STATES = ("FAILED", "STOPPED")

# Alert templates. Subscribers' filters depend on this exact wording.
FAILURE_SEVERITY = "High"
SUCCESS_SUBJECT = "Glue Job %s Succeeded"
FAILURE_SUBJECT = "Glue Job %s Failed"
SUCCESS_MESSAGE = "The Glue job '%s' with Run ID '%s' completed successfully."
FAILURE_MESSAGE = (
    "The Glue job '%s' with Run ID '%s' has failed or stopped with status: %s."
)

POLL_ORDER = ("observed_at", "poll_id")


def polled_run_id() -> Column:
    """Return a poll's run id: the first non-empty value of ``run_id`` and ``alt_run_id``."""
    return F.coalesce(blank_to_null("run_id"), blank_to_null("alt_run_id"))


def outcome() -> Column:
    """Map a terminal ``run_state`` to ``success`` or ``failure``, and any other state to null."""
    state_in = F.col("run_state").isin
    return F.when(state_in(*SUCCESS_STATES), "success").when(
        state_in(*FAILURE_STATES), "failure"
    )


def filter_polls_with_run_id(polls: DataFrame) -> DataFrame:
    """Resolve each poll's ``run_id`` and drop polls without one."""
    return polls.withColumn("run_id", polled_run_id()).filter(
        F.col("run_id").isNotNull()
    )


def summarize_runs(polls: DataFrame) -> DataFrame:
    """Return each run's latest poll, ``first_seen`` time and earliest terminal poll time."""
    return (
        filter_polls_with_run_id(polls)
        .groupBy("run_id")
        .agg(
            F.max(F.struct(*POLL_ORDER, "job_name", "run_state")).alias("latest"),
            F.min("observed_at").alias("first_seen"),
            F.min(F.when(outcome().isNotNull(), F.col("observed_at"))).alias(
                "finished_at"
            ),
        )
        .select("run_id", "latest.*", "first_seen", "finished_at")
    )


def get_successful_requests(polls: DataFrame) -> DataFrame:
    """Return requests whose latest poll shows success, with that poll's time as ``finished_at``."""
    return (
        latest_per_group(
            polls.dropna(subset=["request_id"]), ["request_id"], POLL_ORDER
        )
        .filter(outcome() == "success")
        .select("request_id", F.col("observed_at").alias("finished_at"))
    )


def build_alerts(df: DataFrame) -> DataFrame:
    """Filter to rows in a terminal state and add outcome, severity, subject and message."""
    failed = F.col("outcome") == "failure"

    def format_alert(success_template: str, failure_template: str) -> Column:
        detail_cols = ("job_name", "run_id", "run_state")
        return F.when(
            failed, F.format_string(failure_template, *detail_cols)
        ).otherwise(F.format_string(success_template, *detail_cols))

    return (
        df.withColumn("outcome", outcome())
        .filter(F.col("outcome").isNotNull())
        .withColumn("severity", F.when(failed, FAILURE_SEVERITY))
        .withColumn("subject", format_alert(SUCCESS_SUBJECT, FAILURE_SUBJECT))
        .withColumn("message", format_alert(SUCCESS_MESSAGE, FAILURE_MESSAGE))
    )
