"""Status of every workflow execution, including those that will never send a notification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.dates import seconds_between
from backhaul.operators.runs import POLL_ORDER
from backhaul.plans.runs.alerts import FAILURE_STEP, SUCCESS_STEP
from backhaul.sources.tables import read_table

# The workflow only handles REPORTED_STATES; it polls jobs in any other state indefinitely.
REPORTED_STATES = ("SUCCEEDED", "FAILED")
UNHANDLED_STATES = ("STOPPED", "TIMEOUT")

_WAIT_STEPS = {"file_waits": "wait_files", "job_waits": "wait_job"}


def build_status_board(
    requests: DataFrame, steps: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the progress and ``status`` of each execution that was requested or has steps.

    The last notification, if any, determines the status. Otherwise a started execution is
    ``stuck`` if its job ended in an unhandled state, ``unreported`` if the job ended in any other
    state, or ``running`` if it has not ended.
    """
    step_name = F.col("step_name")
    step_no = F.col("step_no")
    progress = (
        steps.select("request_id", step_no, step_name, "entered_at")
        .distinct()
        .groupBy("request_id")
        .agg(
            F.max_by(step_name, step_no).alias("last_step"),
            F.max_by("entered_at", step_no).alias("last_step_at"),
            seconds_between(F.min("entered_at"), F.max("entered_at")).alias(
                "elapsed_seconds"
            ),
            *[
                F.count_if(step_name == step).alias(count_col)
                for count_col, step in _WAIT_STEPS.items()
            ],
            F.max_by(
                step_name, F.when(step_name.isin(SUCCESS_STEP, FAILURE_STEP), step_no)
            ).alias("ending"),
        )
    )
    job_states = (
        polls.dropna(subset=["request_id", "run_state"])
        .groupBy("request_id")
        .agg(F.max_by("run_state", F.struct(*POLL_ORDER)).alias("job_state"))
    )
    status = (
        F.when(F.col("last_step").isNull(), "not_started")
        .when(F.col("ending") == SUCCESS_STEP, "succeeded")
        .when(F.col("ending") == FAILURE_STEP, "failed")
        .when(F.col("job_state").isin(*UNHANDLED_STATES), "stuck")
        .when(F.col("job_state").isin(*REPORTED_STATES), "unreported")
        .otherwise("running")
    )
    return (
        requests.select("request_id")
        .join(progress, "request_id", "full")
        .join(job_states, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            "last_step",
            "last_step_at",
            F.col("elapsed_seconds").cast("double"),
            *[F.zeroifnull(count_col).alias(count_col) for count_col in _WAIT_STEPS],
            "job_state",
        )
    )


def execution_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every execution, including stuck and unreported ones."""
    table_names = ("run_requests", "workflow_steps", "run_polls")
    return build_status_board(
        *[read_table(spark, data_dir, name) for name in table_names]
    )
