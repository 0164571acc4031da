"""Order history (SCD Type 2): every version of each order with its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import LINE_KEY, ORDERS
from backhaul.operators.lines import clean_identified
from backhaul.operators.ranking import latest_per_group
from backhaul.operators.sequences import apply_with_hot_key_slicing, with_window_columns
from backhaul.operators.skew import HOT_KEY_ROWS
from backhaul.sources.tables import read_table
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import new_scratch_path


def order_versions(order_lines: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per period in which an order's customer, product and date were unchanged.

    Among lines with the same landing time, only the last is kept. Resending identical values does
    not create a version, but reverting to earlier values does. Regular ids need one shuffle; hot
    keys, such as a placeholder id with too much history for one task, are processed in slices.
    """
    lines = clean_identified(order_lines, ORDERS)
    return apply_with_hot_key_slicing(lines, ["order_id"], _build_versions, hot_rows)


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the full version history of every order."""
    versions = order_versions(read_table(spark, data_dir, ORDERS.table))
    output_dir = output_dir or new_scratch_path(spark, "order-history")
    return VersionedTable(spark, output_dir, "order_versions").replace(versions)


def _build_versions(lines: DataFrame, sliced: bool) -> DataFrame:
    keys, order_by = ["order_id"], ["landed_at"]
    if not sliced:
        # Repartition up front so that all three windows below share one shuffle.
        lines = lines.repartition(*keys)
    states = latest_per_group(lines, keys + order_by, LINE_KEY).select(
        *keys, *order_by, F.struct(*ORDERS.value_columns).alias("state")
    )
    with_previous = with_window_columns(
        states, keys, order_by, previous={"before": F.col("state")}, sliced=sliced
    )
    changes = with_previous.filter(~F.col("state").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    lead_columns = {"valid_to": F.col("landed_at")}
    running_sums = {"version_no": F.lit(1)}
    return with_window_columns(
        changes,
        keys,
        order_by,
        following=lead_columns,
        running=running_sums,
        sliced=sliced,
    ).select(
        "order_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
