"""Group customer ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.feeds import ORDERS
from backhaul.operators.components import with_component_aggregates, build_star_edges
from backhaul.operators.lines import filter_valid_order_ids
from backhaul.sources.tables import read_table

# These ids are shared by many unrelated people, so they are excluded from linking.
SHARED_ACCOUNTS = ("GUEST",)
PLACEHOLDER_ORDER_IDS = ("PENDING",)


def group_accounts(order_lines: DataFrame) -> DataFrame:
    """Return one row per account, with its group's size and smallest customer id.

    Two accounts are linked if they share an order id. Groups are the connected components.
    """
    lines = order_lines.filter(
        (F.trim("customer_id") != "") & ~F.col("customer_id").isin(*SHARED_ACCOUNTS)
    )
    linkable_lines = filter_valid_order_ids(lines).filter(
        ~F.col("order_id").isin(*PLACEHOLDER_ORDER_IDS)
    )
    return with_component_aggregates(
        lines.select("customer_id").distinct(),
        "customer_id",
        build_star_edges(linkable_lines, "order_id", "customer_id"),
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by corrections that reassigned an order."""
    return group_accounts(read_table(spark, data_dir, ORDERS.table))
