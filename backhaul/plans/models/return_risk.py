"""Predict the probability that an order is returned.

The model is a scorecard: a table of log-odds for the base rate, each product and each customer,
which sum to an order's log-odds. As a table, it scales with the catalog and the customer base,
is applied with joins and can be inspected by an analyst.
"""

import math
from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.operators.lines import orders_with_outcome
from backhaul.operators.skew import salted_lookup
from backhaul.session import run_concurrently
from backhaul.sources.tables import read_feeds
from backhaul.sources.versioned import VersionedTable
from backhaul.sources.workspace import materialize, new_scratch_path

FEATURE_COLUMNS = ("product_id", "customer_id")
BASE = "base"
SCORECARD_SCHEMA = "factor string, value string, log_odds double"

# Each product's or customer's rate is smoothed with this many pseudo-orders at the base rate.
PRIOR_ORDERS = 15
NUM_FOLDS = 5


def get_scorecard_store(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the model table. Pass its contents to ``score_orders`` to score without refitting."""
    return VersionedTable(spark, output_dir, "return_scorecard")


def fit_scorecard(orders: DataFrame) -> DataFrame:
    """Fit a scorecard (``factor``, ``value``, ``log_odds``) to orders with a ``returned`` flag.

    Each feature is target-encoded from its smoothed return rate, and a logistic regression weights
    the features. The regression uses out-of-fold encodings to avoid target leakage. Otherwise a
    customer with a single order would appear to predict its outcome perfectly.
    """
    spark = orders.sparkSession
    orders = orders.withColumn("fold", F.pmod(F.xxhash64("order_id"), NUM_FOLDS))
    n_orders, n_returned = orders.agg(F.count("*"), F.count_if("returned")).first()
    base_rate = (n_returned + 1) / (n_orders + 2)
    encodings = run_concurrently(
        spark,
        [partial(_target_encode, orders, name, base_rate) for name in FEATURE_COLUMNS],
    )

    examples = orders
    for name, encoding in zip(FEATURE_COLUMNS, encodings):
        out_of_fold_effect = F.coalesce(
            F.get("without_fold", F.col("fold").cast("int")), F.lit(0.0)
        )
        examples = salted_lookup(examples, encoding, [name], source=orders)
        examples = examples.withColumn(name, out_of_fold_effect).select(orders.columns)
    examples = examples.select(
        F.array(*FEATURE_COLUMNS).alias("x"), F.col("returned").cast("double")
    )
    # Add one neutral example per class to keep the fit finite when all orders have the same label.
    neutral_examples = create_literal_df(
        spark, [([0.0] * len(FEATURE_COLUMNS), y) for y in (0.0, 1.0)], examples.schema
    )
    examples = materialize(examples.union(neutral_examples)).withColumn(
        "features", array_to_vector("x")
    )
    estimator = LogisticRegression(
        labelCol="returned", regParam=0.1 / (n_orders + 1), tol=1e-4
    )
    model = estimator.fit(examples)
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = np.around([model.intercept, *model.coefficients], 6).tolist()

    scorecard = create_literal_df(spark, [(BASE, None, intercept)], SCORECARD_SCHEMA)
    for name, encoding, weight in zip(FEATURE_COLUMNS, encodings, weights):
        scorecard = scorecard.union(
            encoding.select(F.lit(name), name, F.col("effect") * weight)
        )
    return scorecard


def score_orders(orders: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``return_probability``, treating null or unseen products and customers as average."""
    log_odds = scorecard.filter(F.col("factor") == BASE).select("log_odds").scalar()
    scored = orders
    for name in FEATURE_COLUMNS:
        entries = scorecard.filter(F.col("factor") == name).select("value", "log_odds")
        scored = salted_lookup(
            scored, entries.toDF(name, f"_odds_{name}"), [name], source=orders
        )
        log_odds += F.zeroifnull(f"_odds_{name}")
    return scored.select(
        *orders.columns, (1 / (1 + F.exp(-log_odds))).alias("return_probability")
    )


def predict_order_return(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 9, 1),
) -> DataFrame:
    """Fit a model on the orders dated before ``cutoff``, store it, and score the later ones."""
    orders = materialize(
        orders_with_outcome(*read_feeds(spark, data_dir)).select(
            "order_id", "order_date", *FEATURE_COLUMNS, "returned"
        )
    )
    is_before_cutoff = F.col("order_date") < cutoff
    store = get_scorecard_store(
        spark, output_dir or new_scratch_path(spark, "return-risk")
    )
    scorecard = store.replace(fit_scorecard(orders.filter(is_before_cutoff)))
    return score_orders(
        orders.filter(~is_before_cutoff).drop("returned"), scorecard
    ).drop(*FEATURE_COLUMNS)


def _target_encode(orders: DataFrame, name: str, base_rate: float) -> DataFrame:
    """Compute each value's log-odds relative to the base rate, both overall and out-of-fold."""

    def compute_effect(condition: Column) -> Column:
        smoothed_returned = (
            F.count_if(condition & F.col("returned")) + PRIOR_ORDERS * base_rate
        )
        smoothed_kept = F.count_if(condition & ~F.col("returned")) + PRIOR_ORDERS * (
            1 - base_rate
        )
        return F.ln(smoothed_returned / smoothed_kept) - math.log(
            base_rate / (1 - base_rate)
        )

    out_of_fold_effects = F.array(
        *[compute_effect(F.col("fold") != fold) for fold in range(NUM_FOLDS)]
    )
    return materialize(
        orders.dropna(subset=[name])
        .groupBy(name)
        .agg(
            compute_effect(F.lit(True)).alias("effect"),
            out_of_fold_effects.alias("without_fold"),
        )
    )
