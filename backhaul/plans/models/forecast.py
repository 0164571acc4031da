"""Top-down forecast of weekly returns per product.

Most products have too few returns for their own time series, but the total is stable enough to
track closely. The forecast therefore allocates the total's recent level by each product's
exponentially weighted share. The half-life of the shares is chosen by backtesting on the most
recent weeks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.plans.returns.products import count_weekly_returns
from backhaul.sources.tables import read_feeds
from backhaul.sources.workspace import materialize

# Half-lives in weeks: a fixed one for the total level, and candidates for the product shares.
LEVEL_HALF_LIFE = 2
SHARE_HALF_LIVES = (52, 16, 8, 4, 2, 1)

# The last week's total signals a level shift beyond this many standard deviations from the level.
SHIFT_DEVIATIONS = 2


def forecast_weeks(
    weekly_returns: DataFrame, first_week: date, n_weeks: int = 4
) -> DataFrame:
    """Forecast ``n_weeks`` starting at ``first_week`` (a Monday), using only earlier weeks."""
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on Monday, which {first_week} is not")
    age = F.datediff(F.lit(first_week), "return_week") / 7 - 1
    history = materialize(
        weekly_returns.withColumn("age", age).filter(F.col("age") >= 0)
    )
    weeks = F.array(
        *[F.date_add(F.lit(first_week), 7 * offset) for offset in range(n_weeks)]
    )
    return _estimate_product_shares(history, n_weeks).select(
        "product_id",
        F.explode(weeks).alias("return_week"),
        (F.col("share") * _estimate_total_level(history)).alias("forecast_returns"),
    )


def forecast_product_returns(
    spark: SparkSession, data_dir: str, first_week: date = date(2024, 12, 2)
) -> DataFrame:
    """Forecast four weeks of returns per product, to plan the returns team's workload."""
    return forecast_weeks(
        count_weekly_returns(*read_feeds(spark, data_dir)), first_week
    )


def _exp_weighted_returns(half_life: float, weeks_ago: int = 0) -> Column:
    """Build an aggregate of the exponentially weighted weekly returns as of ``weeks_ago``."""
    decay = 0.5 ** (1 / half_life)
    age = F.col("age") - weeks_ago
    weight = F.when(age >= 0, (1 - decay) * F.pow(decay, age)).otherwise(0.0)
    return F.sum(F.col("n_returned") * weight)


def _sum_recent_returns(n_weeks: int) -> Column:
    """Build an aggregate that sums the returns of the last ``n_weeks``."""
    return F.sum(F.when(F.col("age") < n_weeks, F.col("n_returned")).otherwise(0))


def _estimate_total_level(history: DataFrame) -> float:
    """Return the smoothed weekly total, adjusted towards the last week after a significant shift."""
    level, last_week_total, max_age = history.agg(
        _exp_weighted_returns(LEVEL_HALF_LIFE), _sum_recent_returns(1), F.max("age")
    ).first()
    if level is None:
        return 0.0
    # Bias correction: a short history's weights sum to less than 1, which understates the level.
    level /= 1 - 0.5 ** ((max_age + 1) / LEVEL_HALF_LIFE)
    residual = last_week_total - level
    threshold_sq = SHIFT_DEVIATIONS**2 * level
    return (
        level + residual - threshold_sq / residual
        if residual**2 > threshold_sq
        else level
    )


def _estimate_product_shares(history: DataFrame, n_weeks: int) -> DataFrame:
    """Estimate each product's ``share`` with the half-life that best predicts the last ``n_weeks``."""
    products = history.groupBy("product_id").agg(
        _sum_recent_returns(n_weeks).alias("actual"),
        *[
            _exp_weighted_returns(half_life).alias(f"now_{half_life}")
            for half_life in SHARE_HALF_LIVES
        ],
        *[
            _exp_weighted_returns(half_life, n_weeks).alias(f"then_{half_life}")
            for half_life in SHARE_HALF_LIVES
        ],
    )
    totals = products.agg(
        *[F.sum(name).alias(name) for name in products.columns[1:]]
    ).first()

    def compute_share(name: str) -> Column:
        return F.col(name) / (totals[name] or 1)

    squared_errors = [
        (compute_share(f"then_{half_life}") - compute_share("actual")) ** 2
        for half_life in SHARE_HALF_LIVES
    ]
    losses = products.agg(
        *[F.zeroifnull(F.sum(error)) for error in squared_errors]
    ).first()
    best_half_life = SHARE_HALF_LIVES[losses.index(min(losses))]
    return products.select(
        "product_id", compute_share(f"now_{best_half_life}").alias("share")
    )
