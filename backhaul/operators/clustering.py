"""k-means with restarts, using Spark ML."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame


def fit_clusters(
    points: DataFrame,
    k: int,
    attempts: int,
    target_cost: float = 0.0,
    weight: str | None = None,
) -> KMeansModel:
    """Fit k-means on the ``features`` vectors of non-empty input; the model adds ``cluster``.

    k-means can converge to a poor local optimum, so up to ``attempts`` seeds are tried and the
    model with the lowest sum of squared distances is returned. The search stops early once the
    cost is at most ``target_cost``.
    """
    estimator = KMeans(k=k, maxIter=50, tol=1e-3, predictionCol="cluster")
    if weight:
        estimator.setWeightCol(weight)
    models = []
    for seed in range(attempts):
        models.append(estimator.setSeed(seed).fit(points))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
