"""Customer segmentation by recency, frequency and spend (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.retail.customers import recency_frequency_spend
from tallyworks.workspace import checkpoint

RFM_COLUMNS = ("recency_days", "line_count", "spend")


def segment_customers(
    purchases: DataFrame, num_segments: int = 5, num_restarts: int = 6
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, numbered from most to least recent.

    K-means runs on the log-transformed, standardised metrics. One initialisation can converge to
    a poor local optimum, so ``num_restarts`` models are fitted in parallel and the best is kept.
    """
    customers = recency_frequency_spend(purchases)
    log_metrics = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    moments = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_metrics)
    ).first()
    if moments[0][0] is None:
        return customers.withColumn("segment", F.lit(0))
    features = [
        (x - mean) / (stddev or 1) for x, (mean, stddev) in zip(log_metrics, moments)
    ]

    model = _fit_best_model(
        _weighted_points(customers, features), num_segments, num_restarts
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(
        customers.withColumn("features", array_to_vector(F.array(*features)))
    )
    return predictions.select(
        *customers.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _weighted_points(customers: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return the distinct feature vectors, weighted by customer count."""
    point_counts = customers.groupBy(F.array(*features).alias("point")).count()
    weight = F.col("count").cast("double").alias("weight")
    return checkpoint(
        point_counts.select(array_to_vector("point").alias("features"), weight)
    )


def _fit_best_model(
    points: DataFrame, num_segments: int, num_restarts: int
) -> KMeansModel:
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans_params = {
        "weightCol": "weight",
        "solver": "row",
        "maxIter": 50,
        "tol": 0.005,
    }

    @inheritable_thread_target(points.sparkSession)
    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(k=num_segments, seed=seed, **kmeans_params).fit(points)
        return model.summary.clusterSizes.count(0), model.summary.trainingCost, model

    with ThreadPoolExecutor(num_restarts) as pool:
        return min(
            pool.map(fit_with_seed, range(num_restarts)), key=lambda result: result[:2]
        )[2]
