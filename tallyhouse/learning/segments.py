"""Cluster payers into segments by the time of day of their purchases."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import PAYER_KEY

TIMES_OF_DAY = ("morning", "afternoon", "evening", "night")

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 3


def time_of_day() -> Column:
    """Bucket ``purchase_time`` into one of ``TIMES_OF_DAY``."""
    hour = F.hour("purchase_time")
    return (
        F.when(hour.between(5, 12), "morning")
        .when(hour.between(13, 16), "afternoon")
        .when(hour.between(17, 19), "evening")
        .otherwise("night")
    )


def segment_payers(
    purchases: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each payer's purchase shares by time of day and their k-means ``segment``.

    Payers with identical shares are collapsed into one weighted point for training. Segments are
    numbered by mean time of day, earliest first.
    """
    shares = [
        F.avg((time_of_day() == name).cast("int")).alias(name) for name in TIMES_OF_DAY
    ]
    payers = checkpoint(
        purchases.groupBy(*PAYER_KEY).agg(F.count("*").alias("row_count"), *shares)
    )
    centroids = sorted(
        _fit_centroids(payers, num_segments, seed), key=_mean_time_of_day
    )
    distances = F.array(*map(_squared_distance, centroids)).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return payers.withColumn("segment", nearest.cast("int"))


def _fit_centroids(
    payers: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    distinct_shares = checkpoint(
        payers.groupBy(F.array(*TIMES_OF_DAY).alias("shares")).count()
    )
    sample = [row.shares for row in distinct_shares.take(num_segments + 1)]
    if len(sample) <= num_segments:
        return sample
    points = distinct_shares.withColumn("features", array_to_vector("shares"))
    estimators = [
        KMeans(
            k=num_segments, weightCol="count", seed=seed + restart, maxIter=50, tol=1e-3
        )
        for restart in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        payers.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _mean_time_of_day(centre: list[float]) -> float:
    return sum(index * share for index, share in enumerate(centre))


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(name) - share) ** 2
        for name, share in zip(TIMES_OF_DAY, centre, strict=True)
    )
