"""Cluster users by the time of week at which their sessions start."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    sqrt,
)

from earshot.functions.clock import is_weekend, utc_date, utc_hour
from earshot.runtime import materialize

_HOURS_PER_PERIOD = 6
_PERIODS_PER_DAY = 4
_PERIODS = range(2 * _PERIODS_PER_DAY)


def start_time_shares(sessions: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Return ``shares``: the fraction of a user's sessions that start in each of eight UTC periods.

    The four six-hour periods for weekdays come first, followed by the four for weekends.
    """
    period_of_day = floor(utc_hour("first_second") / _HOURS_PER_PERIOD)
    period = (
        period_of_day
        + is_weekend(utc_date("first_second")).cast("int") * _PERIODS_PER_DAY
    )
    shares = [count_if(col("period") == index) / count("*") for index in _PERIODS]
    return (
        sessions.withColumn("period", period)
        .groupBy("user_id")
        .agg(array(*shares).alias("shares"), count("*").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
        .drop("sessions")
    )


def _squared_distance(centre: Column | list[float]) -> Column:
    return sum((col("shares")[index] - centre[index]) ** 2 for index in _PERIODS)


def _fit_centroids(
    users: DataFrame, num_segments: int, num_restarts: int
) -> list[list[float]]:
    """Run k-means with several seeds in parallel and return the lowest-cost model's centroids.

    Identical share vectors are deduplicated into one weighted point, so that a large group of
    identical users cannot supply all the initial centroids.
    """
    points = materialize(users.groupBy("shares").count())
    sample_points = [row["shares"] for row in points.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        return sorted(sample_points)
    training = points.select(array_to_vector("shares").alias("features"), "count")

    @inheritable_thread_target(users.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=1e-4
        ).fit(training)

    with ThreadPoolExecutor(num_restarts) as pool:
        best_model = min(
            pool.map(fit, range(num_restarts)),
            key=lambda model: model.summary.trainingCost,
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_listeners(
    users: DataFrame, num_segments: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Add ``segment`` and the ``distance`` to its mean to the output of ``start_time_shares``."""
    users = materialize(users)
    centroids = _fit_centroids(users, num_segments, num_restarts)
    distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    nearest_segment = (
        array_position("distances", array_min("distances")).cast("int") - 1
    )
    assignments = users.withColumn("distances", distances).withColumn(
        "segment", nearest_segment
    )
    segment_means = assignments.groupBy("segment").agg(
        array(*[avg(col("shares")[index]) for index in _PERIODS]).alias("mean")
    )
    distance = sqrt(_squared_distance(col("mean"))).alias("distance")
    return assignments.join(broadcast(segment_means), "segment").select(
        *users.columns, "segment", distance
    )
