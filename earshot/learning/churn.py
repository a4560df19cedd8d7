"""Predict churn for recently active users from historical activity."""

import datetime
import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from earshot.functions.numeric import linear_score
from earshot.runtime import materialize


def _build_feature_snapshots(
    user_days: DataFrame,
    snapshot_dates: list[datetime.date],
    recent_days: int,
    horizon_days: int,
) -> DataFrame:
    """Build point-in-time features and churn labels for users recently active as of each date.

    Features use only earlier days; ``churned`` uses only the ``horizon_days`` starting on that date.
    """
    days_ago = datediff("as_of", "date")
    past_days_ago = when(days_ago > 0, days_ago)
    idle_days = F.min(past_days_ago)
    tenure_days = F.max(past_days_ago)
    active_days = count(past_days_ago)
    mean_gap_days = (tenure_days - idle_days + 1) / greatest(active_days, lit(1))
    raw_features = [
        idle_days,
        tenure_days,
        active_days,
        count_if(past_days_ago <= 7),
        count_if(past_days_ago <= recent_days),
        F.sum(when(past_days_ago <= recent_days, col("play_count"))),
        idle_days / mean_gap_days,
    ]
    return (
        user_days.withColumn("as_of", explode(lit(snapshot_dates)))
        .filter(days_ago > -horizon_days)
        .groupBy("user_id", "as_of")
        .agg(
            idle_days.alias("idle_days"),
            (F.min(days_ago) > 0).alias("churned"),
            array(*map(log1p, raw_features), idle_days / recent_days).alias("features"),
        )
        .filter(col("idle_days") <= recent_days)
    )


def churn_probabilities(
    user_days: DataFrame,
    cutoff: datetime.date,
    recent_days: int = 28,
    horizon_days: int = 30,
    training_interval_days: int = 14,
    num_training_dates: int | None = None,
) -> DataFrame:
    """Score the users active in the ``recent_days`` before ``cutoff`` by logistic regression.

    ``user_days`` is the output of ``audience.active_days``. The model is trained on historical
    snapshots whose labels were fully observed before ``cutoff``. The snapshots are
    ``training_interval_days`` apart and go back to the start of the log, or are limited to the
    latest ``num_training_dates`` if given. ``churned`` is the actual outcome from ``cutoff`` on.

    Training requires both classes. If either is missing, every user gets the smoothed historical
    churn rate and a warning is logged.
    """
    user_days = materialize(user_days)
    last_date = cutoff - datetime.timedelta(horizon_days)
    interval = training_interval_days
    if num_training_dates is None:
        first_date = user_days.agg(F.min("date")).first()[0] or last_date
        num_training_dates = (last_date - first_date).days // interval + 1
    training_dates = [
        last_date - datetime.timedelta(index * interval)
        for index in range(num_training_dates)
    ]
    snapshots = materialize(
        _build_feature_snapshots(
            user_days, [cutoff, *training_dates], recent_days, horizon_days
        )
    )
    training = snapshots.filter(col("as_of") < cutoff)
    churned, retained = training.agg(
        count_if("churned"), count_if(~col("churned"))
    ).first()
    if not (churned and retained):
        logging.getLogger(__name__).warning(
            "Cannot learn from %d churned and %d staying users.", churned, retained
        )
        probability = lit((churned + 1) / (churned + retained + 2))
    else:
        labelled = training.select(
            array_to_vector("features").alias("features"),
            col("churned").cast("double").alias("label"),
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-4
        ).fit(labelled)
        probability = 1 / (
            1 + exp(-linear_score("features", model.coefficients, model.intercept))
        )
    current_snapshot = snapshots.filter(col("as_of") == cutoff)
    return current_snapshot.select(
        "user_id", "idle_days", "churned", probability.alias("churn_probability")
    )
