"""Queries that train a single model on all users' listening history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from earshot.forecasting.listeners import USER_KEYS
from earshot.functions.clock import utc_midnight_seconds
from earshot.learning import artists, churn, gap_mixture, next_song, pooled, segments
from earshot.operators.audience import active_days
from earshot.operators.daily import SESSION_COUNT
from earshot.operators.sequences import compute_play_gaps
from earshot.plans.inputs import (
    load_dated_log,
    load_dated_sessions,
    load_filled_user_days,
)

# Train/test split: predictive models are trained on data before this date and evaluated on the rest.
DEFAULT_CUTOFF = datetime.date(2024, 6, 1)


def pooled_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily session counts on their 1-, 2- and 7-day lags and a weekend indicator."""
    return pooled.lag_regression(
        load_filled_user_days(spark, data_dir), USER_KEYS, SESSION_COUNT
    )


def pooled_next_day_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each user's next-day sessions with a pooled model that also handles short histories."""
    daily_sessions = load_filled_user_days(spark, data_dir)
    rename_map = {
        name: f"{name}_sessions" for name in ("actual", "baseline", "predicted")
    }
    return pooled.next_day_predictions(
        daily_sessions, USER_KEYS, SESSION_COUNT, cutoff
    ).withColumnsRenamed(rename_map)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict churn (no plays in the next 30 days) for users active in the last 28 days."""
    return churn.churn_probabilities(
        active_days(*load_dated_log(spark, data_dir)), cutoff
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners with at least ten sessions into four segments by session start time."""
    return segments.segment_listeners(
        segments.start_time_shares(load_dated_sessions(spark, data_dir))
    )


def session_gap_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model that separates within-session gaps from between-session gaps."""
    plays, profiles = load_dated_log(spark, data_dir)
    return gap_mixture.fit_gap_mixture(compute_play_gaps(plays, profiles=profiles))


def next_song_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten next tracks for each track, training on sessions before ``cutoff``."""
    plays, profiles = load_dated_log(spark, data_dir)
    train_plays = plays.filter(
        col("ts") < timestamp_seconds(utc_midnight_seconds(cutoff))
    )
    return next_song.suggest_next_tracks(train_plays, profiles)


def artist_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed artists to each listener, training on all users' plays before ``cutoff``."""
    plays, profiles = load_dated_log(spark, data_dir)
    train_plays = plays.filter(
        col("ts") < timestamp_seconds(utc_midnight_seconds(cutoff))
    )
    return artists.recommend_artists(train_plays, profiles)
