"""Session metrics for plays that already have a ``session_key``.

Use these on stored output of ``sessionize``, or where a client assigns its own session ids. They
do not validate the key and require only the columns they reference. For raw plays, ``rankings``
and ``daily`` give the same results without labelling every play first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from earshot.functions.clock import epoch_seconds
from earshot.operators.daily import SESSION_COUNT, with_date
from earshot.operators.rankings import DEFAULT_SESSIONS, LengthMetric, length_order
from earshot.operators.relational import (
    broadcast_if_small,
    join_lookup,
    require_columns,
)


def longest_sessions(
    sessionized: DataFrame,
    limit: int = DEFAULT_SESSIONS,
    by: LengthMetric = "track_count",
) -> DataFrame:
    """Return every row of the ``limit`` longest sessions.

    Ties are broken by ``user_id`` and ``session_no`` if present, and then by ``session_key``.
    """
    require_columns(sessionized, "session_key", *(["ts"] if by == "duration" else []))
    second = epoch_seconds(sessionized) if by == "duration" else lit(0)
    key_cols = [
        name
        for name in ("user_id", "session_no", "session_key")
        if name in sessionized.columns
    ]
    top_sessions = (
        sessionized.groupBy(*key_cols)
        .agg(
            count("*").alias("track_count"),
            (F.max(second) - F.min(second)).alias("duration"),
        )
        .orderBy(length_order(by, col("track_count"), col("duration")), *key_cols)
        .limit(limit)
        .select("session_key")
    )
    return join_lookup(
        sessionized,
        broadcast_if_small(top_sessions, limit),
        ["session_key"],
        "left_semi",
    )


def top_users(sessionized: DataFrame, limit: int = 1) -> DataFrame:
    """Return the users with the most distinct session keys, breaking ties by ``user_id``."""
    require_columns(sessionized, "user_id", "session_key")
    return (
        sessionized.groupBy("user_id")
        .agg(count_distinct("session_key").alias("session_count"))
        .orderBy(desc("session_count"), "user_id")
        .limit(limit)
    )


def daily_sessions(
    sessionized: DataFrame, user_id: str | int | None = None
) -> DataFrame:
    """Count distinct sessions per date, in date order, optionally for a single user.

    An existing ``date`` column is used as is; otherwise the UTC date of ``ts`` is used.
    """
    require_columns(sessionized, "session_key")
    if user_id is not None:
        sessionized = sessionized.filter(col("user_id") == lit(user_id))
    per_date = with_date(sessionized).groupBy("date")
    return per_date.agg(count_distinct("session_key").alias(SESSION_COUNT)).orderBy(
        "date"
    )
