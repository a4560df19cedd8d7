"""Suggest the tracks most likely to be played after each track."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, posexplode

from earshot.operators.cleaning import filter_known_users
from earshot.operators.relational import join_lookup, top_per_group
from earshot.operators.sequences import count_track_changes
from earshot.operators.sessions import DEFAULT_GAP_SEC
from earshot.runtime import materialize


def suggest_next_tracks(
    plays: DataFrame,
    profiles: DataFrame,
    limit: int = 10,
    gap_sec: int = DEFAULT_GAP_SEC,
) -> DataFrame:
    """Rank up to ``limit`` other tracks for each track that has a successor in a session.

    Uses a first-order Markov model with backoff. Observed successors rank first, by transition
    count. Most tracks have only a few, so the remaining slots fall back to the same artist's most
    played tracks, and then to the most played tracks overall.
    """
    transitions = materialize(
        count_track_changes(plays, gap_sec, profiles=profiles)
        .filter(col("source").isNotNull())
        .transform(
            top_per_group, ["source"], [desc("weight"), "target"], limit, "place"
        )
    )
    tracks = materialize(
        filter_known_users(plays, profiles)
        .groupBy(col("track_id").alias("target"))
        .agg(count("*").alias("plays"), F.min("artist_id").alias("artist_id"))
    )
    by_plays = [desc("plays"), "target"]
    tracks_with_artist = tracks.filter(col("artist_id").isNotNull())
    artist_top_tracks = top_per_group(
        tracks_with_artist, ["artist_id"], by_plays, limit + 1, "place"
    )
    top_track_ids = [row["target"] for row in tracks.orderBy(*by_plays).take(limit + 1)]

    sources = transitions.filter(col("place") == 1).select("source")
    source_artists = sources.join(
        tracks_with_artist.select(col("target").alias("source"), "artist_id"), "source"
    )
    tiers = [
        transitions,
        join_lookup(source_artists, artist_top_tracks, ["artist_id"]),
        sources.select(
            "*",
            posexplode(lit(top_track_ids).cast("array<string>")).alias(
                "place", "target"
            ),
        ),
    ]
    successors, artist_fallback, global_fallback = (
        tier.select(
            "source", "target", (col("place") + index * (limit + 2)).alias("place")
        )
        for index, tier in enumerate(tiers)
    )
    return (
        successors.union(artist_fallback)
        .union(global_fallback)
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.min("place").alias("place"))
        .transform(top_per_group, ["source"], ["place"], limit, "suggestion_rank")
        .select(
            col("source").alias("track_id"),
            "suggestion_rank",
            col("target").alias("next_track_id"),
        )
    )
