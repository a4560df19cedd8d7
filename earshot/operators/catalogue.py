"""Repair track identities by matching plays on their artist and title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, trim, when

from earshot.functions.text import normalize_name
from earshot.operators.cleaning import filter_known_users
from earshot.operators.graphs import component_roots
from earshot.operators.profiles import known_users
from earshot.operators.rankings import DEFAULT_SONGS, add_song_ranks, song_order
from earshot.operators.relational import broadcast_if_small, join_lookup, top_per_group
from earshot.operators.sequences import deduplicate_resubmissions
from earshot.operators.sessions import SONG
from earshot.runtime import materialize

SPELLING_COLUMNS = ("artist_name", "track_name", "track_id")

_NAME_KEYS = ("artist_key", "track_key")


def _with_name_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "artist_key": normalize_name("artist_name"),
            "track_key": normalize_name("track_name"),
        }
    )


def _aggregate_by_spelling(plays: DataFrame, *aggregates: Column) -> DataFrame:
    """Count plays by ``SPELLING_COLUMNS``, so names are normalized once per spelling instead of per play."""
    return _with_name_keys(
        plays.groupBy(*SPELLING_COLUMNS).agg(count("*").alias("count"), *aggregates)
    )


def _plays_per_name(spellings: DataFrame) -> DataFrame:
    return spellings.groupBy(*_NAME_KEYS, "track_id").agg(F.sum("count").alias("plays"))


def _has_name_keys() -> Column:
    return col("artist_key").isNotNull() & col("track_key").isNotNull()


def recover_track_ids(plays: DataFrame) -> DataFrame:
    """Propose a track id for each artist and title that has plays with a missing id.

    The proposed id is the most played one for that name, with ties broken by the smallest id. It is
    null if the name never appears with an id.
    """
    return _propose_track_ids(_aggregate_by_spelling(plays))


def _propose_track_ids(spellings: DataFrame) -> DataFrame:
    has_id = col("track_id").isNotNull()
    sort_key = when(has_id, struct(-col("plays"), "track_id"))
    return (
        _plays_per_name(
            spellings.filter((trim("artist_name") != "") & (trim("track_name") != ""))
        )
        .groupBy(*_NAME_KEYS)
        .agg(
            F.sum(when(~has_id, col("plays"))).alias("missing_plays"),
            count("track_id").alias("candidate_count"),
            min_by("track_id", sort_key).alias("track_id"),
        )
        .filter(col("missing_plays").isNotNull())
    )


def identity_groups(plays: DataFrame) -> DataFrame:
    """Group track ids into connected components, where ids that share a name are connected.

    Each id is linked only to the smallest id with the same name, so the number of edges per name is
    linear rather than quadratic. The ``group_id`` is the smallest track id in the group.
    """
    return _build_identity_groups(_aggregate_by_spelling(plays))


def _build_identity_groups(spellings: DataFrame) -> DataFrame:
    counts = materialize(_plays_per_name(spellings.filter(col("track_id").isNotNull())))
    named_tracks = counts.filter(_has_name_keys())
    min_ids = named_tracks.groupBy(*_NAME_KEYS).agg(F.min("track_id").alias("target"))
    edges = join_lookup(named_tracks, min_ids, _NAME_KEYS).select(
        col("track_id").alias("source"), "target"
    )
    roots = component_roots(edges).withColumnRenamed("node", "track_id")
    tracks = (
        counts.groupBy("track_id")
        .agg(F.sum("plays").alias("plays"))
        .join(roots, "track_id", "left")
        .withColumn("group_id", coalesce("root", "track_id"))
    )
    groups = tracks.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("plays").alias("group_plays")
    )
    return join_lookup(tracks.select("track_id", "group_id"), groups, ["group_id"])


def _build_repair_mapping(spellings: DataFrame) -> DataFrame:
    """Map each spelling to its canonical ``group_id`` and ``title``, where both can be resolved.

    Missing ids are first recovered from the name. Each id is then mapped to its identity group,
    whose most played title is the canonical one.
    """
    proposals = _propose_track_ids(spellings).select(
        *_NAME_KEYS, col("track_id").alias("proposed_id")
    )
    groups = _build_identity_groups(spellings).select(
        col("track_id").alias("known_id"), "group_id"
    )
    variants = materialize(
        join_lookup(spellings, proposals, _NAME_KEYS, "left")
        .withColumn("known_id", coalesce("track_id", "proposed_id"))
        .transform(join_lookup, groups, ["known_id"])
        .select(*SPELLING_COLUMNS, "group_id", "count")
    )
    titles = (
        variants.filter(col("track_name").isNotNull())
        .groupBy("group_id", "track_name")
        .agg(F.sum("count").alias("plays"))
        .groupBy("group_id")
        .agg(min_by("track_name", struct(-col("plays"), "track_name")).alias("title"))
    )
    return materialize(join_lookup(variants.drop("count"), titles, ["group_id"]))


def chart_after_repair(
    plays: DataFrame, profiles: DataFrame, limit: int = DEFAULT_SONGS
) -> DataFrame:
    """Rank known users' songs after recovering ids, merging spellings and deduplicating resubmissions.

    Alongside ``song_rank`` and ``play_count``, ``rank_before`` and ``play_count_before`` describe the
    song's highest-ranked id and name in the unrepaired chart, or are null if it had no entry. Undated
    plays count in both charts. One scan counts the spellings and a second deduplicates resubmissions.
    """
    flagged = join_lookup(
        plays,
        known_users(profiles).withColumn("is_known", lit(True)),
        ["user_id"],
        "left",
    )
    spellings = materialize(
        _aggregate_by_spelling(flagged, count("is_known").alias("play_count"))
    )
    repair_mapping = _build_repair_mapping(spellings)
    total_plays = F.sum("play_count").alias("play_count")
    repaired = join_lookup(
        filter_known_users(plays, profiles), repair_mapping, SPELLING_COLUMNS
    )
    deduped = deduplicate_resubmissions(
        repaired.select("user_id", "ts", "group_id", "title").toDF(
            "user_id", "ts", *SONG
        )
    )
    deduped = deduped.withColumn(
        "play_count", when(col("ts").isNull(), col("report_count")).otherwise(1)
    )
    top_songs = (
        deduped.groupBy(*SONG).agg(total_plays).orderBy(*song_order()).limit(limit)
    )
    chart = materialize(top_per_group(top_songs, [], song_order(), limit, "song_rank"))

    raw_counts = (
        spellings.dropna(subset=SONG)
        .filter(col("play_count") > 0)
        .groupBy(*SONG)
        .agg(total_plays)
    )
    variants = repair_mapping.join(
        broadcast_if_small(chart.selectExpr("track_id AS group_id"), limit), "group_id"
    )
    top_variants = materialize(
        top_per_group(
            raw_counts.join(variants, list(SONG)),
            ["group_id"],
            song_order(),
            1,
            "place",
        )
    )
    ranks_before = add_song_ranks(raw_counts, top_variants).selectExpr(
        "group_id AS track_id",
        "song_rank AS rank_before",
        "play_count AS play_count_before",
    )
    return chart.join(ranks_before, "track_id", "left").select(
        "song_rank", *SONG, "play_count", "rank_before", "play_count_before"
    )
