"""Recommend artists by matrix factorization of all users' listening histories."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    log1p,
    pmod,
    row_number,
    xxhash64,
)

from earshot.functions.arrow import list_rows, map_batches
from earshot.operators.cleaning import filter_known_users
from earshot.operators.relational import join_lookup, top_per_group
from earshot.runtime import materialize, get_shared_folder, spread, default_task_count

_NUM_BUCKETS = 4096
# Tasks hold the factors of this many artists in memory at a time (a few tens of megabytes).
_ARTISTS_PER_PASS = 250_000


def recommend_artists(
    plays: DataFrame,
    profiles: DataFrame,
    limit: int = 10,
    num_factors: int = 16,
    max_iterations: int = 8,
) -> DataFrame:
    """Recommend to each known user up to ``limit`` artists that only other users have played.

    Uses alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008), with
    confidence growing logarithmically with play count. Unlike co-occurrence counting, the cost per
    user is linear in the number of artists played, even for very large histories. Returns
    ``user_id``, ``suggestion_rank``, ``artist_id`` and ``score``.
    """
    counts = (
        plays.filter(col("artist_id").isNotNull())
        .groupBy("user_id", "artist_id")
        .count()
    )
    counts = materialize(filter_known_users(counts, profiles))
    users = _assign_indices(counts, "user_id", "user")
    artists = _assign_indices(counts, "artist_id", "item")
    ratings = join_lookup(
        join_lookup(counts, users, ["user_id"]), artists, ["artist_id"]
    )
    ratings = materialize(
        ratings.select("user", "item", log1p("count").alias("rating"))
    )
    scored = ratings.limit(0)
    if artist_count := artists.count():
        model = _fit(ratings, num_factors, max_iterations)
        histories = ratings.groupBy("user").agg(collect_list("item").alias("heard"))
        listeners = spread(
            model.userFactors.withColumnRenamed("id", "user").join(histories, "user")
        )
        for offset in range(0, artist_count, _ARTISTS_PER_PASS):
            in_pass = col("id").between(offset, offset + _ARTISTS_PER_PASS - 1)
            scored = scored.union(
                materialize(
                    _top_unplayed_artists(
                        listeners, model.itemFactors.filter(in_pass), limit
                    )
                )
            )
    ranked = top_per_group(
        scored, ["user"], [desc("rating"), "item"], limit, "suggestion_rank"
    )
    return join_lookup(ranked.join(users, "user"), artists, ["item"]).select(
        "user_id", "suggestion_rank", "artist_id", col("rating").alias("score")
    )


def _assign_indices(counts: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Assign each distinct key a deterministic, zero-based index in ``index_col``."""
    bucket = pmod(xxhash64(key_col), lit(_NUM_BUCKETS)).alias("shelf")
    keys = counts.select(key_col).distinct().select(key_col, bucket)
    cumulative_count = F.sum("count").over(Window.orderBy("shelf"))
    bucket_offsets = (
        keys.groupBy("shelf")
        .count()
        .select("shelf", cumulative_count.alias("shelf_end"))
    )
    index = col("shelf_end") - row_number().over(
        Window.partitionBy("shelf").orderBy(key_col)
    )
    keys_with_offsets = keys.join(broadcast(bucket_offsets), "shelf")
    return materialize(
        keys_with_offsets.select(key_col, index.cast("int").alias(index_col))
    )


def _fit(ratings: DataFrame, num_factors: int, max_iterations: int) -> ALSModel:
    spark = ratings.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    als = ALS(
        rank=num_factors,
        maxIter=max_iterations,
        regParam=0.1,
        implicitPrefs=True,
        seed=0,
        checkpointInterval=4,
    )
    return als.setNumBlocks(
        min(default_task_count(spark), spark.sparkContext.defaultParallelism)
    ).fit(ratings)


def _top_unplayed_artists(
    listeners: DataFrame, artist_factors: DataFrame, limit: int
) -> DataFrame:
    """Score the given artists in memory and keep each user's top ``limit`` unplayed ones."""
    artists = artist_factors.toArrow().sort_by("id")
    items = artists["id"].to_numpy()
    item_matrix = np.array(list_rows(artists["features"].combine_chunks()), float)

    def score_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for user, user_vector, played in zip(
            batch["user"].to_pylist(),
            *map(list_rows, (batch["features"], batch["heard"])),
        ):
            scores = np.where(
                np.isin(items, played), -np.inf, item_matrix @ user_vector
            )
            top_indices = np.argpartition(-scores, min(limit, len(items) - 1))[:limit]
            yield from (
                (user, items[index], scores[index])
                for index in top_indices
                if np.isfinite(scores[index])
            )

    return map_batches(listeners, score_batch, "user int, item int, rating double")
