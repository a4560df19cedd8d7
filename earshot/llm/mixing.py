"""Weighted source mixing using pivotal sampling (dependent rounding).

A source's target implies a fractional number of copies of each document. Rounding them independently
would miss the target by a random error that grows with the source. The pivotal method (Deville and
Tillé, 1998) instead rounds in pairs: it shifts expected words between two documents until one has an
integer count, preserving both expected values. The remaining fraction carries over to the next pair.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.llm.batches import map_groups
from earshot.llm.steps import store, with_prefix_sums
from earshot.operators.relational import join_lookup, require_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", lit(1))
    ranked = with_prefix_sums(sources, [col("source").asc_nulls_last()], "sources")
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked.select(
        "source", weights[col("sources_before") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute the copies of each document needed to split ``total_words`` across sources by weight.

    ``weights`` has columns ``source`` and ``weight``; ``total_words`` defaults to the corpus word count.
    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Rounding runs as a tree reduction to spread large sources across tasks: each node takes about
    ``fan_in`` fractions and passes one to its parent. The root's fraction is rounded to the nearest
    integer, so every source ends within half a document of its target. Random draws are hash-based,
    so results are deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight or without words get no
    copies. Null and empty texts have size 0. Rows with the same source and id, including a null id,
    are sampled as a unit and produce one row with their sizes summed.
    """
    require_columns(docs, "doc_id", "source", "text")
    if fan_in < 2:
        raise ValueError(f"A node must take at least two fractions, got {fan_in}.")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    doc_sizes = store(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    leaf_count = ceil(count("*") / fan_in).alias("leaves")
    source_stats = store(
        join_lookup(
            doc_sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), leaf_count
            ),
            weights.filter(col("weight") > 0)
            .groupBy("source")
            .agg(F.max("weight").cast("double").alias("weight")),
            ["source"],
            "left",
        ).fillna({"weight": 0.0})
    )
    corpus_words, max_leaves = source_stats.agg(
        F.sum("source_size"), F.max("leaves")
    ).first()
    target = _capped_shares(
        source_stats,
        (corpus_words or 0) if total_words is None else total_words,
        max_copies,
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    fractions = join_lookup(
        doc_sizes, source_stats.withColumn("target", target), ["source"]
    ).select(
        *("doc_id", "source", "size", "source_size", "target"),
        (sampling_rate % 1).alias("chance"),
        xxhash64("source").alias("tree"),
        pmod(xxhash64("doc_id", lit(seed)), "leaves").alias("node"),
    )
    rounded = _run_pivotal_sampling(fractions, max_leaves or 1, fan_in, seed)
    threshold = when(col("size") > 0, 0.5).otherwise(
        _deterministic_uniform(seed, "wordless")
    )
    copies = floor(sampling_rate) + (col("chance") > threshold).cast("int")
    return rounded.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` count from ``plan_mix``, preserving all columns."""
    rows = docs.select("doc_id", "source", struct("*").alias("row"))
    sampled = plan.filter(col("copies") > 0).select("doc_id", "source", "copies")
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        join_lookup(rows, sampled, ["doc_id", "source"])
        .select("row", copy_index)
        .select("row.*")
    )


def _capped_shares(
    source_stats: DataFrame, word_budget: float, max_copies: int
) -> Column:
    """Compute source targets by water-filling: raise the words per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        capped_count, capped_words, uncapped_weight = source_stats.agg(
            *aggregates
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return least(cap, weight * words_per_weight)
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _deterministic_uniform(seed: int, salt: int | str) -> Column:
    """Return a uniform value in [0, 1) determined by the document, seed and salt."""
    return (
        shiftrightunsigned(xxhash64("doc_id", "source", lit(f"{seed}/{salt}")), 11)
        / 2.0**53
    )


def _run_pivotal_sampling(
    fractions: DataFrame, nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1, except for one per tree and those of documents with no words."""
    needs_rounding = (col("chance") > 0) & (col("chance") < 1) & (col("size") > 0)
    finalized = []
    while True:
        finalized.append(fractions.filter(~needs_rounding))
        pending = fractions.filter(needs_rounding).withColumn(
            "draw", _deterministic_uniform(seed, len(finalized))
        )
        # Process long documents first, which tends to leave a short one for the final rounding.
        sort_order = [col("size").desc(), "doc_id"]
        fractions = store(
            map_groups(
                pending,
                ["tree", "node"],
                _sample_groups,
                pending.schema.toDDL(),
                sort_order,
            ).drop("draw")
        )
        if nodes == 1:
            return reduce(DataFrame.unionByName, finalized, fractions)
        fractions = fractions.withColumn("node", floor(col("node") / fan_in))
        nodes = -(-nodes // fan_in)


def _sample_groups(rows: pa.RecordBatch, nodes: list[tuple[int, int]]) -> list:
    sizes, probs, draws = (
        rows[name].to_numpy().tolist() for name in ("size", "chance", "draw")
    )
    for start, stop in nodes:
        probs[start:stop] = pivotal_round(
            sizes[start:stop], probs[start:stop], draws[start:stop]
        )
    return [probs if name == "chance" else rows[name] for name in rows.schema.names]


def pivotal_round(
    sizes: Sequence[int], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving each expected value and the size-weighted sum."""
    probs, pivot = list(probs), 0
    for i in range(1, len(sizes)):
        pivot_mass = probs[pivot] * sizes[pivot]
        total_mass = pivot_mass + probs[i] * sizes[i]
        max_mass = min(total_mass, sizes[pivot])
        min_mass = max(total_mass - sizes[i], 0)
        increase_pivot = draws[i] * (max_mass - min_mass) < pivot_mass - min_mass
        receiver, donor = (pivot, i) if increase_pivot else (i, pivot)
        if total_mass >= sizes[receiver]:
            probs[receiver], probs[donor], pivot = (
                1.0,
                (total_mass - sizes[receiver]) / sizes[donor],
                donor,
            )
        else:
            probs[receiver], probs[donor], pivot = (
                total_mass / sizes[receiver],
                0.0,
                receiver,
            )
    return probs
