"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from earshot.operators.relational import broadcast_if_small, join_lookup
from earshot.runtime import materialize

_ITERATIONS_PER_JOB = 6


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Return each ``node``'s weighted PageRank ``score``: its stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge in proportion to its ``weight``.
    Otherwise, and always at a dangling node, it teleports to a random node. Edges must not be
    self-loops; a row with a null source only declares its target as a node.

    The scores solve ``score = teleport + damping * inflow`` up to a scale factor. Once an iteration
    changes no score by more than ``tolerance * teleport``, every score is within that relative
    tolerance of the solution, or about twice that after the scores are normalized to sum to 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, got {damping}.")
    edges = materialize(edges)
    nodes = materialize(_assign_node_ids(edges))
    transitions = materialize(_build_transition_edges(edges, nodes))
    node_count = nodes.count()
    score, teleport = col("score"), 1 - damping
    aggregates = [
        (teleport + damping * F.sum(col("share") * score)).alias("score"),
        F.max(when(col("source") == col("target"), score)).alias("earlier"),
    ]
    delta = score - col("earlier")
    scores = nodes.select(col("id").alias("source"), lit(1.0).alias("score"))
    total = 1.0
    while node_count:
        for _ in range(_ITERATIONS_PER_JOB):
            current_scores = broadcast_if_small(
                scores.select("source", "score"), node_count
            )
            contributions = join_lookup(transitions, current_scores, ["source"], "left")
            scores = contributions.groupBy(col("target").alias("source")).agg(
                *aggregates
            )
        scores = materialize(scores)
        total, max_delta, mean_delta = scores.agg(
            F.sum(score), F.max(F.abs(delta)), avg(delta)
        ).first()
        if max_delta <= tolerance * teleport:
            break
        # The scale factor is the slowest part to converge, so solve for it directly: the mass that
        # teleports out of the nodes must equal the mass that teleports in.
        scores = scores.withColumn(
            "score",
            teleport + (score - teleport) * (teleport / (teleport - mean_delta)),
        )
    node_scores = nodes.join(scores, col("id") == col("source"))
    return node_scores.select("node", (score / total).alias("score"))


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Return each node's total outgoing weight (``outflow``) and a numeric ``id``, a cheaper join key."""
    return (
        edges.filter(col("source").isNotNull())
        .select(col("source").alias("node"), "weight")
        .union(edges.select("target", lit(0)))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("id", monotonically_increasing_id())
    )


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges between ids with their transition probability (``share``), plus zero-weight self-loops.

    The self-loops retain nodes with no incoming edges and carry each score into the next iteration.
    """
    probability = (col("weight") / col("outflow")).alias("share")
    return (
        join_lookup(edges.withColumnRenamed("source", "node"), nodes, ["node"])
        .select(col("id").alias("source"), col("target").alias("node"), probability)
        .transform(join_lookup, nodes, ["node"], "left")
        .select("source", col("id").alias("target"), "share")
        .union(nodes.select("id", "id", lit(0.0)))
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Nodes that are their own root are omitted. This is the alternating large-star and small-star
    method of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
    increases the number of edges and shortens paths by a constant factor in each iteration.
    """
    pointers = materialize(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(pointers):
        pointers = materialize(_small_star(_large_star(pointers)))
    return pointers


def _smallest_roots(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to the smallest node that its root points to, if any."""
    next_roots = _smallest_roots(pointers).withColumnRenamed("node", "root")
    joined = join_lookup(pointers, next_roots, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(pointers: DataFrame) -> DataFrame:
    """Point each node and its other roots at the node's smallest root."""
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_lookup(pointers, _smallest_roots(pointers), ["node"])
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing pointer and no incoming ones."""
    endpoints = stack(lit(2), "node", lit(True), "root", lit(False)).alias(
        "end", "points"
    )
    is_unconverged = (F.max("points") & (count("*") > 1)).alias("unsettled")
    return (
        pointers.select(endpoints)
        .groupBy("end")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )
