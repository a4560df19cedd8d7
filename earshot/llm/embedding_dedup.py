"""Group near-duplicate embeddings by comparing vectors within the leaves of a random-projection forest."""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from earshot.functions.arrow import with_computed_columns
from earshot.llm.batches import concat_columns, map_groups
from earshot.llm.spill_trees import Forest
from earshot.llm.steps import store
from earshot.llm.tiles import TILE_KEYS, block_count, should_compare, with_tiles
from earshot.operators.graphs import component_roots
from earshot.operators.relational import join_lookup, require_columns

_LEAF_KEYS = ["label", "length", "leaf"]
_LINK_SCHEMA = "node long, links long, target long"


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    leaf_size: int = 256,
    spill: float = 0.25,
    miss_rate: float = 1e-4,
    sample_size: int = 8192,
    trees_per_step: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Group vectors into connected components, linking pairs with cosine similarity of at least ``threshold``.

    The input needs ``vec_id``, ``embedding`` and ``label``. Only vectors with the same label and dimension
    are compared. Returns, for each input row, ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the component's smallest id) and ``kept`` (whether the row has that id).

    Tree splits are fitted on at most ``sample_size`` vectors, and every vector is indexed. Tree depth is
    chosen per label to give leaves of ``leaf_size``. The number of trees is chosen so that about
    ``miss_rate`` of the pairs exactly at the threshold are missed; closer pairs are missed far less often.
    Links are verified in double precision. Identical vectors are deduplicated first and oversized leaves
    are tiled. Each task counts only links not found by an earlier tree and emits one component per vector,
    so pairs are never written out. Searching ``trees_per_step`` trees at a time bounds the disk space used
    by replicated vectors.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. A duplicate row counts as another copy.
    """
    require_columns(embeddings, "vec_id", "embedding", "label")
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid_vector = is_finite & exists(vector, lambda value: value != 0)
    is_valid_row = (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid_vector
    )
    fingerprint = when(
        is_valid_row, struct("label", xxhash64(vector), xxhash64(lit(1), vector))
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        "label",
        vector,
        fingerprint.alias("same"),
    )
    unique_vectors = store(
        rows.filter(col("same").isNotNull())
        .groupBy("same", "label", size(vector).alias("length"))
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first(vector).alias("embedding"),
        )
    )

    fit_forest = partial(
        Forest.grow, cosine=threshold, spill=spill, miss_rate=miss_rate, seed=seed
    )
    indexed = _build_forest_index(
        unique_vectors.drop("same"), fit_forest, leaf_size, sample_size
    )
    links = _search_leaves(indexed, threshold, 4 * leaf_size, trees_per_step)
    roots = component_roots(links.select(col("node").alias("source"), "target"))
    groups = (
        unique_vectors.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .selectExpr(
            "same",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    component_id = coalesce("root", "vec_id")
    return join_lookup(rows, groups, ["same"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_forest_index(
    nodes: DataFrame,
    fit_forest: Callable[..., Forest],
    leaf_size: int,
    sample_size: int,
) -> DataFrame:
    """Fit one forest per embedding dimension and add each node's ``depth``, ``homes`` and ``leaves``."""
    depth = greatest(ceil(log2(count("*") / leaf_size)), lit(0)).alias("depth")
    depths = store(nodes.groupBy("label", "length").agg(depth))
    nodes = join_lookup(nodes, depths, ["label", "length"])
    max_depth = depths.agg(F.max("depth")).first()[0]
    sample = store(
        nodes.filter(col("depth") > 0).orderBy(xxhash64("node")).limit(sample_size)
    ).toArrow()
    forests = {
        dim: fit_forest(
            _unit_vectors(sample.filter(pc.field("length") == dim).sort_by("node")),
            max_depth,
        )
        for dim in set(sample["length"].to_pylist())
    }
    return store(
        with_computed_columns(
            nodes,
            partial(_route_to_leaves, forests),
            "homes array<long>, leaves array<long>",
        )
    )


def _unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    vectors /= abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route_to_leaves(
    forests: dict[int, Forest], rows: pa.RecordBatch
) -> list[pa.Array]:
    """Return each vector's primary leaf per tree (``homes``) and all leaves it is routed to (``leaves``).

    Vectors whose dimension has no forest share a single leaf.
    """
    dims = rows["length"].to_numpy()
    depths = rows["depth"].to_numpy()
    primary_leaves = [[0]] * len(rows)
    leaves = [[0]] * len(rows)
    for dim, depth in set(zip(dims.tolist(), depths.tolist())):
        if dim in forests:
            indices = np.flatnonzero((dims == dim) & (depths == depth))
            for index, *routes in zip(
                indices, *forests[dim].route(_unit_vectors(rows.take(indices)), depth)
            ):
                primary_leaves[index], leaves[index] = routes
    return [
        pa.array(column, pa.list_(pa.int64())) for column in (primary_leaves, leaves)
    ]


def _search_leaves(
    indexed: DataFrame, threshold: float, block_rows: int, trees_per_step: int
) -> DataFrame:
    """Run ``_compare_tile`` over every leaf of every tree and union the results."""
    tiles = _leaf_tiles(indexed, block_rows)
    tree_id = expr("shiftright(leaf, int(depth))")
    tree_count = indexed.agg(F.max(size("homes"))).first()[0] or 1
    results = []
    for first_tree in range(0, tree_count, trees_per_step):
        step_tiles = tiles.filter(
            tree_id.between(first_tree, first_tree + trees_per_step - 1)
        )
        results.append(
            store(
                map_groups(
                    step_tiles,
                    [*_LEAF_KEYS, *TILE_KEYS],
                    partial(_compare_tiles, threshold),
                    _LINK_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, results)


def _leaf_tiles(indexed: DataFrame, block_rows: int) -> DataFrame:
    leaf_rows = indexed.withColumn("leaf", explode("leaves"))
    blocks = leaf_rows.groupBy(*_LEAF_KEYS).agg(
        block_count(count("*"), block_rows).alias("blocks")
    )
    leaf_rows = join_lookup(
        leaf_rows, store(blocks.filter(col("blocks") > 1)), _LEAF_KEYS, "left"
    ).fillna({"blocks": 1})
    return with_tiles(leaf_rows, pmod(xxhash64("node"), "blocks"), col("blocks"))


def _compare_tiles(
    threshold: float, rows: pa.RecordBatch, tiles: list[tuple[int, int]]
) -> list[np.ndarray]:
    return concat_columns(
        _compare_tile(threshold, rows.slice(start, stop - start))
        for start, stop in tiles
    )


def _compare_tile(
    threshold: float, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with new links, their counts of newly linked rows, and their component roots in this tile.

    Each pair is counted once across the forest, in the first tree that routes the node with the larger
    id to the primary leaf of the node with the smaller id.
    """
    nodes, copies, sides = (
        rows[name].to_numpy() for name in ("node", "copies", "side")
    )
    leaf = rows["leaf"][0].as_py()
    depth = rows["depth"][0].as_py()
    primary_leaves = rows["homes"].flatten().to_numpy().reshape(len(rows), -1)
    vectors = _unit_vectors(rows)
    primary_rows = np.flatnonzero(primary_leaves[:, leaf >> depth] == leaf)
    src, dst = np.nonzero(vectors[primary_rows] @ vectors.T >= threshold)
    src = primary_rows[src]
    belongs_to_tile = (nodes[src] < nodes[dst]) & should_compare(sides[src], sides[dst])
    src = src[belongs_to_tile]
    dst = dst[belongs_to_tile]

    routed_rows = np.repeat(
        np.arange(len(rows)), rows["leaves"].value_lengths().to_numpy()
    )
    routed_leaves = rows["leaves"].flatten().to_numpy()
    for earlier_leaves in primary_leaves.T[: leaf >> depth]:
        if not len(src):
            break
        leaf_ids, leaf_indices = np.unique(earlier_leaves, return_inverse=True)
        membership = np.zeros((len(rows), len(leaf_ids)), bool)
        is_relevant = np.isin(routed_leaves, leaf_ids)
        membership[
            routed_rows[is_relevant],
            np.searchsorted(leaf_ids, routed_leaves[is_relevant]),
        ] = True
        is_new_pair = ~membership[dst, leaf_indices[src]]
        src, dst = src[is_new_pair], dst[is_new_pair]

    link_counts = np.bincount(src, copies[dst], len(rows)) + np.bincount(
        dst, copies[src], len(rows)
    )
    has_links = link_counts > 0
    return (
        nodes[has_links],
        link_counts[has_links].astype(np.int64),
        nodes[_local_roots(len(rows), src, dst)[has_links]],
    )


def _local_roots(row_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, using union-find with path compression."""
    roots = np.arange(row_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
