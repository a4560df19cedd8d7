"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from earshot.llm.embedding_dedup import group_near_duplicate_vectors
from earshot.llm.spill_trees import Forest
from tests.llm.corpora import collect_by_id, documents

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors(bias):
    """Generate near-threshold pairs, a dense cluster and exact duplicates; ``bias`` concentrates them in a cone."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(900, 32)) + bias)
    perturbed = base[:600] + rng.normal(scale=0.066, size=(600, 32))
    dense_cluster = base[0] + rng.normal(scale=0.02, size=(700, 32))
    return rng.permutation(
        np.vstack([base, perturbed, dense_cluster, base[:50], 3 * base[:50]])
    ).astype(np.float32)


def brute_force_duplicates(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    component_ids = np.arange(len(vectors))
    while (
        (min_ids := np.where(adjacency, component_ids, len(component_ids)).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_ids
    return adjacency.sum(axis=1) - 1, component_ids


@pytest.mark.parametrize("bias, leaf_size", [(0, 256), (0, 24), (1, 64)])
def test_finds_links_with_high_recall_and_no_double_counting(spark, bias, leaf_size):
    vectors = make_near_duplicate_vectors(bias)
    vectors_df = documents(
        spark,
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
        SCHEMA,
    )
    actual = (
        group_near_duplicate_vectors(vectors_df, leaf_size=leaf_size, sample_size=1000)
        .toPandas()
        .sort_values("vec_id")
    )
    degrees, component_ids = brute_force_duplicates(vectors)
    is_low_degree = degrees < 5
    assert (actual.n_links <= degrees).all()
    assert (
        actual.n_links[is_low_degree].sum()
        >= 0.995 * degrees[is_low_degree].sum()
        > 500
    )
    assert (actual.n_links == degrees).mean() > 0.99 and (
        actual.component_id == component_ids
    ).mean() > 0.998
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_spill_tree_replication_is_bounded_for_dense_clusters():
    vectors = l2_normalize(make_near_duplicate_vectors(0))
    primary_leaves, leaves = Forest.grow(vectors, 10, 0.93, 0.25, 0.01, 0).route(
        vectors, 10
    )
    assert primary_leaves.size < sum(map(len, leaves)) < 3 * primary_leaves.size


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [1e-30, 0.0], 1),
        (2, [1e-30, 0.0], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0] * 5000, 1),
    ]
    rows += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    result_df = group_near_duplicate_vectors(documents(spark, rows, SCHEMA))
    expected = {vec_id: (0, vec_id, True) for vec_id, _, _ in rows} | {
        1: (2, 1, True),
        2: (2, 1, False),
    }
    assert collect_by_id(
        result_df, "n_links", "component_id", "kept", key="vec_id"
    ) == expected and result_df.count() == len(rows)
    assert group_near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
