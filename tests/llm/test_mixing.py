"""Tests for data mixing: per-source targets against a reference, and the guarantees of pivotal rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from earshot.llm.mixing import apply_mix, cyclic_weights, pivotal_round, plan_mix
from tests.llm.corpora import collect_by_id, documents
from tests.support import make_df

SCHEMA = "doc_id long, source string, text string"


def reference_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if source not in capped and weights[source] * scale > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: 3 * size if source in capped else weights[source] * scale
                for source, size in sizes.items()
            }
        capped |= over_cap


def test_pivotal_round_preserves_expected_values_and_total_size():
    rng = np.random.default_rng(0)
    sizes = [100, 7, 30, 1, 55]
    probabilities = [0.3, 0.9, 0.5, 0.2, 0.75]
    outcomes = np.array(
        [pivotal_round(sizes, probabilities, rng.random(5)) for _ in range(20_000)]
    )
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.01)
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (~np.isin(outcomes, (0, 1))).sum(axis=1).max() == 1


def test_source_sizes_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    counts = {"Z": 900, "a": 3, "b": 150, "é": 200, "😀": 100, None: 400}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "word\t" * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = dict(zip(counts, [1, 2, 3, 1, 2, 3]))
    assert collect_by_id(cyclic_weights(docs), "weight", key="source") == weights

    plan = plan_mix(docs, cyclic_weights(docs), fan_in=12).collect()
    sizes = {
        source: sum(
            len(text.split()) for _, doc_source, text in rows if doc_source == source
        )
        for source in counts
    }
    for source, target in reference_capped_targets(sizes, weights).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sizes[source]
        } and source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) < 20
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
    assert sorted(
        plan_mix(docs.repartition(7), cyclic_weights(docs), fan_in=12).collect()
    ) == sorted(plan)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x " * 200_000),
        (2, "a", None),
        (None, "a", "x"),
        (3, "a", "x y"),
        (3, "a", "x y"),
    ]
    docs = documents(spark, rows + [(4, "blank", ""), (5, "unlisted", "x")], SCHEMA)
    weights_df = make_df(
        spark,
        [("a", 1), ("a", 1), ("blank", 5), ("absent", 2), (None, None)],
        "source string, weight int",
    )
    mixed_df = apply_mix(
        docs, plan_mix(docs, weights_df, total_words=1e9, max_copies=2)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 2,
        2: 2,
        None: 2,
        3: 4,
    }
    empty_df = documents(spark, [], SCHEMA)
    assert plan_mix(empty_df, cyclic_weights(empty_df)).collect() == []
