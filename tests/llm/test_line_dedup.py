"""Tests for line deduplication against an in-memory reference, and for the minimal perfect hash it uses."""

import random
from collections import defaultdict

import numpy as np
import pytest

from earshot.llm.line_dedup import remove_repeated_lines
from earshot.llm.perfect_hash import PerfectHash
from tests.llm.corpora import collect_by_id, documents, random_words

PLAN_OPTIONS = [{}, {"shard_lines": 7}, {"shard_lines": 7, "broadcast_lines": 0}]


def reference_line_dedup(rows):
    lines_by_doc = {doc_id: (text or "").encode().split(b"\n") for doc_id, text in rows}
    doc_ids_by_line, result = defaultdict(set), {}
    for doc_id, lines in lines_by_doc.items():
        for key in (line.strip().lower() for line in lines):
            if len(key.decode()) >= 40:
                doc_ids_by_line[key].add(doc_id)
    for doc_id, lines in lines_by_doc.items():
        doc_id_sets = [doc_ids_by_line[line.strip().lower()] for line in lines]
        retained_lines = [
            line
            for line, ids in zip(lines, doc_id_sets)
            if len(ids) < 5 or doc_id == max(ids)
        ]
        result[doc_id] = (
            len(lines),
            len(lines) - len(retained_lines),
            b"\n".join(retained_lines).decode(),
        )
    return result


@pytest.mark.parametrize("count", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 3, np.arange(count) % 3]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) < 4 * count + 512


@pytest.mark.parametrize("plan", PLAN_OPTIONS)
def test_line_dedup_matches_reference(spark, plan):
    rng = random.Random(0)
    pool = [" ".join(random_words(seed, rng.randrange(4, 12))) for seed in range(200)]
    pool += ["é" * 39, "é" * 40, "É" * 40, ""] * 3
    formatters = [str, str, str.upper, " {}\r".format, "{}\xa0".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(pool)) for _ in range(rng.randrange(20))
        )
        for _ in range(150)
    ]
    rows = list(
        enumerate([*texts, None, "", "\n", (pool[0] * 3 + "\n") * 20_000], start=-20)
    )
    deduped_df = remove_repeated_lines(documents(spark, rows), **plan)
    assert collect_by_id(
        deduped_df, "n_lines", "n_dropped", "text"
    ) == reference_line_dedup(rows)


@pytest.mark.parametrize("plan", PLAN_OPTIONS[::2])
def test_handles_edge_case_rows(spark, plan):
    docs = documents(spark, [(doc_id, "x" * 40) for doc_id in (None, 1, 1, 2, 3, 3)])
    drop_counts = sorted(
        (row.doc_id or 0, row.n_dropped)
        for row in remove_repeated_lines(docs, **plan).collect()
    )
    assert drop_counts == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0), (3, 0)]
    assert remove_repeated_lines(documents(spark, []), **plan).collect() == []
