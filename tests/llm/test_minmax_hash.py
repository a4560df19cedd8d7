"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import itertools

import numpy as np
import pytest

from earshot.llm.hashing import token_hashes
from earshot.llm.minmax_hash import (
    MinMaxHasher,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import collect_by_id, documents, replace_words, random_words


def brute_force_groups(rows, length):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def make_near_duplicate_documents():
    """Generate texts above, below and at the similarity threshold, a chain of transitive matches, and edge cases."""
    texts = [
        replace_words(random_words(group, 100 + 14 * group), seed, seed % 5)
        for group in range(4)
        for seed in range(40)
    ]
    texts += [random_words(9, 400)[start : start + 100] for start in range(0, 200, 8)]
    texts += [
        random_words(10, 7),
        random_words(10, 8),
        random_words(11, 6),
        random_words(11, 7),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a b",
        "é a b",
        "x " * 50,
        "x " * 9,
    ]
    texts = [" ".join(words) for words in texts] + edge_cases
    return list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))


@pytest.mark.parametrize(
    "length, hasher, block_rows",
    [(4, None, 1024), (5, None, 1024), (4, MinMaxHasher(12, 1), 7)],
)
def test_groups_match_brute_force(spark, length, hasher, block_rows):
    """With one value per band, most representatives don't match their bucket, so block comparison must find the links."""
    groups_df = group_near_duplicates(
        documents(spark, make_near_duplicate_documents()),
        length,
        0.8,
        hasher,
        block_rows,
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(make_near_duplicate_documents(), length)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_independent_hashes():
    estimates = []
    for seed in range(3000):
        hasher = MinMaxHasher(4, 4, seed)
        hashes = token_hashes([f"{seed}/{i}" for i in range(4)])
        estimates.append(
            (hasher.signature(hashes[:3]) == hasher.signature(hashes[1:])).mean()
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * 0.25 / 16


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    words = random_words(1, 100_000)
    rows = [
        (5, " ".join(words)),
        (3, " ".join(replace_words(words, 0, 50))),
        (7, "a b"),
        (7, "a b"),
        (8, "A B"),
    ]
    rows += [
        (None, "a b"),
        (9, None),
        (10, None),
        (11, "one text"),
        (11, "another text"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        3,
        7,
        9,
        10,
        11,
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
