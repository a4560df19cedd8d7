"""Tests for byte- and word-level substring deduplication, checked against sliding-window references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm.anchors import _preaggregate_anchors
from earshot.llm.difference_cover import (
    COVERS,
    _hash_cover_anchors,
    remove_repeated_passages,
)
from earshot.llm.prefix_free import PrefixFreeParser, remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_overlapping_documents,
    random_words,
)


def reference_byte_dedup(rows, length):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        result[doc_id] = (
            len(data),
            len(removed),
            sum(pos - 1 not in removed for pos in removed),
            retained_bytes,
        )
    return result


def reference_word_dedup(rows, length):
    words_by_doc = {doc_id: (text or "").encode().split() for doc_id, text in rows}
    windows = {
        key: [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for key, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    result = {}
    for doc_id, words in words_by_doc.items():
        removed = {
            i + k
            for i, window in enumerate(windows[doc_id])
            if counts[window] > 1
            for k in range(length)
        }
        retained_bytes = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[doc_id] = (len(words), len(removed), retained_bytes.decode())
    return result


@pytest.mark.parametrize(
    "length, bucket_entries", [(100, 20_000), (100, 2), (21, 5), (1, 20_000)]
)
def test_byte_dedup_matches_reference(spark, length, bucket_entries):
    rng = random.Random(length)
    rows = make_overlapping_documents(length) + [
        (1000 + i, "".join(rng.choices("a \x00", [20, 1, 1], k=300))) for i in range(20)
    ]
    deduped_df = remove_repeated_bytes(documents(spark, rows), length, bucket_entries)
    actual = collect_by_id(
        deduped_df.selectExpr("*", "size(spans) AS n_spans"),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept",
    )
    assert actual == reference_byte_dedup(rows, length)


@given(
    st.integers(1, 120),
    st.binary(min_size=130, max_size=400) | st.text("ab", min_size=130).map(str.encode),
)
def test_every_match_contains_a_complete_trigger(length, text):
    parser = PrefixFreeParser(length)
    starts, trigger_offsets = parser.parse(text)
    assert (trigger_offsets - starts <= parser.reach).all() and trigger_offsets[
        -1
    ] >= len(text) - length


def test_phrase_suffixes_are_prefix_free():
    parser = PrefixFreeParser(16)
    text = "".join(random.Random(0).choices("ab", k=5000)).encode()
    spans = zip(*parser.parse(text))
    width = parser.trigger_bytes
    suffixes = sorted(
        {
            text[i : offset + width]
            for start, offset in spans
            for i in range(start, offset + 1)
        }
    )
    assert not any(
        current.startswith(previous)
        for previous, current in zip(suffixes, suffixes[1:])
    )


@pytest.mark.parametrize("length", [35, 50, 6, 1])
def test_word_dedup_matches_reference(spark, length):
    rows = make_overlapping_documents(length)
    deduped_df = remove_repeated_passages(documents(spark, rows), length)
    assert collect_by_id(
        deduped_df, "n_words", "n_removed", "text"
    ) == reference_word_dedup(rows, length)


def test_removes_only_full_length_repeats_at_every_offset_pair(spark):
    rows = []
    for case, (first_offset, second_offset, extra_words) in enumerate(
        np.ndindex(21, 21, 2)
    ):
        passage = random_words(case, 34 + extra_words)
        for copy_index, offset in enumerate((first_offset, second_offset)):
            rows.append(
                (
                    2 * case + copy_index,
                    " ".join([f"pad{copy_index}"] * offset + passage),
                )
            )
    removed_counts = collect_by_id(
        remove_repeated_passages(documents(spark, rows), 35), "n_removed"
    )
    assert removed_counts == {doc_id: 35 * (doc_id // 2 % 2) for doc_id, _ in rows}


@pytest.mark.parametrize("period", COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(
        range(period)
    )


def test_preaggregation_deduplicates_anchors_within_a_block():
    text = " ".join(random_words(0, 300)).encode()
    hashes, *_ = _preaggregate_anchors(
        lambda text: _hash_cover_anchors(35, 21, text), [(i, text) for i in range(500)]
    )
    assert max(Counter(hashes.tolist()).values()) < 5 and len(hashes) < 700


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_edge_case_rows(spark, remove):
    passage = " ".join(random_words(1, 80))
    long_text = " ".join(random_words(2, 200_000))
    rows = [
        (None, passage),
        (1, passage),
        (2, long_text),
        (3, long_text[-1000:]),
        (3, "short"),
        (4, None),
        (4, None),
    ]
    actual = sorted(
        (row.doc_id or 0, row.n_removed > 0)
        for row in remove(documents(spark, rows)).collect()
    )
    removes_first_occurrence = remove is remove_repeated_passages
    assert actual[:3] == [(0, False), (1, False), (2, removes_first_occurrence)]
    assert actual[4:] == [(3, True), *[(4, False)] * 2]
    duplicate_results = remove(documents(spark, [(1, passage)] * 2)).collect()
    assert [row.n_removed > 0 for row in duplicate_results] == [
        removes_first_occurrence
    ] * 2
    assert remove(documents(spark, [])).collect() == []
