"""Remove duplicate word sequences using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue.
Wherever two copies of a passage start, both therefore reach a cover position at some common offset
smaller than the period (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction
and Checking", 2003). Hashing short anchors at cover positions is thus enough to find every long match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.llm.anchors import (
    Anchors,
    ranges_to_mask,
    mask_to_spans,
    merge_ranges,
    find_repeated_ranges,
)
from earshot.llm.batches import map_documents, select_text_bytes
from earshot.llm.hashing import slice_hashes
from earshot.llm.steps import store

# Perfect difference sets keyed by period. These are the sparsest possible covers.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_EXTENSION_SCHEMA = "doc_id long, text binary, offset int, longest binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, stop: int>>, text binary"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including the first and any within the same document. Words are
    compared exactly. Returns, for each input row, ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` of word positions, and ``text`` (the remaining words joined by single spaces).

    Anchors are hashed at cover positions only. Each duplicate anchor is then extended in both
    directions to all windows that contain it. Windows are matched by 128-bit hash rather than pairwise,
    so the cost scales with the amount of duplicate text instead of quadratically with the number of copies.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. A duplicate
    row counts as another occurrence. Rows with the same id have the same positions removed, and rows
    with a null id are excluded from matching.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, got {window_words}.")
    period = max(period for period in COVERS if period <= max(2 * window_words // 3, 1))
    texts = select_text_bytes(docs)
    candidates = find_repeated_ranges(
        texts, partial(_hash_cover_anchors, window_words, period)
    )
    passages = map_documents(
        texts.join(candidates, "doc_id"),
        partial(_extend_anchors, window_words),
        _EXTENSION_SCHEMA,
    )
    # Duplicates usually share their longest word, so partition and sort by it to match them before the next shuffle.
    passages = store(
        passages.hint("rebalance", "longest")
        .sortWithinPartitions("longest")
        .drop("longest")
    )
    repeated = find_repeated_ranges(
        passages, partial(_hash_windows, window_words), lanes=2
    )
    result = map_documents(
        texts.join(repeated, "doc_id", "left"),
        partial(_remove_spans, window_words),
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", col("text").cast("string"))


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the text with a single space after each word, and the word start offsets plus the end offset."""
    words = text.split()
    offsets = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=offsets[1:])
    return b" ".join(words) + b" ", offsets


def _hash_cover_anchors(window: int, period: int, text: bytes) -> Anchors:
    """Return the hash of each anchor at a cover position and the start range of the windows containing it."""
    normalized, offsets = _normalize_whitespace(text)
    window_count = len(offsets) - window
    anchor_length = window - period + 1
    limit = len(offsets) - anchor_length if window_count > 0 else 0
    positions = np.add.outer(np.arange(0, limit, period), COVERS[period]).ravel()
    positions = positions[positions < limit]
    hashes = slice_hashes(
        normalized, offsets[positions], offsets[positions + anchor_length]
    )
    return (
        hashes,
        np.maximum(positions - period + 1, 0),
        np.minimum(positions + 1, window_count),
    )


def _extend_anchors(
    window: int, doc_id: int, text: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    """Yield the passages covered by windows that contain a duplicate anchor."""
    words = text.split()
    for start, stop in zip(*merge_ranges(starts, stops)):
        passage = words[start : stop + window - 1]
        yield doc_id, b" ".join(passage), start, max(passage, key=len, default=b"")


def _hash_windows(window: int, stretch: bytes, offset: int) -> Anchors:
    """Return the hash of each window in a passage and its document start position as a one-element range."""
    normalized, offsets = _normalize_whitespace(stretch)
    positions = offset + np.arange(len(offsets) - window)
    return (
        slice_hashes(normalized, offsets[:-window], offsets[window:], lanes=2),
        positions,
        positions + 1,
    )


def _remove_spans(
    window: int, doc_id: int, text: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple]:
    words = text.split()
    word_count = len(words)
    spans = mask_to_spans(ranges_to_mask(word_count, starts, stops + window - 1))
    for start, stop in reversed(spans):
        del words[start:stop]
    yield doc_id, word_count, word_count - len(words), spans, b" ".join(words)
