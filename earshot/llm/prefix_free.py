"""Exact substring deduplication using suffix arrays built from a prefix-free parse.

A rolling hash marks some windows of text as *triggers*, and a *phrase* runs from one trigger to the
end of the next. No proper phrase suffix that contains its closing trigger is a prefix of another.
Corpus suffixes can therefore be ordered by their phrase suffixes in the dictionary's suffix array,
with ties broken by the text that follows in the parse's suffix array (Boucher et al., "Prefix-free
parsing for building big BWTs", 2019).

Suffixes with the same phrase suffix also have the same trigger. Both arrays are therefore built in
buckets keyed by trigger, and sorted only to the depth of the minimum match length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from earshot.llm.anchors import (
    Anchors,
    ranges_to_mask,
    mask_to_ranges,
    mask_to_spans,
    merge_ranges,
    find_repeated_ranges,
)
from earshot.llm.batches import (
    map_documents,
    map_groups,
    run_start_mask,
    select_text_bytes,
)
from earshot.llm.hashing import GOLDEN_RATIO_64, slice_hashes
from earshot.llm.steps import store
from earshot.operators.relational import join_lookup

_SEGMENT_SCHEMA = "text binary, doc_id long, place int"
_ENTRY_SCHEMA = "phrase binary, following binary, doc_id long, place int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: int, stop: int>>, kept binary"


@dataclass(frozen=True)
class PrefixFreeParser:
    """Selects triggers so that every substring of ``match_bytes`` bytes contains a complete one.

    A window is a trigger if its minimum rolling hash is at the first or last position (a closed
    syncmer; Edgar, 2021). Like the usual ``hash % p == 0`` rule, this depends only on the window's
    content. Unlike that rule, it also bounds the phrase length.
    """

    match_bytes: int

    @property
    def hashed_bytes(self) -> int:
        """The window size of the rolling hash."""
        return min(8, max(self.match_bytes // 4, 1))

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length for which every match still contains a trigger."""
        return (self.match_bytes + self.hashed_bytes + 1) // 2

    @property
    def reach(self) -> int:
        """The total number of bytes in a match before and after its trigger."""
        return self.match_bytes - self.trigger_bytes

    def triggers(self, text: bytes) -> np.ndarray:
        """Return the trigger start offsets, or an empty array if the text is too short to contain a match."""
        if len(text) < self.match_bytes:
            return np.zeros(0, np.int64)
        ngrams = np.ndarray(
            len(text) - self.hashed_bytes + 1, "<u8", text + bytes(7), strides=(1,)
        )
        hashes = (
            (ngrams << (64 - 8 * self.hashed_bytes)) * GOLDEN_RATIO_64 >> 32
        ).astype(np.uint32)
        window_size = self.trigger_bytes - self.hashed_bytes + 1
        minima = hashes
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[window_size - 1 :])
        )

    def parse(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of the second byte and closing trigger of each phrase where a match can start."""
        trigger_offsets = self.triggers(text)
        starts = np.concatenate([[0], trigger_offsets + 1])[:-1]
        in_bounds = starts <= len(text) - self.match_bytes
        return starts[in_bounds], trigger_offsets[in_bounds]


def remove_repeated_bytes(
    docs: DataFrame, match_bytes: int = 100, bucket_entries: int = 20_000
) -> DataFrame:
    """Remove every substring of ``match_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start offset. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, the removed ``spans`` and the ``kept`` bytes for each input row. A span may split
    a multi-byte character; use ``make_valid_utf8`` to convert the result back to text.

    A trigger that occurs once forms a single-entry bucket that needs no sorting, so only hashes are
    shuffled for most of the corpus. The remaining segments, and then their parse entries, are
    deduplicated to the first occurrence, so sorting cost scales with the distinct content. Buckets
    that still exceed ``bucket_entries`` are split further, which does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate rows
    do not count as earlier occurrences of each other. Rows with the same id have the same positions
    removed, and rows with a null id are excluded from deduplication.
    """
    if match_bytes < 1:
        raise ValueError(f"A match needs at least one byte, got {match_bytes}.")
    parser = PrefixFreeParser(match_bytes)
    texts = select_text_bytes(docs)
    candidate_ranges = find_repeated_ranges(
        texts, partial(_hash_closing_triggers, parser)
    )
    segments = map_documents(
        texts.join(candidate_ranges, "doc_id"),
        partial(_extract_candidate_segments, match_bytes),
        _SEGMENT_SCHEMA,
    )
    parsed = map_documents(
        store(_deduplicate_keep_first(segments)),
        partial(_parse_entries, parser),
        _ENTRY_SCHEMA,
    )
    trigger = substring("phrase", -parser.trigger_bytes, parser.trigger_bytes)
    entries = store(
        _deduplicate_keep_first(parsed).withColumn("bucket", xxhash64(trigger))
    )
    buckets = _split_skewed_buckets(entries, parser, bucket_entries)
    first_occurrences = store(
        map_groups(
            buckets,
            ["bucket"],
            partial(_first_occurrences, parser),
            "doc_id long, start int, stop int",
        )
        .groupBy("doc_id")
        .agg(
            collect_list("start").alias("first_starts"),
            collect_list("stop").alias("first_stops"),
        )
    )
    texts_with_ranges = texts.join(candidate_ranges, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    return map_documents(
        texts_with_ranges,
        partial(_remove_duplicate_matches, match_bytes),
        _RESULT_SCHEMA,
    )


def _hash_closing_triggers(parser: PrefixFreeParser, text: bytes) -> Anchors:
    """Hash each phrase's closing trigger as the anchor for all matches that start in that phrase."""
    starts, trigger_offsets = parser.parse(text)
    stops = np.minimum(trigger_offsets, len(text) - parser.match_bytes) + 1
    return (
        slice_hashes(text, trigger_offsets, trigger_offsets + parser.trigger_bytes),
        starts,
        stops,
    )


def _extract_candidate_segments(
    match_bytes: int, doc_id: int, text: bytes, *contested: np.ndarray
) -> Iterator[tuple]:
    """Yield the segments covered by candidate matches. Each parses the same as it does in the full text."""
    for start, stop in zip(*merge_ranges(*contested)):
        yield text[start : stop + match_bytes - 1], doc_id, start


def _parse_entries(
    parser: PrefixFreeParser, text: bytes, doc_id: int, offset: int
) -> Iterator[tuple]:
    """Yield the phrases of a segment, each with the following bytes that a match can extend into."""
    starts, trigger_offsets = parser.parse(text)
    trigger_bytes = parser.trigger_bytes
    match_bytes = parser.match_bytes
    first_offsets = {}
    for start, pos in zip(starts.tolist(), trigger_offsets.tolist()):
        first_offsets.setdefault(
            (
                text[start : pos + trigger_bytes],
                text[pos + trigger_bytes : pos + match_bytes],
            ),
            pos,
        )
    return ((*entry, doc_id, offset + pos) for entry, pos in first_offsets.items())


def _deduplicate_keep_first(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``doc_id`` and ``place``, keeping the first occurrence in the corpus."""
    key_columns = df.drop("doc_id", "place").columns
    first_occurrence = F.min(struct("doc_id", "place")).alias("first")
    return (
        df.groupBy(*key_columns).agg(first_occurrence).select(*key_columns, "first.*")
    )


def _split_skewed_buckets(
    entries: DataFrame, parser: PrefixFreeParser, max_entries: int
) -> DataFrame:
    """Explode the entries of skewed buckets into one row per suffix, rebucketed by the full match."""
    skewed_buckets = store(
        entries.groupBy("bucket")
        .count()
        .filter(col("count") > max_entries)
        .select("bucket")
    )
    if skewed_buckets.isEmpty():
        return entries
    length = col("length")
    suffixes = (
        join_lookup(entries, skewed_buckets, ["bucket"], "left_semi")
        .withColumn(
            "length",
            explode(
                sequence(parser.match_bytes - F.length("following"), F.length("phrase"))
            ),
        )
        .withColumn("phrase", substring("phrase", -length, length))
        .withColumn("following", substring("following", 1, parser.match_bytes - length))
        .drop("bucket", "length")
    )
    rebucketed = _deduplicate_keep_first(suffixes).withColumn(
        "bucket", xxhash64("phrase", "following")
    )
    return join_lookup(entries, skewed_buckets, ["bucket"], "left_anti").unionByName(
        rebucketed
    )


def _first_occurrences(
    parser: PrefixFreeParser, entries: pa.RecordBatch, _buckets: list
) -> list[np.ndarray]:
    """Return the ranges of start offsets where a match first occurs, for a batch of complete buckets.

    Phrase suffixes of different lengths never tie, so the suffix order is built one length at a time
    by stably sorting the parse order by dictionary rank. Identical matches are then adjacent.
    """
    parse_order, lcp = _parse_suffix_array(entries["following"], parser.reach)
    entries = entries.take(parse_order)
    doc_ids = entries["doc_id"].to_numpy()
    trigger_offsets = entries["place"].to_numpy()
    following_bytes = pc.binary_length(entries["following"]).to_numpy()
    position_order = np.lexsort((trigger_offsets, doc_ids))
    position_ranks = np.argsort(position_order)

    phrases = entries["phrase"].dictionary_encode()
    # The padding column stops runs from merging across entries when the mask is flattened.
    is_first = np.zeros((len(entries), parser.reach + 2), bool)
    for prefix_length, phrase_ranks in enumerate(
        _dictionary_suffix_ranks(phrases.dictionary, parser)
    ):
        depth = parser.reach - prefix_length
        ranks = phrase_ranks[phrases.indices.to_numpy()]
        valid_rows = np.flatnonzero((ranks >= 0) & (following_bytes >= depth))
        suffix_order = valid_rows[np.argsort(ranks[valid_rows], kind="stable")]
        lcp_intervals = np.cumsum(lcp < depth)
        group_starts = np.flatnonzero(
            run_start_mask(ranks[suffix_order], lcp_intervals[suffix_order])
        )
        is_first[
            position_order[
                np.minimum.reduceat(position_ranks[suffix_order], group_starts)
            ],
            depth,
        ] = True

    starts, stops = mask_to_ranges(is_first.ravel())
    rows, offsets = np.divmod(starts, is_first.shape[1])
    text_starts = trigger_offsets[rows] - parser.reach + offsets
    return [doc_ids[rows], text_starts, text_starts + stops - starts]


def _parse_suffix_array(
    following: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array and its longest common prefix (LCP) array, in bytes.

    Phrases are prefix-free, so phrase sequences sort in the same order as their underlying bytes.
    """
    order = pc.sort_indices(following).to_numpy()
    suffixes = following.take(order).to_pylist()
    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    suffix_matrix = _byte_matrix([suffix.ljust(depth) for suffix in suffixes], depth)
    padded_lcp = np.logical_and.accumulate(
        suffix_matrix[1:] == suffix_matrix[:-1], axis=1
    ).sum(axis=1)
    return order, np.concatenate(
        [[0], np.minimum.reduce([padded_lcp, lengths[1:], lengths[:-1]])]
    )


def _dictionary_suffix_ranks(
    dictionary: pa.Array, parser: PrefixFreeParser
) -> Iterator[np.ndarray]:
    """Yield the ranks of the phrase suffixes that start 0, 1, 2, ... bytes before the trigger.

    The order for each length is induced from the previous one. Equal suffixes share a rank, and
    phrases that are too short get rank -1.
    """
    phrases = dictionary.to_pylist()
    prefix_lengths = pc.binary_length(dictionary).to_numpy() - parser.trigger_bytes
    phrase_matrix = _byte_matrix(
        [phrase.rjust(parser.match_bytes) for phrase in phrases], parser.match_bytes
    )
    triggers = (
        np.ascontiguousarray(phrase_matrix[:, parser.reach :])
        .view(f"S{parser.trigger_bytes}")
        .ravel()
    )
    ranks = np.unique(triggers, return_inverse=True)[1]
    yield ranks
    for prefix_length in range(1, prefix_lengths.max() + 1):
        valid_rows = np.flatnonzero(prefix_lengths >= prefix_length)
        sort_keys = (
            phrase_matrix[valid_rows, parser.reach - prefix_length].astype(np.int64)
            * len(phrases)
            + ranks[valid_rows]
        )
        ranks = np.full(len(phrases), -1)
        ranks[valid_rows] = np.unique(sort_keys, return_inverse=True)[1]
        yield ranks


def _byte_matrix(strings: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), width)


def _remove_duplicate_matches(
    match_bytes: int, doc_id: int, text: bytes, *ranges: np.ndarray
) -> Iterator[tuple]:
    """Remove the candidate matches that are not first occurrences."""
    starts, stops = mask_to_ranges(
        ranges_to_mask(len(text), *ranges[:2]) & ~ranges_to_mask(len(text), *ranges[2:])
    )
    drop_mask = ranges_to_mask(len(text), starts, stops + match_bytes - 1)
    deduped_text = np.frombuffer(text, np.uint8)[~drop_mask].tobytes()
    yield doc_id, len(text), len(text) - len(deduped_text), mask_to_spans(
        drop_mask
    ), deduped_text
