"""Find duplicate anchors in a corpus and the position ranges they cover.

An anchor is the hash of a document fragment together with a half-open range ``[start, stop)`` of
positions in that document. The caller defines what the range represents.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count

from earshot.llm.batches import concat_columns, map_blocks, run_start_mask
from earshot.llm.steps import store

Anchors = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_repeated_ranges(
    df: DataFrame, anchors: Callable[..., Anchors], lanes: int = 1
) -> DataFrame:
    """Return, per ``doc_id``, the ``starts`` and ``stops`` of anchors that occur more than once.

    ``anchors`` takes a row's values after the leading ``doc_id`` and returns hashes (``lanes``
    64-bit values each), starts and stops, in text order. Rows with a null ``doc_id`` are ignored.

    Each block of documents emits one row per distinct hash for counting. Other occurrences in the
    block are known duplicates and are shuffled by document ID instead, which avoids partition skew
    when a large part of the corpus shares a passage.
    """
    keys = [f"hash_{lane}" for lane in range(lanes)]
    schema = ", ".join(
        [
            *(f"{key} long" for key in keys),
            "doc_id long, start int, stop int, known boolean",
        ]
    )
    occurrences = map_blocks(
        df.filter(col("doc_id").isNotNull()),
        partial(_preaggregate_anchors, anchors),
        schema,
    )
    is_repeated = col("known") | (count("*").over(Window.partitionBy(*keys)) > 1)
    return store(
        occurrences.withColumn("repeated", is_repeated)
        .filter("repeated")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"), collect_list("stop").alias("stops"))
    )


def _preaggregate_anchors(
    anchors: Callable[..., Anchors], block: list[tuple]
) -> list[np.ndarray]:
    anchors_per_row = [anchors(*row[1:]) for row in block]
    hashes, starts, stops = concat_columns(anchors_per_row)
    row_indices = np.repeat(
        np.arange(len(block)), [len(row_anchors[0]) for row_anchors in anchors_per_row]
    )
    doc_ids = np.array([row[0] for row in block], np.int64)[row_indices]

    # Use a stable sort so that a retried task emits the same occurrence on any machine.
    order = np.argsort(hashes[:, 0], kind="stable")
    is_run_start = run_start_mask(*hashes[order].T)
    is_first, has_duplicate = np.zeros((2, len(order)), bool)
    is_first[order], has_duplicate[order[:-1]] = is_run_start, ~is_run_start[1:]
    to_count = [
        *hashes[is_first].T,
        doc_ids[is_first],
        starts[is_first],
        stops[is_first],
        has_duplicate[is_first],
    ]

    row_indices, doc_ids, starts, stops = (
        column[~is_first] for column in (row_indices, doc_ids, starts, stops)
    )
    is_range_start = run_start_mask(row_indices) | (starts > np.roll(stops, 1))
    doc_id_columns = [doc_ids[is_range_start]] * (hashes.shape[1] + 1)
    duplicates = [
        *doc_id_columns,
        starts[is_range_start],
        stops[np.roll(is_range_start, -1)],
        np.ones(is_range_start.sum(), bool),
    ]
    return concat_columns([to_count, duplicates])


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them sorted; starts and stops need not be paired."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def ranges_to_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is True at positions covered by any range."""
    mask = np.zeros(length, bool)
    if len(starts):
        for start, stop in zip(*merge_ranges(starts, stops)):
            mask[start:stop] = True
    return mask


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of True values in ``mask``."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the maximal runs of True values in ``mask`` as ``(start, stop)`` pairs."""
    starts, stops = mask_to_ranges(mask)
    return list(zip(starts.tolist(), stops.tolist()))
