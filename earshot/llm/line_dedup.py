"""Line-level deduplication across documents using a sharded minimal perfect hash index.

Each distinct repeated line has a slot in three flat arrays: a fingerprint to reject lines that are
not in the index, the line's document frequency, and the id of the document that retains it. This
takes about 21 bytes per line and avoids joining on the lines or their occurrences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from earshot.llm.batches import (
    find_run_bounds,
    concat_columns,
    map_blocks,
    map_documents,
    select_text_bytes,
)
from earshot.llm.perfect_hash import PerfectHash
from earshot.llm.steps import store
from earshot.operators.relational import broadcast_if_small

_INDEX_DTYPES = {
    "level_words": "<i8",
    "words": "<u8",
    "fingerprints": "<i8",
    "counts": "<u4",
    "keepers": "<i8",
}
_RESULT_SCHEMA = "doc_id long, n_lines long, n_dropped long, text binary"


@dataclass(frozen=True)
class _Shard:
    """One shard of the line index. A hash's first 64 bits select the shard; the rest are its fingerprint."""

    slots: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def load(cls, row: dict) -> "_Shard":
        level_words, words, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _INDEX_DTYPES.items()
        )
        return cls(PerfectHash(level_words, words), *arrays)

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line hash, document id) pairs to drop."""
        slots = self.slots.numbers(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    shard_lines: int = 250_000,
    broadcast_lines: int = 2_000_000,
) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, except from the one with the largest id.

    Lines are split on ``\\n`` and compared by a 128-bit hash after normalization (trimming whitespace
    and lowercasing A-Z). Normalized lines shorter than ``min_length`` code points are always kept.
    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each input row.

    Each shard holds about ``shard_lines`` lines. An index of up to ``broadcast_lines`` lines is sent
    to every task to avoid shuffling the documents. For a larger index, lookups are partitioned by
    shard and hot shards are replicated across tasks. Both strategies give the same result.

    Null or empty text counts as one empty line, and long texts are not truncated. Duplicate rows count
    as separate documents, and all rows with the largest id keep the line. Rows with a null id are
    excluded from deduplication.
    """
    texts = select_text_bytes(docs)
    probes = map_blocks(
        texts,
        partial(_distinct_lines, min_length),
        "doc_id long, lead long, fingerprint long",
    )
    aggregates = count("*").alias("count"), F.max("doc_id").alias("keeper")
    line_stats = store(probes.groupBy("lead", "fingerprint").agg(*aggregates))
    repeated_lines = line_stats.filter(col("count") > 1)
    line_count = repeated_lines.count()
    shard_count = line_count // shard_lines + 1
    shard_id = pmod("lead", lit(shard_count))
    index_schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in _INDEX_DTYPES)]
    )
    index = (
        repeated_lines.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_build_shard, index_schema)
    )

    if line_count <= broadcast_lines:
        shards = {row["shard"]: _Shard.load(row) for row in index.toArrow().to_pylist()}
        deduped = map_blocks(
            texts,
            partial(
                _probe_and_remove_lines, shards, shard_count, min_documents, min_length
            ),
            _RESULT_SCHEMA,
        )
    else:
        replicas = ceil(F.sum("count") / (4 * shard_lines)).alias("replicas")
        replica_counts = broadcast_if_small(
            line_stats.groupBy(shard_id.alias("shard")).agg(replicas), shard_count
        )
        lines_to_drop = _probe_partitioned_index(
            probes.withColumn("shard", shard_id), index, replica_counts, min_documents
        )
        deduped = map_documents(
            texts.join(lines_to_drop, "doc_id", "left"),
            partial(_remove_lines_by_fingerprint, min_length),
            _RESULT_SCHEMA,
        )
    return deduped.withColumn("text", col("text").cast("string"))


def _line_hashes(
    min_length: int, doc_id: int | None, lines: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of lines eligible for removal and their hashes as an (n, 2) int64 array."""
    line_indices, digests = [], []
    for i, line in enumerate(lines if doc_id is not None else ()):
        normalized = line.strip().lower()
        if (
            len(normalized) >= 4 * min_length
            or len(normalized.decode(errors="replace")) >= min_length
        ):
            line_indices.append(i)
            digests.append(xxhash.xxh3_128_digest(normalized))
    return np.array(line_indices, np.int64), np.frombuffer(
        b"".join(digests), "<i8"
    ).reshape(-1, 2)


def _distinct_lines(min_length: int, block: list[tuple]) -> list:
    rows = []
    for doc_id, text in block:
        hashes = _line_hashes(min_length, doc_id, text.split(b"\n"))[1]
        rows += {(doc_id, *line_hash) for line_hash in hashes.tolist()}
    return list(zip(*rows))


def _extract_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["lead"].to_numpy(), table["fingerprint"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_hashes(lines).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    lines = lines.take(np.argsort(perfect_hash.numbers(keys)))
    counts = np.minimum(lines["count"].to_numpy(), 2**32 - 1)
    arrays = (
        perfect_hash.level_words,
        perfect_hash.words,
        lines["fingerprint"].to_numpy(),
        counts,
        lines["keeper"].to_numpy(),
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_INDEX_DTYPES.items(), arrays)
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _probe_and_remove_lines(
    shards: dict[int, _Shard],
    shard_count: int,
    min_documents: int,
    min_length: int,
    block: list[tuple],
) -> list:
    """Look up all lines of a block in one batch, then remove the repeated lines from each document."""
    documents = [(doc_id, text.split(b"\n")) for doc_id, text in block]
    hashed_lines = [_line_hashes(min_length, *document) for document in documents]
    line_counts = [len(line_indices) for line_indices, _ in hashed_lines]
    hashes = concat_columns(hashed_lines)[1]
    doc_ids = np.repeat([doc_id or 0 for doc_id, _ in block], line_counts)

    shard_ids = hashes[:, 0] % shard_count
    drop_mask = np.zeros(len(hashes), bool)
    shard_order = np.argsort(shard_ids)
    for start, stop in find_run_bounds(shard_ids[shard_order]):
        shard_rows = shard_order[start:stop]
        if shard := shards.get(shard_ids[shard_rows[0]]):
            drop_mask[shard_rows] = shard.drops(
                hashes[shard_rows], doc_ids[shard_rows], min_documents
            )
    results = zip(documents, hashed_lines, np.split(drop_mask, np.cumsum(line_counts)))
    return list(
        zip(
            *[
                _remove_lines(*document, line_indices[mask])
                for document, (line_indices, _), mask in results
            ]
        )
    )


def _probe_partitioned_index(
    probes: DataFrame, index: DataFrame, replica_counts: DataFrame, min_documents: int
) -> DataFrame:
    """Return the fingerprints of the lines to drop for each ``doc_id``."""

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probe_table), bool)
        for row in shard_table.to_pylist():
            drop_mask = _Shard.load(row).drops(
                _extract_hashes(probe_table),
                probe_table["doc_id"].to_numpy(),
                min_documents,
            )
        return probe_table.filter(drop_mask).select(["doc_id", "fingerprint"])

    salted_probes = probes.join(replica_counts, "shard").withColumn(
        "replica", pmod(xxhash64("doc_id"), "replicas")
    )
    replica_id = explode(sequence(lit(0), col("replicas") - 1))
    replicated_index = store(index.join(replica_counts, "shard")).withColumn(
        "replica", replica_id
    )
    cogrouped = salted_probes.groupBy("shard", "replica").cogroup(
        replicated_index.groupBy("shard", "replica")
    )
    lines_to_drop = cogrouped.applyInArrow(probe_shard, "doc_id long, fingerprint long")
    return store(
        lines_to_drop.groupBy("doc_id").agg(collect_set("fingerprint").alias("lost"))
    )


def _remove_lines_by_fingerprint(
    min_length: int, doc_id: int | None, text: bytes, lost: np.ndarray
) -> Iterator[tuple]:
    lines = text.split(b"\n")
    line_indices, hashes = _line_hashes(min_length, doc_id, lines)
    yield _remove_lines(doc_id, lines, line_indices[np.isin(hashes[:, 1], lost)])


def _remove_lines(
    doc_id: int | None, lines: list[bytes], drop_indices: np.ndarray
) -> tuple:
    to_drop = set(drop_indices.tolist())
    return (
        doc_id,
        len(lines),
        len(to_drop),
        b"\n".join([line for i, line in enumerate(lines) if i not in to_drop]),
    )
