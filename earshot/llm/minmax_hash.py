"""Near-duplicate detection using min-max hashing and locality-sensitive hashing (LSH).

Under a random permutation, the probability that two sets have the same maximum equals their Jaccard
similarity, as it does for the minimum. Using both halves the permutations needed for a signature and
lowers its variance (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). Documents that match on a
full signature band share an LSH bucket, and candidate pairs are verified on the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from earshot.llm.batches import (
    concat_columns,
    map_documents,
    map_groups,
    select_text_bytes,
)
from earshot.llm.hashing import sequence_hashes, token_hashes
from earshot.llm.steps import store
from earshot.llm.tiles import TILE_KEYS, block_count, should_compare, with_tiles
from earshot.operators.graphs import component_roots
from earshot.operators.relational import broadcast_if_small, join_lookup

_SHINGLE_BATCH_SIZE = 512
_PARITY_BITS_PER_SHINGLE = 4


class MinMaxHasher:
    """Computes signatures of ``bands * band_size`` values from half as many permutations.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``.
    With the defaults, this false negative rate is 5e-7 at 0.8; lower thresholds need smaller bands.
    """

    def __init__(self, bands: int = 48, band_size: int = 6, seed: int = 0):
        if min(bands, band_size) < 1 or bands * band_size % 2:
            raise ValueError(
                f"{bands} bands of {band_size} do not make an even, positive number of values."
            )
        rng = np.random.default_rng(seed)
        self._factors, self._shifts = rng.integers(
            2**32, size=(2, bands * band_size // 2), dtype=np.uint32
        )
        self._factors |= 1
        self._band_weights = (
            rng.integers(2**64, size=(bands, band_size), dtype=np.uint64) | 1
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty set, followed by the maxima."""
        values = (hashes >> 32).astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * self._factors
            permuted += self._shifts
            minima.append(permuted.min(axis=0))
            maxima.append(permuted.max(axis=0))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return the LSH bucket key for each band of a non-empty set's signature."""
        bands = self.signature(hashes).reshape(self._band_weights.shape)
        return (bands * self._band_weights).sum(axis=1).view(np.int64)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hasher: MinMaxHasher | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased;
    a shorter document is a single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    component's smallest id) and ``kept`` (whether that id is ``doc_id``) for each input row.

    Identical shingle sets are deduplicated first. Each bucket member is then compared with the bucket's
    smallest id, which connects components of any size at linear cost. Buckets that still span multiple
    components get an all-pairs search in tiles of ``block_rows``, so no pair sharing a bucket is missed.

    Null and empty texts match nothing, and long texts are not truncated. Duplicate rows get identical
    results, and rows with the same id share their edges. Rows with a null id are kept, with no component.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Cannot link {shingle_words}-word shingles at a similarity of {threshold}."
        )
    texts = select_text_bytes(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    signatures = store(
        map_documents(
            texts,
            partial(_compute_signature, shingle_words, hasher or MinMaxHasher()),
            "doc_id long, n_shingles long, set_hash binary, buckets array<long>",
        )
    )
    by_set_hash = signatures.filter(col("set_hash").isNotNull()).groupBy("set_hash")
    distinct_sets = store(
        by_set_hash.agg(
            F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        )
    )
    members = store(_find_candidate_buckets(distinct_sets))
    candidates = store(
        map_documents(
            texts.join(
                store(members.select(col("node").alias("doc_id")).distinct()), "doc_id"
            ).distinct(),
            partial(_compute_parity_sketch, shingle_words),
            "node long, text binary, size long, parities binary",
        )
    )
    verify_pairs = partial(
        _verify_candidate_pairs, candidates, shingle_words, min_similarity
    )

    roots = component_roots(
        verify_pairs(members.selectExpr("node AS source", "leader AS target"))
    )
    tiles = _tile_unresolved_buckets(
        members, roots, candidates.drop("text"), block_rows
    )
    remaining_pairs = map_groups(
        tiles,
        ["bucket", *TILE_KEYS],
        partial(_find_candidate_pairs, min_similarity),
        "source long, target long",
    )
    new_edges = store(verify_pairs(remaining_pairs))
    if not new_edges.isEmpty():
        roots = component_roots(roots.toDF("source", "target").union(new_edges))

    components = distinct_sets.join(roots, "node", "left").select(
        "set_hash", coalesce("root", "node").alias("root")
    )
    component_id = coalesce("root", "doc_id")
    return join_lookup(signatures, components, ["set_hash"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` component, with all columns.

    Rows with the same id are deduplicated to one. Rows with a null id are all kept.
    """
    components = group_near_duplicates(docs, shingle_words, threshold).filter(
        col("doc_id").isNotNull()
    )
    id_stats = components.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = store(id_stats.filter(~col("kept") | (col("rows") > 1)))
    duplicate_count, repeated_id_count = duplicates.agg(
        count("*"), count_if("kept")
    ).first()
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), duplicate_count),
        "doc_id",
        "left_anti",
    )
    if repeated_id_count:
        repeated_id_rows = docs.join(
            duplicates.filter("kept").select("doc_id"), "doc_id", "left_semi"
        )
        representative = max_by(struct("*"), struct("text")).alias("row")
        deduped = deduped.unionByName(
            repeated_id_rows.groupBy("doc_id").agg(representative).select("row.*")
        )
    return deduped.select(*[f"`{name}`" for name in docs.columns])


def _shingle_hashes(shingle_words: int, text: bytes) -> np.ndarray:
    word_hashes = token_hashes(text.lower().split())
    hashes = np.sort(
        sequence_hashes(word_hashes, min(shingle_words, max(len(word_hashes), 1)))
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_signature(
    shingle_words: int, hasher: MinMaxHasher, doc_id: int | None, text: bytes
) -> Iterator[tuple]:
    hashes = _shingle_hashes(shingle_words, text)
    if doc_id is None or not len(hashes):
        yield doc_id, len(hashes), None, None
    else:
        yield doc_id, len(hashes), xxhash.xxh3_128_digest(
            hashes.tobytes()
        ), hasher.buckets(hashes)


def _compute_parity_sketch(
    shingle_words: int, doc_id: int, text: bytes
) -> Iterator[tuple]:
    """Hash the shingles into a power-of-two number of bins and record the parity of each bin's count."""
    hashes = _shingle_hashes(shingle_words, text)
    bin_count = max(512, 1 << (_PARITY_BITS_PER_SHINGLE * len(hashes)).bit_length())
    counts = np.bincount((hashes % bin_count).astype(np.int64), minlength=bin_count)
    yield doc_id, text, len(hashes), np.packbits(counts % 2 == 1).tobytes()


def _find_candidate_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with the bucket's smallest node as ``leader``."""
    members = distinct_sets.select("node", explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return join_lookup(
        members, bounds.filter(col("leader") < col("last")).drop("last"), ["bucket"]
    )


def _verify_candidate_pairs(
    candidates: DataFrame, shingle_words: int, least: Fraction, pairs: DataFrame
) -> DataFrame:
    """Keep the (``source``, ``target``) pairs whose exact Jaccard similarity is >= ``least``."""

    def build_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))])
        )

    def verify_pair(
        source: int, target: int, text: bytes, target_text: bytes
    ) -> Iterator[tuple]:
        source_shingles = build_shingles(text)
        target_shingles = build_shingles(target_text)
        overlap = len(source_shingles & target_shingles)
        if overlap and overlap >= least * (
            len(source_shingles) + len(target_shingles) - overlap
        ):
            yield source, target

    pairs = pairs.filter(col("source") != col("target")).distinct()
    pairs = join_lookup(
        pairs, candidates.selectExpr("node AS source", "text"), ["source"]
    )
    pairs = join_lookup(
        pairs,
        candidates.selectExpr("node AS target", "text AS target_text"),
        ["target"],
    )
    return map_documents(pairs, verify_pair, "source long, target long")


def _tile_unresolved_buckets(
    members: DataFrame, roots: DataFrame, sketches: DataFrame, block_rows: int
) -> DataFrame:
    """Tile the buckets that span multiple components, skipping tiles within each bucket's largest component."""
    root = coalesce("root", "node").alias("root")
    labeled_members = store(
        members.join(roots, "node", "left").select("bucket", "node", root)
    )
    unresolved_buckets = (
        labeled_members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            block_count(F.max("count"), block_rows).alias("inner_blocks"),
            block_count(F.sum("count") - F.max("count"), block_rows).alias(
                "outer_blocks"
            ),
        )
        .filter(col("outer_blocks") > 0)
    )
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    node_hash = xxhash64("node")
    in_largest = col("root") == col("largest")
    return with_tiles(
        join_lookup(labeled_members, unresolved_buckets, ["bucket"]).join(
            sketches, "node"
        ),
        block=when(in_largest, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
            pmod(node_hash, outer_blocks)
        ),
        partners=when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks),
    ).select("bucket", *TILE_KEYS, "side", "node", "root", "size", "parities")


def _find_candidate_pairs(
    least: Fraction, rows: pa.RecordBatch, tiles: list[tuple[int, int]]
) -> list[np.ndarray]:
    columns = [rows[name].to_numpy() for name in ("side", "node", "root", "size")]
    columns.append(
        [np.frombuffer(sketch, np.uint64) for sketch in rows["parities"].to_pylist()]
    )
    return concat_columns(
        pairs
        for start, stop in tiles
        for pairs in _search_tile(least, *[column[start:stop] for column in columns])
    )


def _search_tile(
    least: Fraction,
    sides: np.ndarray,
    nodes: np.ndarray,
    roots: np.ndarray,
    sizes: np.ndarray,
    parities: list,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross-component pairs that pass the size and parity sketch filters.

    A bin whose parity differs contains a shingle from the symmetric difference, so the Hamming distance
    between sketches gives an upper bound on similarity. Wider sketches are XOR-folded to the narrower width.
    """
    widths = np.array([len(sketch) for sketch in parities])
    max_distance_ratio = (1 - least) / (1 + least)
    for width in set(widths.tolist()):
        folded = np.zeros((len(nodes), width), np.uint64)
        for row in np.flatnonzero(widths >= width):
            folded[row] = np.bitwise_xor.reduce(parities[row].reshape(-1, width))
        for row in np.flatnonzero(widths == width):
            max_distances = (
                (sizes + sizes[row])
                * max_distance_ratio.numerator
                // max_distance_ratio.denominator
            )
            sorts_after = (widths > width) | (widths == width) & (nodes > nodes[row])
            is_eligible = (
                sorts_after & should_compare(sides, sides[row]) & (roots != roots[row])
            )
            candidate_rows = np.flatnonzero(
                is_eligible & (abs(sizes - sizes[row]) <= max_distances)
            )
            hamming_distances = np.bitwise_count(
                folded[candidate_rows] ^ folded[row]
            ).sum(axis=1)
            candidate_nodes = nodes[
                candidate_rows[hamming_distances <= max_distances[candidate_rows]]
            ]
            if len(candidate_nodes):
                yield np.maximum(candidate_nodes, nodes[row]), np.minimum(
                    candidate_nodes, nodes[row]
                )
