"""Sum a text's term weights for two classes, using a weight table of any size.

A *term* is a token, a token as the context of the next, or a bigram; each kind has its own range of
64-bit ids. As many terms as fit are broadcast to every task, which avoids shuffling frequent words.
The remaining terms are looked up with a join, so the sums do not depend on the broadcast limit.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    struct,
    substring,
    try_divide,
    unhex,
)

from earshot.llm.batches import map_documents
from earshot.llm.hashing import token_hashes
from earshot.llm.steps import store
from earshot.operators.relational import join_lookup

CLASSES = (0, 1)
TOKEN_BITS = 31
TEXT_START = 0
CONTEXT_ID_OFFSET = 2 ** (2 * TOKEN_BITS)
TOKEN_ID_OFFSET = CONTEXT_ID_OFFSET + 2**TOKEN_BITS

# Split long words into subwords so that an unseen form backs off to the stem it shares with others.
_TOKEN_PATTERN = re.compile(r"\w{1,5}")


def by_class(name: str) -> list[Column]:
    """Return the columns ``<name>_0`` and ``<name>_1``."""
    return [col(f"{name}_{label}") for label in CLASSES]


def token_ids(text: bytes) -> np.ndarray:
    """Return a start-of-text marker followed by the hashed id of each lower-cased token."""
    hashes = token_hashes(_TOKEN_PATTERN.findall(text.decode(errors="replace").lower()))
    return np.concatenate(
        [[TEXT_START], (hashes >> (64 - TOKEN_BITS)).astype(np.int64)]
    )


def bigram_ids(ids: np.ndarray) -> np.ndarray:
    """Return the id of each pair of adjacent tokens."""
    return ids[:-1] << TOKEN_BITS | ids[1:]


@dataclass(frozen=True)
class _TermLookup:
    """Sorted ``terms`` with a row of ``weights`` each. The last is a maximum-id sentinel that no text contains."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(
        self, text: bytes
    ) -> tuple[tuple[int, float, float], np.ndarray, np.ndarray]:
        """Return a text's token count and per-class weight sums, then its unmatched terms and their counts."""
        ids = token_ids(text)
        occurrences = np.concatenate(
            [bigram_ids(ids), ids[:-1] + CONTEXT_ID_OFFSET, ids[1:] + TOKEN_ID_OFFSET]
        )
        terms, counts = np.unique(occurrences, return_counts=True)
        indices = np.searchsorted(self.terms, terms)
        found = self.terms[indices] == terms
        return (
            (len(ids) - 1, *(counts[found] @ self.weights[indices[found]]).tolist()),
            terms[~found],
            counts[~found],
        )


@dataclass(frozen=True)
class TermWeights:
    """A broadcast lookup (``held``), an optional overflow table (``rest``) and per-token ``base`` weights."""

    held: _TermLookup
    rest: DataFrame | None
    base: Sequence[float]

    @classmethod
    def hold(
        cls, weights: DataFrame, base: Sequence[float], max_terms: int
    ) -> "TermWeights":
        """Split a table of ``term``, ``weight_0``, ``weight_1`` and a low-cardinality ``priority``.

        Whole priority levels go into the broadcast lookup, highest first, up to a total of ``max_terms``.
        """
        priority_counts = sorted(
            weights.groupBy("priority").count().collect(), reverse=True
        )
        broadcast_levels = int(
            (np.cumsum([count for _, count in priority_counts]) <= max_terms).sum()
        )
        is_broadcast = col("priority").isin(
            [priority for priority, _ in priority_counts[:broadcast_levels]]
        )
        table = weights.filter(is_broadcast).toArrow().sort_by("term")
        lookup = _TermLookup(
            np.append(table["term"].to_numpy(), np.iinfo(np.int64).max),
            np.column_stack(
                [np.append(table[f"weight_{label}"].to_numpy(), 0) for label in CLASSES]
            ),
        )
        return cls(
            lookup,
            (
                weights.filter(~is_broadcast)
                if broadcast_levels < len(priority_counts)
                else None
            ),
            base,
        )

    def per_token(self, df: DataFrame) -> DataFrame:
        """Return each ``row`` as a struct, with the weight per token of its ``text`` as ``mean_0`` and ``mean_1``.

        The means are null for a text without tokens. No shuffle is needed if all terms are broadcast.
        """
        lookup = self.held
        text = coalesce(col("row.text").cast("binary"), lit(b""))
        result_type = pa.struct(
            {"tokens": pa.int64(), "sum_0": pa.float64(), "sum_1": pa.float64()}
        )

        @arrow_udf("tokens long, sum_0 double, sum_1 double")
        def sum_broadcast_weights(texts: pa.Array) -> pa.Array:
            return pa.array(
                [lookup.weigh(value.as_py())[0] for value in texts], result_type
            )

        df = df.select(struct("*").alias("row"))
        sums, scored = by_class("held.sum"), df.withColumn(
            "held", sum_broadcast_weights(text)
        )
        if self.rest is not None:
            digest = substring(unhex(sha2(text, 256)), 1, 16).alias("digest")
            overflow_sums = self._other_sums(
                df.select(digest, text.alias("text")).distinct()
            )
            scored = join_lookup(
                scored.select("*", digest), overflow_sums, ["digest"], "left"
            )
            sums = [
                subtotal + coalesce(overflow, lit(0.0))
                for subtotal, overflow in zip(sums, by_class("other"))
            ]
        means = [
            try_divide(sums[label], "held.tokens") + self.base[label]
            for label in CLASSES
        ]
        return scored.select("row", *means).toDF("row", "mean_0", "mean_1")

    def _other_sums(self, texts: DataFrame) -> DataFrame:
        """Sum the weights of each text's non-broadcast terms, keyed by ``digest``."""
        lookup = self.held
        min_term = self.rest.agg(F.min("term")).first()[0]

        def extract_unmatched_terms(digest: bytes, text: bytes) -> Iterator[tuple]:
            _, terms, counts = lookup.weigh(text)
            yield digest, terms[terms >= min_term], counts[terms >= min_term]

        term_counts = map_documents(
            texts,
            extract_unmatched_terms,
            "digest binary, term array<long>, count array<long>",
        )
        matched = join_lookup(
            term_counts.select("digest", inline(arrays_zip("term", "count"))),
            self.rest,
            ["term"],
        )
        sums = [
            F.sum(col("count") * col(f"weight_{label}")).alias(f"other_{label}")
            for label in CLASSES
        ]
        return store(matched.groupBy("digest").agg(*sums))
