"""Deterministic, platform-independent hashes of words, word sequences and byte ranges."""

from collections.abc import Sequence

import numpy as np
import xxhash

# Odd 64-bit constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def token_hashes(tokens: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine token hashes into a 64-bit hash of each n-gram of ``length`` tokens."""
    ngram_count = max(len(hashes) - length + 1, 0)
    combined = hashes[:ngram_count]
    for offset in range(1, length):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + ngram_count]
    return mix64(combined)


def slice_hashes(
    data: bytes, starts: np.ndarray, stops: np.ndarray, lanes: int = 1
) -> np.ndarray:
    """Return a hash of each slice of ``data``, as a row of one or two signed 64-bit lanes."""
    hash_fn = xxhash.xxh3_64_digest if lanes == 1 else xxhash.xxh3_128_digest
    digests = [
        hash_fn(data[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, lanes)
