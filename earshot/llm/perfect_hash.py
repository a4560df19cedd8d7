"""A minimal perfect hash that maps a fixed set of n keys to indices 0..n-1 using a few bits per key."""

from dataclasses import dataclass, field

import numpy as np

from earshot.llm.hashing import mix64

_BITS_PER_KEY = 2


@dataclass
class PerfectHash:
    """Multi-level bit arrays (BBHash; Limasset et al., "Fast and scalable minimal perfect hashing", 2017).

    A key with no collision at a level sets its bit there; colliding keys move to the next level. A key's
    index is its bit's rank (the number of set bits before it). Keys are rows of two uint64 values.
    """

    level_words: np.ndarray
    words: np.ndarray
    _set_before: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from one or more distinct keys."""
        levels = []
        while len(keys):
            bit_count = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), bit_count)
            is_unique = np.bincount(positions, minlength=bit_count) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, word_count in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[pending], level, 64 * word_count)
            word_indices = word_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = self.words[word_indices] & bit_mask != 0
            rank = self._set_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_mask - 1)
            )
            indices[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + word_count
        return indices


def _bit_positions(keys: np.ndarray, level: int, bit_count: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % bit_count).astype(np.int64)
