"""A minimal perfect hash for 128-bit keys using about five bits per key, based on Limasset et al. (2017).

Keys are hashed into a bit array with two bits per key. Keys with no collision set their bit, and colliding keys move
to the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from airlens.llm.workers import hash_rows, narrowed

_BITS_PER_KEY = 2
# Each level resolves about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 128


class PerfectHash(NamedTuple):
    """The bits of all levels packed into ``words``, with the rank at each word and the bit offset of each level."""

    words: np.ndarray
    ranks: np.ndarray
    level_starts: np.ndarray

    @staticmethod
    def of(high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys, given as their unsigned high and low 64 bits."""
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            num_bits = 64 * (_BITS_PER_KEY * len(high) // 64 + 1)
            positions = _hash_to_slots(high, low, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            has_collision = ~levels[-1][positions]
            high = high[has_collision]
            low = low[has_collision]
        words = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(words)
        level_starts = np.cumsum([0, *map(len, levels)])
        return PerfectHash(
            words,
            narrowed(np.cumsum(popcounts, dtype=np.int64) - popcounts),
            level_starts,
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Map each of the n indexed keys to a unique slot in ``[0, n)``. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.level_starts.tolist())):
            if not len(pending):
                break
            word_index, bit_offset = np.divmod(
                start + _hash_to_slots(high[pending], low[pending], level, end - start),
                64,
            )
            word = self.words[word_index]
            bit_mask = np.uint64(1) << bit_offset.astype(np.uint64)
            is_set = word & bit_mask != 0
            slots[pending[is_set]] = (
                self.ranks[word_index].astype(np.int64)
                + np.bitwise_count(word & bit_mask - 1)
            )[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_slots(
    high: np.ndarray, low: np.ndarray, level: int, num_bits: int
) -> np.ndarray:
    return (hash_rows([high, np.uint64(level), low]) % num_bits).astype(np.int64)
