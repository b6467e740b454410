"""Shingle sets and their circulant MinHash signatures (Li and Li, 2021)."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from airlens.llm.workers import hash_rows, hash_words, find_run_starts

# The permutations act on this many slots, into which shingles are hashed. Only candidates depend on it.
UNIVERSE_SIZE = 2**22
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MinHash:
    """What counts as a near duplicate, and how candidates are found.

    Two texts are similar if the Jaccard index of their sets of ``shingle_words``-word shingles is at least
    ``percent`` per cent. With the default banding, a pair at exactly 80 per cent shares no band about once
    in ten million times; give a lower threshold more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Impossible settings: {self}")

    def is_similar(self, common, size, other_size):
        """The test in whole numbers, for arrays and for columns alike."""
        return 100 * common >= self.percent * (size + other_size - common)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted, distinct 64-bit shingles of each text. Too few words make one shingle, and none make none."""
        words = hash_words(texts)
        gap = self.shingle_words - 1
        stream = np.zeros(len(words.codes) + gap * (len(texts) + 1), np.uint64)
        places = np.arange(len(words.codes)) + gap * np.repeat(
            np.arange(len(texts)), words.counts
        )
        stream[places] = words.hashes[words.codes]
        shingles = hash_rows(
            [
                stream[shift : len(stream) - gap + shift]
                for shift in range(self.shingle_words)
            ]
        )

        starts = np.cumsum(words.counts + gap) - words.counts - gap
        sizes = np.maximum(words.counts - gap, words.counts > 0)
        ordered = (
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        )
        return [values[find_run_starts(values)] for values in ordered]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Coordinate ``k`` is the least value that the second permutation, shifted by ``k``, takes on the set.

        The first permutation is applied beforehand, to break up any structure among the slots.
        """
        first, shifts = _build_permutations(self.seed, self.bands * self.band_rows)
        slots = first[shingles % UNIVERSE_SIZE]
        lowest = np.full(shifts.shape[1], UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(slots), _BATCH_ROWS):
            np.minimum(
                lowest,
                shifts[slots[start : start + _BATCH_ROWS]].min(axis=0),
                out=lowest,
            )
        return lowest

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """One key for each set and band, equal where the signatures agree on the whole band."""
        banded = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, self.bands, self.band_rows
        )
        band_numbers = np.broadcast_to(
            np.arange(self.bands, dtype=np.uint64), banded.shape[:2]
        )
        return hash_rows([band_numbers, *np.moveaxis(banded, 2, 0)]).view(np.int64)


@functools.lru_cache(maxsize=1)
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and a view whose row ``i`` is the second one read circularly from place ``i``."""
    random = np.random.default_rng(seed)
    first, second = (
        random.permutation(np.arange(UNIVERSE_SIZE, dtype=np.uint32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )
