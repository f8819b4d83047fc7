"""Numpy building blocks for tasks: ragged arrays, runs, sliding windows and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The multipliers of the SplitMix64 finaliser, and the odd base of the polynomial window hash.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several lists starts once they are concatenated, and where the last ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of concatenated lists, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`range(start, start + count)` for each pair, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each of the concatenated lists; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=dtype
    )
    return sums


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each maximal run in which no column changes."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes, without their last element's, stay under a limit."""
    starts, _ = runs(counts_to_offsets(sizes)[:-1] // limit)
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def sliding_extreme(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values ^ (values >> 30)
    values *= np.uint64(MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the 64-bit number that starts at each byte but the last seven."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of any stretch of a sequence of well-mixed numbers."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), ROLLING_HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(values), pow(ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every `width` consecutive values."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._inverses[: len(sums)]
