"""Array utilities shared across operators."""

from functools import cached_property

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit ``values`` so that any subset of their bits is usable as a hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return first * _MIX_MULTIPLIERS[0] + second


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs of 31-bit integers in ascending order, with their counts."""
    keys = np.sort((rows.astype(np.int64) << 32) | columns.astype(np.int64))
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    return (
        distinct_keys >> 32,
        distinct_keys & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids]


def as_lists(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class HashSet:
    """A sorted set of 64-bit hashes with a hash-prefix filter that rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        sorted_hashes = np.sort(hashes)
        self.hashes = sorted_hashes[run_starts(sorted_hashes)]
        self._shift = 64 - min(len(self.hashes).bit_length() + 6, 24)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Build the prefix filter on first lookup, so only the hashes are sent to executors."""
        prefix_filter = np.zeros(1 << (64 - self._shift), bool)
        prefix_filter[self.hashes >> self._shift] = True
        return prefix_filter

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and their ranks in the sorted set."""
        candidates = np.flatnonzero(
            self._sieve.take((hashes >> self._shift).view(np.int64))
        )
        ranks = np.searchsorted(self.hashes, hashes[candidates])
        is_member = self.hashes.take(ranks, mode="clip") == hashes[candidates]
        return candidates[is_member], ranks[is_member]


class UnionFind:
    """Disjoint sets over a task's rows, used to reduce any number of edges to one per row."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair. ``roots`` then maps each row to its set's smallest index."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
