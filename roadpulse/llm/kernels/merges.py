"""Byte-pair encoding (BPE) merges using a bucket queue keyed by rank.

Rescanning a pre-token for its best pair after every merge takes quadratic time. Instead, all
pre-tokens in a batch share one linked list, and each step merges every position in the lowest-rank
bucket. A multi-megabyte pre-token therefore costs no more than the same volume of ordinary words.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadpulse.llm.kernels.arrays import run_starts

_LEAF_BITS = 8
# Sentinel for both the rank of an unmergeable pair and the token id of an empty position.
_NO_RANK = np.iinfo(np.int32).max


class RankQueue:
    """Bucket queue of positions keyed by rank. A two-level bitmap tracks non-empty buckets."""

    def __init__(self):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves: dict[int, int] = {}
        self._root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks)
        spans = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[starts].tolist(), spans, strict=True):
            if rank not in self._buckets:
                leaf, bit = divmod(rank, 1 << _LEAF_BITS)
                self._buckets[rank] = []
                self._leaves[leaf] = self._leaves.get(leaf, 0) | 1 << bit
                self._root |= 1 << leaf
            self._buckets[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until empty. Pushing during iteration is safe."""
        while self._root:
            leaf = _lowest_set_bit(self._root)
            bit = _lowest_set_bit(self._leaves[leaf])
            self._leaves[leaf] ^= 1 << bit
            if not self._leaves[leaf]:
                self._root ^= 1 << leaf
            rank = (leaf << _LEAF_BITS) + bit
            yield rank, np.concatenate(self._buckets.pop(rank))


class Merger:
    """Applies BPE merges. A token's id is its rank, and any pair that forms a token can merge."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks.get(bytes([byte]), _NO_RANK) for byte in range(256)]
        )
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._joined = np.array(
            [*sorted(pairs), (2**63 - 1, _NO_RANK)]
        ).T.copy()

    def merge(self, pre_tokens: Sequence[bytes]) -> pa.ListArray:
        """Encode each pre-token as token ids, by vocabulary lookup or else by merging its bytes.

        Within a pre-token the lowest-rank pair merges first, with ties broken left to right.
        """
        tokens, separators = self._lay_out(pre_tokens)
        positions = np.arange(len(tokens))
        next_pos, prev_pos = positions + 1, positions - 1
        # Merge rank of each token with the next. Queue entries with a different rank are stale.
        pair_ranks = np.append(self._rank_of(tokens[:-1], tokens[1:]), _NO_RANK)
        queue = RankQueue()
        queue.push(pair_ranks, positions)

        for rank, entries in queue.drain():
            candidates = np.sort(entries[pair_ranks[entries] == rank])
            if not len(candidates):
                continue
            starts = _drop_overlapping_pairs(
                candidates[run_starts(candidates)], next_pos
            )
            ends = next_pos[next_pos[starts]]
            prev_tokens = tokens[prev_pos[starts]]
            prev_tokens[1:][starts[1:] == ends[:-1]] = rank
            left = self._rank_of(prev_tokens, rank)
            right = self._rank_of(rank, tokens[ends])
            if (creates_lower_rank := np.minimum(left, right) < rank).any():
                # A merge creates a lower-rank pair that must go first; defer the remaining merges.
                ready = slice(creates_lower_rank.argmax() + 1)
                starts = starts[ready]
                ends = ends[ready]
                left = left[ready]
                right = right[ready]
                queue.push(pair_ranks[candidates], candidates)

            tokens[next_pos[starts]] = pair_ranks[next_pos[starts]] = _NO_RANK
            tokens[starts], next_pos[starts], prev_pos[ends] = rank, ends, starts
            pair_ranks[starts] = right
            pair_ranks[prev_pos[starts]] = left
            queue.push(
                np.concatenate([left, right]),
                np.concatenate([prev_pos[starts], starts]),
            )

        occupied = np.flatnonzero(tokens != _NO_RANK)
        offsets = np.searchsorted(occupied, separators).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, tokens[occupied].astype(np.int32))

    def _lay_out(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all pre-tokens' initial token ids, and the separator positions."""
        vocab_ids = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in pre_tokens], np.int64
        )
        pieces = [b"?" if piece in self._ranks else piece for piece in pre_tokens]
        tokens = self._byte_ids[np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)]
        separators = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
        tokens[separators] = _NO_RANK
        tokens[separators[:-1][vocab_ids != _NO_RANK] + 1] = vocab_ids[
            vocab_ids != _NO_RANK
        ]
        return tokens, separators

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._joined[indices], _NO_RANK
        )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, as overlapping pairs can't both merge."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_start_indices = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return starts[(indices - run_start_indices) % 2 == 0]
