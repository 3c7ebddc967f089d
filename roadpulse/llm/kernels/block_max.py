"""Exact top-k search by dot product over a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from roadpulse.llm.kernels.arrays import expand_ranges, run_starts

# Scores are rounded so that ties don't depend on floating-point summation order.
_DECIMALS = 12
_MAX_BLOCKS_PER_BATCH = 16


class SparseRows(NamedTuple):
    """A sparse COO matrix with ``n_rows`` rows and positive entries, sorted by row and term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists partitioned into row blocks, with each term's maximum weight per block.

    A *segment* is the part of one term's posting list that falls within one block.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64):
        n_blocks = max(-(-vectors.n_rows // block_size), 1)
        order = _order_by_top_term(vectors)
        padding = n_blocks * block_size - len(order)
        self._members = np.pad(order, (0, padding), constant_values=-1).reshape(
            n_blocks, -1
        )

        blocks, slots = np.divmod(np.argsort(order)[vectors.rows], block_size)
        segments = vectors.terms.astype(np.int64) * n_blocks + blocks
        postings = np.argsort(segments, kind="stable")
        self._slots = slots[postings].astype(np.int16)
        self._weights = vectors.weights[postings]

        starts = run_starts(segments[postings])
        terms, self._segment_blocks = np.divmod(segments[postings[starts]], n_blocks)
        self._segment_starts = np.append(starts, len(postings))
        self._segment_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_starts = np.searchsorted(terms, np.arange(n_terms + 1))

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k`` matches, best first.

        Ties go to the lower row index, and unfilled results have score 0. Each query scans blocks
        by descending upper bound and stops once all remaining bounds are below its k-th score.
        """
        n_blocks, block_size = self._members.shape
        entries, segments = expand_ranges(
            self._term_starts[queries.terms], self._term_starts[queries.terms + 1]
        )
        query_weights = queries.weights[entries]
        pair_ids = queries.rows[entries] * n_blocks + self._segment_blocks[segments]
        segment_bounds = query_weights * self._segment_maxima[segments]
        upper_bounds = np.bincount(
            pair_ids, segment_bounds, queries.n_rows * n_blocks
        ).round(_DECIMALS)
        upper_bounds = upper_bounds.reshape(-1, n_blocks)
        block_order = np.argsort(-upper_bounds, axis=1)

        top_rows = np.full((queries.n_rows, k), -1)
        top_scores = np.zeros((queries.n_rows, k))
        n_scanned = 0
        while n_scanned < n_blocks:
            blocks = block_order[
                :, n_scanned : n_scanned + min(n_scanned + 1, _MAX_BLOCKS_PER_BATCH)
            ]
            batch_bounds = np.take_along_axis(upper_bounds, blocks, axis=1)
            query_ids, offsets = np.nonzero(
                (batch_bounds > 0) & (batch_bounds >= top_scores[:, -1:])
            )
            if not len(query_ids):
                break
            scan_ids = np.full(upper_bounds.size, -1)
            scan_ids[query_ids * n_blocks + blocks[query_ids, offsets]] = (
                query_ids * blocks.shape[1] + offsets
            )
            active = np.flatnonzero(scan_ids[pair_ids] >= 0)
            batch_scores = self._score(
                scan_ids[pair_ids[active]],
                segments[active],
                query_weights[active],
                blocks.size,
            )

            width = blocks.shape[1] * block_size
            rows = np.hstack([top_rows, self._members[blocks].reshape(-1, width)])
            scores = np.hstack([top_scores, batch_scores.reshape(-1, width)])
            top_indices = np.lexsort((rows, -scores))[:, :k]
            top_rows, top_scores = (
                np.take_along_axis(array, top_indices, 1) for array in (rows, scores)
            )
            n_scanned += blocks.shape[1]
        return top_rows, top_scores

    def _score(
        self,
        scan_ids: np.ndarray,
        segments: np.ndarray,
        query_weights: np.ndarray,
        n_scans: int,
    ) -> np.ndarray:
        """Compute the exact score of every slot in each scanned (query, block) pair."""
        block_size = self._members.shape[1]
        segment_indices, postings = expand_ranges(
            self._segment_starts[segments], self._segment_starts[segments + 1]
        )
        slots = scan_ids[segment_indices] * block_size + self._slots[postings]
        products = query_weights[segment_indices] * self._weights[postings]
        return np.bincount(slots, products, n_scans * block_size).round(_DECIMALS)


def _order_by_top_term(vectors: SparseRows) -> np.ndarray:
    """Sort row indices by highest-weighted term, then its weight, to keep block bounds tight."""
    weight_order = np.lexsort((-vectors.weights, vectors.rows))
    top_entries = weight_order[run_starts(vectors.rows)]
    terms = np.zeros(vectors.n_rows, np.int64)
    weights = np.zeros(vectors.n_rows)
    terms[vectors.rows[top_entries]] = vectors.terms[top_entries]
    weights[vectors.rows[top_entries]] = vectors.weights[top_entries]
    return np.lexsort((weights, terms))
