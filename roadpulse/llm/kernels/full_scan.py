"""Exact top-k dot product search, for vectors that share too many terms to benefit from pruning."""

from functools import cached_property
from itertools import pairwise

import numpy as np

from roadpulse.llm.kernels.arrays import expand_ranges, run_starts
from roadpulse.llm.kernels.block_max import SparseRows

# Round similarities so that ties don't depend on floating-point summation order.
_DECIMALS = 12
# Above this document frequency, a term is cheaper to score by matrix product than by posting list.
_COMMON_TERM_FRACTION = 1 / 16
_QUERY_BATCH_SIZE = 64


class FullScanIndex:
    """Inverted index that scores common terms with a dense matrix and rare terms with postings."""

    def __init__(self, vectors: SparseRows, n_terms: int):
        self._n_rows = vectors.n_rows
        doc_freqs = np.bincount(vectors.terms, minlength=n_terms)
        self._term_starts = np.append(0, np.cumsum(doc_freqs))
        is_common = doc_freqs > _COMMON_TERM_FRACTION * vectors.n_rows
        self._columns = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )

        # Fill the posting lists in place, row by row, to avoid large temporary arrays.
        self._rows = np.empty(len(vectors.rows), np.min_scalar_type(vectors.n_rows))
        self._weights = np.empty(len(vectors.rows))
        write_offsets = self._term_starts.copy()
        for start, end in pairwise([*run_starts(vectors.rows), len(vectors.rows)]):
            terms = vectors.terms[start:end]
            postings = write_offsets[terms]
            self._rows[postings] = vectors.rows[start]
            self._weights[postings] = vectors.weights[start:end]
            write_offsets[terms] = postings + 1

    @cached_property
    def _matrix(self) -> np.ndarray:
        """Dense weights of the common terms, built lazily to avoid shipping them to executors."""
        common_terms = np.flatnonzero(self._columns >= 0)
        matrix = np.zeros((len(common_terms), self._n_rows))
        for weights, term in zip(matrix, common_terms, strict=True):
            postings = slice(self._term_starts[term], self._term_starts[term + 1])
            weights[self._rows[postings]] = self._weights[postings]
        return matrix

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and similarities of each query's top ``k`` matches, best first.

        Ties are broken by lowest row index. Unfilled result slots have similarity 0.
        """
        top_rows = np.full((queries.n_rows, k), -1)
        top_scores = np.zeros((queries.n_rows, k))
        offsets = np.searchsorted(queries.rows, np.arange(queries.n_rows + 1))
        columns = self._columns[queries.terms]
        is_common = columns >= 0
        dense_queries = np.zeros((queries.n_rows, len(self._matrix)))
        dense_queries[queries.rows[is_common], columns[is_common]] = queries.weights[
            is_common
        ]

        for batch_start in range(0, queries.n_rows, _QUERY_BATCH_SIZE):
            products = (
                dense_queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
                @ self._matrix
            )
            for query, scores in enumerate(products, batch_start):
                span = slice(offsets[query], offsets[query + 1])
                scores += self._rare_products(
                    queries.terms[span], queries.weights[span]
                )
                scores.round(_DECIMALS, out=scores)
                top = _top_k_indices(scores, k)
                top_rows[query, : len(top)], top_scores[query, : len(top)] = (
                    top,
                    scores[top],
                )
        return top_rows, top_scores

    def _rare_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one query's dot product with every row, using only the rare terms."""
        is_rare = self._columns[terms] < 0
        terms, weights = terms[is_rare], weights[is_rare]
        term_idx, postings = expand_ranges(
            self._term_starts[terms], self._term_starts[terms + 1]
        )
        products = weights[term_idx] * self._weights[postings]
        return np.bincount(self._rows[postings], products, self._n_rows)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` positive ``values``, by descending value, then index."""
    threshold = np.partition(values, -k)[-k] if len(values) > k else 0
    candidates = np.flatnonzero(values >= threshold if threshold else values)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]
