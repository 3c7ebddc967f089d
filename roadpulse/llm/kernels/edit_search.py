"""Approximate passage search within a maximum word-level edit distance.

A CGK walk (Chakraborty, Goldenberg and Koucký, 2016) emits the current word, then advances or
stays according to a pseudorandom bit derived from the step and the word. Walks over similar
sequences realign after an edit, so their embeddings are close in Hamming distance. Each
locality-sensitive hashing (LSH) table samples a few steps of one walk, and the number of tables is
chosen to reach the target recall.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from roadpulse.llm.kernels.arrays import HashSet, combine, expand_ranges, mix64

# Passages of the same length share hash tables and one bit in a 64-bit mask.
MAX_PASSAGE_WORDS = 64

_SAMPLED_STEPS = 4
_TABLE_BATCH_SIZE = 32
_RECALL_TRIALS = 400
_WINDOW_BATCH_SIZE = 256


class Match(NamedTuple):
    """A matched passage's index, edit distance, and first and last word positions in the input."""

    passage: int
    edits: int
    first: int
    last: int


class Walks:
    """CGK walks and sampled steps for the given hash ``tables`` and windows of ``length`` words."""

    def __init__(self, length: int, tables: range):
        self._salts = mix64(
            np.arange(tables.start + 1, tables.stop + 1, dtype=np.uint64)
        )
        # A walk averages two steps per word. Split the steps into ranges and sample one from each.
        self._steps = np.array_split(np.arange(2 * length), min(_SAMPLED_STEPS, length))
        step_hashes = mix64(
            self._salts + np.arange(1, 2 * length + 1, dtype=np.uint64)[:, None]
        )
        self._coins = step_hashes | 1
        self._sampled = [
            mix64(step_hashes[steps[0]]).view(np.int64) % len(steps)
            for steps in self._steps
        ]

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return prefix hashes of the sampled words, indexed by sampled step, window and table."""
        return np.array([keys for _, keys in self._walk(windows, None)])

    def known_keys(
        self, windows: np.ndarray, indexed_keys: HashSet
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return window indices and final keys of walks with every prefix in ``indexed_keys``."""
        *_, final_step = self._walk(windows, indexed_keys)
        return final_step

    def _walk(
        self, windows: np.ndarray, indexed_keys: HashSet | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Walk zero-padded windows, pruning walks whose key isn't in ``indexed_keys``, if given."""
        n_windows, length = windows.shape
        words = np.hstack([windows, np.zeros_like(windows)]).ravel()
        rows, tables = np.indices((n_windows, len(self._salts)), sparse=True)
        positions = rows * 2 * length + np.zeros_like(tables)
        keys = self._salts
        for steps, sample_offsets in zip(self._steps, self._sampled, strict=True):
            embedding = np.empty((len(steps), *positions.shape), np.uint64)
            for step_words, multipliers in zip(
                embedding, self._coins[steps][:, tables], strict=True
            ):
                words.take(positions, out=step_words, mode="clip")
                positions -= (step_words * multipliers).view(np.int64) >> 63
            keys = combine(
                keys,
                np.take_along_axis(embedding, sample_offsets[tables][None], axis=0)[0],
            )
            if indexed_keys is not None:
                active = np.unravel_index(
                    indexed_keys.find(keys.ravel())[0], keys.shape
                )
                state = np.broadcast_arrays(rows, tables, positions, keys)
                rows, tables, positions, keys = (array[active] for array in state)
            yield rows, keys
            if not keys.size:
                return


@functools.cache
def tables_needed(length: int, edits: int, recall: float) -> int:
    """Estimate by seeded simulation how many tables achieve ``recall`` at ``edits`` word edits."""
    rng = np.random.default_rng([length, edits])
    texts = rng.integers(1, 2**64, (_RECALL_TRIALS, length + edits), np.uint64)
    passages = texts[:, :length]
    variants = np.array(
        [_apply_random_edits(text, length, edits, rng)[:length] for text in texts],
        np.uint64,
    )
    n_tables = 0
    while not n_tables or len(passages) > (1 - recall) * _RECALL_TRIALS:
        walks = Walks(length, range(n_tables, n_tables + _TABLE_BATCH_SIZE))
        is_unmatched = (
            walks.signatures(passages)[-1] != walks.signatures(variants)[-1]
        ).all(axis=1)
        passages = passages[is_unmatched]
        variants = variants[is_unmatched]
        n_tables += _TABLE_BATCH_SIZE
    return n_tables


def _apply_random_edits(
    text: np.ndarray, length: int, edits: int, rng: np.random.Generator
) -> list[int]:
    words = text.tolist()
    positions = np.sort(rng.permutation(length)[:edits])[::-1].tolist()
    for pos, new_word in zip(
        positions, rng.integers(1, 2**63, edits).tolist(), strict=True
    ):
        words[pos : pos + 1] = ([], [new_word], [words[pos], new_word])[new_word % 3]
    return words


class _PassageHashTables:
    """LSH tables for all passages of the same length."""

    def __init__(
        self, passage_ids: list[int], passages: np.ndarray, edits: int, recall: float
    ):
        self.length, self.edits = passages.shape[1], edits
        self._walks = Walks(
            self.length, range(tables_needed(self.length, edits, recall))
        )
        batches = np.array_split(passages, -(-len(passages) // _WINDOW_BATCH_SIZE))
        signatures = np.hstack([self._walks.signatures(batch) for batch in batches])
        keys = signatures[-1]
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._passages = np.array(passage_ids, np.int32)[order // keys.shape[1]]
        self._known = HashSet(signatures.ravel())

    def candidates(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (passage id, window start) pairs that share a key in any table."""
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
            windows = words.take(batch[:, None] + np.arange(self.length), mode="clip")
            # Deduplicate windows, since repetitive text produces many identical ones.
            starts_by_window = defaultdict(list)
            for window, start in zip(windows, batch.tolist(), strict=True):
                starts_by_window[window.tobytes()].append(start)
            distinct_windows = np.frombuffer(
                b"".join(starts_by_window), np.uint64
            ).reshape(-1, self.length)
            rows, keys = self._walks.known_keys(distinct_windows, self._known)

            bounds = (self._keys.searchsorted(keys, side) for side in ("left", "right"))
            key_indices, entries = expand_ranges(*bounds)
            hits = zip(
                self._passages[entries].tolist(),
                rows[key_indices].tolist(),
                strict=True,
            )
            for passage_id, row in set(hits):
                yield from (
                    (passage_id, start)
                    for start in starts_by_window[distinct_windows[row].tobytes()]
                )


class PassageIndex:
    """An index of word-hash passages, allowing edits up to ``max_edit_ratio`` of their length."""

    def __init__(
        self, passages: Sequence[np.ndarray], max_edit_ratio: float, recall: float
    ):
        self._passages = passages
        ids_by_length = defaultdict(list)
        for passage_id, passage in enumerate(passages):
            ids_by_length[len(passage)].append(passage_id)
        self._tables = [
            _PassageHashTables(
                passage_ids,
                np.array([passages[passage_id] for passage_id in passage_ids]),
                int(length * max_edit_ratio + 1e-9),
                recall,
            )
            for length, passage_ids in sorted(ids_by_length.items())
        ]
        bigrams = [combine(passage[:-1], passage[1:]) for passage in passages]
        all_bigrams = np.concatenate([np.empty(0, np.uint64), *bigrams])
        bigram_counts = np.array([len(hashes) for hashes in bigrams], np.int64)
        self._bigrams = HashSet(all_bigrams)
        # Bit ``n - 1`` is set if the bigram occurs in a passage of ``n`` words.
        self._lengths = np.zeros(len(self._bigrams), np.uint64)
        length_bits = np.repeat(
            np.uint64(1) << bigram_counts.astype(np.uint64), bigram_counts
        )
        np.bitwise_or.at(self._lengths, self._bigrams.find(all_bigrams)[1], length_bits)

    def search(self, words: np.ndarray, text_starts: np.ndarray) -> Iterator[Match]:
        """Yield verified matches in concatenated texts. Matches never cross a text boundary."""
        positions, ranks = self._bigrams.find(combine(words[:-1], words[1:]))
        length_masks = self._lengths[ranks]
        for tables in self._tables:
            bigram_hits = positions[
                length_masks & np.uint64(1 << (tables.length - 1)) != 0
            ]
            starts = _find_candidate_starts(bigram_hits, tables.length, tables.edits)
            regions = set()
            for passage_id, start in tables.candidates(words, starts):
                # Windows that start in the same passage-length interval are verified together.
                text_idx = int(text_starts.searchsorted(start, "right")) - 1
                region_start = start - start % tables.length - tables.edits
                region_end = min(
                    region_start + 2 * (tables.length + tables.edits),
                    text_starts[text_idx + 1],
                )
                regions.add(
                    (passage_id, max(region_start, text_starts[text_idx]), region_end)
                )
            for passage_id, region_start, region_end in regions:
                match = find_best_match(
                    self._passages[passage_id].tolist(),
                    words[region_start:region_end].tolist(),
                )
                if match[0] <= tables.edits:
                    yield Match(
                        passage_id,
                        match[0],
                        region_start + match[1],
                        region_start + match[2],
                    )


def _find_candidate_starts(
    bigram_hits: np.ndarray, length: int, edits: int
) -> np.ndarray:
    """Return the starts of windows that pass a count filter on the positions in ``bigram_hits``.

    Each edit changes at most two bigrams, so a match retains at least ``length - 1 - 2 * edits``.
    """
    min_hits = length - 1 - 2 * edits
    first_hits = bigram_hits[: max(len(bigram_hits) - min_hits + 1, 0)]
    last_hits = bigram_hits[min_hits - 1 :]
    dense_spans = np.flatnonzero(last_hits - first_hits <= length - 2)
    if not len(dense_spans):
        return dense_spans
    min_starts = np.maximum(last_hits[dense_spans] - (length - 2), 0)
    return np.unique(expand_ranges(min_starts, first_hits[dense_spans] + 1)[1])


def find_best_match(passage: list[int], words: list[int]) -> tuple[int, int, int]:
    """Return the edit distance and inclusive bounds of the best-matching span of ``words``."""
    edits, end = _find_best_match_end(passage, words)
    _, reverse_offset = _find_best_match_end(passage[::-1], words[end::-1])
    return edits, end - reverse_offset, end


def _find_best_match_end(passage: list[int], words: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance and its first end index using bit vectors (Myers, 1999)."""
    word_masks = defaultdict(int)
    for i, word in enumerate(passage):
        word_masks[word] |= 1 << i
    top_bit = len(passage) - 1
    mask = (1 << len(passage)) - 1
    v_pos, v_neg, distance = mask, 0, len(passage)
    best = distance, 0
    for i, word in enumerate(words):
        match_bits = word_masks.get(word, 0) | v_neg
        diag_zero = (((match_bits & v_pos) + v_pos) ^ v_pos) | match_bits
        h_pos = (v_neg | ~(diag_zero | v_pos)) & mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> top_bit) - (h_neg >> top_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = diag_zero & h_pos << 1 & mask
        if distance < best[0]:
            best = distance, i
    return best
