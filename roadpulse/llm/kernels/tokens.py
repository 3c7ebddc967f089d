"""Vectorised tokenisation of text batches into hashed, case-folded tokens."""

import functools
import unicodedata
from collections.abc import Sequence

import numpy as np

from roadpulse.llm.kernels.arrays import combine, mix64

SPACE, SYMBOL, WORD, IDEOGRAPH = range(4)

# Unicode has no letters beyond its first four planes.
_CLASSIFIED_CODE_POINTS = 0x40000
# The polynomial hash base must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 19


class Tokens:
    """Tokens for a batch of texts, stored in order as parallel arrays.

    A token is a run of letters, marks and digits, or one character of a script that is written
    without spaces. If ``symbols`` is set, a run of other visible characters is also a token.

    ``rows`` holds the index of each token's text, ``kinds`` its character class, ``lengths`` its
    length and ``hashes`` its case-insensitive hash.
    """

    def __init__(self, texts: Sequence[str], symbols: bool = False):
        kind_table, lowercase_table = _character_tables()
        encoded = f" {' '.join(texts)} ".encode("utf-32-le")
        self._characters = np.frombuffer(encoded, np.uint32)
        code_points = self._characters.astype(np.intp)
        kinds = kind_table.take(code_points, mode="clip")
        self._folded = lowercase_table.take(code_points, mode="clip")

        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == IDEOGRAPH)) + 1
        )
        token_runs = np.flatnonzero(
            kinds[boundaries[:-1]] >= (SYMBOL if symbols else WORD)
        )
        self._starts = boundaries[token_runs]
        self.lengths = boundaries[token_runs + 1] - self._starts
        self.kinds = kinds[self._starts]

        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.row_starts = np.searchsorted(self._starts, self._text_starts)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.row_starts))

        powers, inverse_powers = _powers(len(kinds))
        self._sums = np.cumsum(self._folded * powers)
        self._scales = inverse_powers[self._starts]
        self.hashes = self.stem_hashes(slice(None), self.lengths)

    def stem_hashes(
        self, indices: np.ndarray | slice, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the first ``length`` characters of each token selected by ``indices``."""
        prev_pos = self._starts[indices] - 1
        return mix64(
            (self._sums[prev_pos + length] - self._sums[prev_pos])
            * self._scales[indices]
        )

    def capitals(self) -> np.ndarray:
        """Count how many of each token's first and last characters are uppercase (0 to 2)."""
        is_upper = (self._characters != self._folded).view(np.uint8)
        return is_upper[self._starts] + is_upper[self._starts + self.lengths - 1]

    def starts_with_digit(self) -> np.ndarray:
        """Return a mask of the tokens that start with an ASCII digit."""
        first_chars = self._characters[self._starts]
        return (first_chars >= ord("0")) & (first_chars <= ord("9"))

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the half-open character range of tokens ``first`` to ``last`` in their text."""
        text_start = self._text_starts[self.rows[first]]
        end = self._starts[last] + self.lengths[last]
        return int(self._starts[first] - text_start), int(end - text_start)

    def ngrams(self, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each n-gram of token ``values`` within a single text."""
        count = max(len(values) - n + 1, 0)
        hashes = functools.reduce(
            combine, (values[shift : shift + count] for shift in range(n))
        )
        in_same_row = self.rows[:count] == self.rows[n - 1 :]
        return self.rows[:count][in_same_row], hashes[in_same_row]


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = "".join(map(chr, range(_CLASSIFIED_CODE_POINTS)))
    # Fold final sigma to regular sigma so that uppercasing a word doesn't change its hash.
    lower_case = (
        ord(character.lower()[0]) for character in characters.replace("ς", "σ")
    )
    return np.fromiter(map(_classify_character, characters), np.uint8), np.fromiter(
        lower_case, np.uint32
    )


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else WORD
    return SPACE if character.isspace() else SYMBOL


def _powers(size: int) -> np.ndarray:
    """Return the first ``size`` powers of the hash base and of its modular inverse."""
    return (
        _cached_powers()[:, :size] if size <= _CACHED_POWERS else _compute_powers(size)
    )


@functools.cache
def _cached_powers() -> np.ndarray:
    return _compute_powers(_CACHED_POWERS)


def _compute_powers(size: int) -> np.ndarray:
    bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    return np.cumprod(np.repeat(bases, size, axis=1), axis=1)
