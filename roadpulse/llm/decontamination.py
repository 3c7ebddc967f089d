"""Detect benchmark contamination in a corpus, including approximate matches.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. Every window of
an item's length is a candidate match. ``kernels.edit_search`` embeds the windows with CGK walks,
looks them up with bit-sampling LSH, and verifies each hit by its exact edit distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from roadpulse.llm.batches import map_texts
from roadpulse.llm.kernels.edit_search import MAX_PASSAGE_WORDS, PassageIndex
from roadpulse.llm.kernels.tokens import Tokens
from roadpulse.llm.rows import pack_rows, row_key, unpack_rows
from roadpulse.session import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, words: int, edits: int, start: int, end: int>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        *((name, pa.int32()) for name in ("words", "edits", "start", "end")),
    ]
)


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for benchmark leak detection.

    A *passage* leaks if a document contains it with at most ``max_edit_share`` of its words
    inserted, deleted or substituted. Each item is one passage, or is split evenly if it exceeds
    64 words. Each line with at least ``line_words`` words is also a passage, since a question often
    leaks without its answer; ``None`` disables this. Items shorter than ``min_words`` words are
    ignored because they would match by chance. Exact matches are always found, and matches at the
    edit limit are found with a probability of about ``recall``. There are no false positives.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    line_words: int | None = 13

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share <= 0.3
            and 0 < self.recall < 1
            and self.min_words >= 2
        ):
            raise ValueError(
                "Use max_edit_share 0 to 0.3, recall below 1 and min_words from 2."
            )


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._item_ids, self._passages = [], []
        for item in items.to_pylist():
            passages = list(_passages(item["text"].decode(errors="replace"), rule))
            self._passages += passages
            self._item_ids += [item["item_id"]] * len(passages)
        self._index = PassageIndex(self._passages, rule.max_edit_share, rule.recall)

    def leaks(self, texts: list[str]) -> pa.Array:
        """Return the best match per text and item: most unchanged words, then earliest position."""
        tokens = Tokens(texts)
        matches = sorted(
            self._index.search(tokens.hashes, tokens.row_starts),
            key=lambda match: (
                match.edits - len(self._passages[match.passage]),
                match.first,
                match,
            ),
        )
        leaks_by_row = [{} for _ in texts]
        for passage_idx, edits, first_token, last_token in matches:
            item_id = self._item_ids[passage_idx]
            n_words = len(self._passages[passage_idx])
            leak = item_id, n_words, edits, *tokens.span(first_token, last_token)
            leaks_by_row[tokens.rows[first_token]].setdefault(item_id, leak)
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_row], pa.list_(_LEAK_ARROW_TYPE)
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per ``benchmark`` item found anywhere in the text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each entry contains the item id, the
    ``words`` and ``edits`` counts of its best passage, and the zero-based character span from
    ``start`` up to ``end``. Entries are sorted by id; items sharing an id, including null, count
    as one. Null and empty texts never match on either side. Duplicate rows and rows with null ids
    are searched normally. Other columns pass through, but an existing ``leaks`` column is replaced.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, and each block requires
    one scan of the corpus. A single block needs no shuffle.
    """
    return unpack_rows(_search(docs, benchmark, rule, block_bytes), leaks=col("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` matches, leaving columns unchanged."""
    return unpack_rows(
        _search(docs, benchmark, rule, block_bytes).filter(size("leaks") == 0)
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, block_bytes: int
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("binary"))
    items = items.filter(col("text").isNotNull()).distinct()
    n_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // block_bytes + 1
    rows = pack_rows(docs)
    if n_blocks == 1:
        return rows.withColumn("leaks", sort_array(_find_block_leaks(items, rule)))

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(pmod(xxhash64("item_id"), lit(n_blocks)) == block_id)
        leak = explode(_find_block_leaks(block_items, rule)).alias("leak")
        return materialize(rows.select(row_key().alias("key"), leak))

    matches = search_block(0)
    for block_id in range(1, n_blocks):
        matches = matches.union(search_block(block_id))
    leaks_by_row = matches.groupBy("key").agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    joined = rows.join(leaks_by_row, row_key() == col("key"), "left")
    return joined.select("row", coalesce("leaks", array()).alias("leaks"))


def _find_block_leaks(items: DataFrame, rule: LeakRule) -> Column:
    table = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(table, rule)
    )
    return map_texts(
        "row.text", lambda texts: broadcast_index.value.leaks(texts), _LEAKS_SCHEMA
    )


def _passages(item_text: str, rule: LeakRule) -> Iterator[np.ndarray]:
    tokens = Tokens(item_text.split("\n"))
    sequences = [tokens.hashes]
    if rule.line_words is not None:
        lines = np.split(tokens.hashes, tokens.row_starts[1:-1])
        sequences += [
            line for line in lines if rule.line_words <= len(line) < len(tokens.hashes)
        ]
    for word_hashes in sequences:
        if len(word_hashes) >= rule.min_words:
            yield from np.array_split(
                word_hashes, -(-len(word_hashes) // MAX_PASSAGE_WORDS)
            )
