"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

When split into ``max_distance // 2 + 1`` segments, two near-duplicate fingerprints differ by at
most one bit in some segment. Each fingerprint is therefore bucketed by 64 *variants*, each a
segment with one wildcard bit, and only fingerprints that share a variant are compared (Zhang et
al., 2013). The segments are longer than exact matching would allow, so buckets are smaller.

Buckets are still oversized for a text with thousands of near-duplicates, and throughout a corpus
of billions. Their members are re-bucketed by each of ``max_distance + 1`` parts of the remaining
bits, one of which near-duplicates must share. Buckets that remain oversized are split into tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from roadpulse.llm.batches import map_arrays
from roadpulse.llm.groups import (
    TILE_KEY,
    split_into_tiles,
    with_component_summary,
    with_slices,
)
from roadpulse.llm.kernels.arrays import UnionFind
from roadpulse.llm.rows import pack_rows, row_key, unpack_rows
from roadpulse.session import materialize, get_shuffle_partitions

_BITS = 64
_SEED = 42


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text shorter than ``shingle_words``
    is a single shingle. Null texts and texts with no words have fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return map_arrays(text.cast("binary"), hash_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the row's connected component, including its own. Texts
    with no words share fingerprint zero and are linked as usual. Duplicate rows each get a result.
    Null ids are linked too, but never identify a component. Other columns are ignored.

    Only fingerprints are shuffled, deduplicated first, and buckets are split at ``slice_rows``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(col("text"), shingle_words).alias("node"))
    )
    links = _find_links(fingerprints, max_distance, slice_rows)
    groups = with_component_summary(
        fingerprints, links, F.min("doc_id").alias("component_id")
    )
    return groups.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Ties on id are broken
    deterministically by row content.
    """
    keyed = pack_rows(docs).withColumn("key", row_key())
    fingerprints = materialize(
        keyed.select("key", fingerprint(col("row.text"), shingle_words).alias("node"))
    )
    links = _find_links(fingerprints, max_distance, slice_rows)
    groups = with_component_summary(fingerprints, links, F.min("key").alias("first"))
    representatives = groups.filter(col("key") == col("first"))
    return unpack_rows(
        keyed.dropDuplicates(["key"]).join(representatives, "key", "left_semi")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _variants(max_distance: int) -> Column:
    """Build an array of bitmask structs, one per ``wildcard`` bit.

    ``mask`` selects the segment's other bits, and ``parts`` splits the bits outside the segment.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}.")

    def to_mask(bits: Iterable[int]) -> Column:
        return lit(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))

    n_segments, variants = max_distance // 2 + 1, []
    for start, end in pairwise(_BITS * i // n_segments for i in range(n_segments + 1)):
        outside = [*range(start), *range(end, _BITS)]
        parts = array(
            *(to_mask(outside[i :: max_distance + 1]) for i in range(max_distance + 1))
        )
        for wildcard in range(start, end):
            mask = to_mask(set(range(start, end)) - {wildcard}).alias("mask")
            variants.append(
                struct(lit(wildcard).alias("wildcard"), mask, parts.alias("parts"))
            )
    return array(*variants)


def _find_links(
    fingerprints: DataFrame, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return enough ``(node, other)`` edges to connect all fingerprints within ``max_distance``.

    This is a sort-merge self-join on the variant. The merge step runs in NumPy so that each
    bucket returns a spanning forest instead of all its pairs.
    """
    node = col("node")
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    # Each row explodes into 64, so Spark must not coalesce these partitions based on their size.
    nodes = fingerprints.select(node).distinct().repartition(n_partitions, node)
    variants = nodes.select(node, inline(_variants(max_distance)))
    variants = variants.withColumn("rest", node.bitwiseAND(col("mask")))

    parts = when(col("slices") > 1, col("parts")).otherwise(array(lit(0)))
    rebucketed = (
        with_slices(variants, ["wildcard", "rest"], slice_rows)
        .select(node, "wildcard", "mask", posexplode(parts).alias("part", "more"))
        .select(
            node, "wildcard", "part", node.bitwiseAND(expr("mask | more")).alias("rest")
        )
    )
    bucket_key = ["wildcard", "part", "rest"]
    return (
        split_into_tiles(rebucketed, bucket_key, slice_rows)
        .repartition(*bucket_key, *TILE_KEY)
        .select(xxhash64(*bucket_key, *TILE_KEY).alias("tile"), "node")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_merge_tiles, max_distance=max_distance),
            "node bigint, other bigint",
        )
        .distinct()
    )


def _merge_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    tiles = nodes = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        nodes = np.append(nodes, batch["node"])
        # The last tile may continue in the next batch.
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _spanning_links(
            tiles[:last_tile_start], nodes[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        nodes = nodes[last_tile_start:]
    yield _spanning_links(tiles, nodes, max_distance)


def _spanning_links(
    tiles: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing the row pairs in each tile, one offset at a time."""
    bits = nodes.view(np.uint64)
    forest = UnionFind(len(nodes))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows, offset = np.arange(len(nodes)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        forest.link(matched_rows, matched_rows + offset)
        offset += 1
    # Near-duplicates share many tiles. Linking to each component's smallest fingerprint makes
    # most of those edges identical, so they can be deduplicated.
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, forest.roots, nodes)
    roots = min_nodes[forest.roots]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
