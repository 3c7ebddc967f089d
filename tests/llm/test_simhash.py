"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import re
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, greatest, lit
from xxhash import xxh64_intdigest

from roadpulse.llm import simhash
from roadpulse.llm.groups import TILE_KEY, split_into_tiles
from tests.building import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    find_connected_components,
    create_documents_df,
    words,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingle_starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[n : n + 4]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(len(fingerprints), edges)


def test_fingerprints_and_groups_match_reference(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "A  b\x0bC", "a b c", "É\xa0b\x1cc", "a b c d e"]
    for tokens in (words(rng, 400) for _ in range(6)):
        for _ in range(8):
            tokens[rng.randrange(400)] = "changed"
            texts.append(" ".join(tokens))
    rows = sorted(simhash.near_duplicate_groups(documents(spark, texts)).collect())
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == brute_force_clusters(fingerprints, 4)


@pytest.mark.parametrize(
    ("max_distance", "slice_rows"), [(4, 1024), (4, 5), (1, 1024), (7, 20)]
)
def test_groups_match_brute_force_across_bucket_and_batch_splits(
    spark, max_distance, slice_rows
):
    rng, fingerprints = Random(2), []

    def flip_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    for original in (rng.getrandbits(64) for _ in range(120)):
        fingerprints += [
            original,
            flip_bits(original, max_distance),
            flip_bits(original, max_distance + 1),
        ]
    fingerprints += [flip_bits(fingerprints[0], rng.randrange(8)) for _ in range(120)]
    docs = documents(spark, (str(value - 2**63) for value in fingerprints))
    with (
        patch.object(simhash, "fingerprint", lambda text, _: text.cast("bigint")),
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}),
    ):
        groups = simhash.near_duplicate_groups(docs, 4, max_distance, slice_rows)
    assert collect_column_by_id(groups, "component_id") == brute_force_clusters(
        fingerprints, max_distance
    )


def test_splits_skewed_bucket_into_bounded_tiles(spark):
    members = spark.range(3000).select(
        col("id").alias("node"), greatest("id", lit(999)).alias("b")
    )
    tile_counts = (
        split_into_tiles(members, ["b"], slice_rows=100).groupBy("b", *TILE_KEY).count()
    )
    assert max(row["count"] for row in tile_counts.collect()) < 300


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (2, "other"),
        (None, "alone"),
    ]
    docs = create_documents_df(spark, [*rows, (8, ""), (7, None)])
    docs = docs.withColumns({name: lit("mine") for name in ("node", "key", "row")})
    result = simhash.drop_near_duplicates(docs).collect()
    expected = [(2, "A B"), (2, "other"), (7, None), (None, "alone")]
    assert sorted(map(tuple, result), key=str) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]


def test_handles_null_and_duplicate_ids(spark):
    docs = create_documents_df(
        spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b")]
    ).withColumn("node", lit(1))
    groups = (
        simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    )
    assert sorted(map(tuple, groups), key=str) == [
        (3, 3),
        (3, 3),
        (None, 3),
        (None, None),
    ]


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
