"""Tests for tokenisation and shared training utilities."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from roadpulse.llm.kernels.arrays import UnionFind, HashSet
from roadpulse.llm.kernels.tokens import Tokens
from roadpulse.llm.training import (
    Calibration,
    SampleLimits,
    bounded_sample,
    labelled_sample,
    logistic,
)
from tests.llm.corpus import (
    documents,
    labels,
    generate_sentence,
    find_connected_components,
    table,
    create_documents_df,
)


def extract_token_texts(texts, **options):
    tokens = Tokens(texts, **options)
    return [texts[row][slice(*tokens.span(n, n))] for n, row in enumerate(tokens.rows)]


def test_tokenises_words_symbols_and_ideographs():
    texts = ["Élan, x2—ok!!", "", "日本 हिन्दी"]
    assert extract_token_texts(texts) == ["Élan", "x2", "ok", "日", "本", "हिन्दी"]
    assert extract_token_texts(texts[:1], symbols=True) == [
        "Élan",
        ",",
        "x2",
        "—",
        "ok",
        "!!",
    ]
    assert extract_token_texts([]) == extract_token_texts([" "]) == []


def test_token_hash_is_independent_of_case_and_position():
    first, second, _, third, longer = Tokens(
        ["οδός ΟΔΌΣ", "y" * 600_000 + " Οδός οδόςα"]
    ).hashes
    assert first == second == third != longer
    assert Tokens(["οδόςα"]).stem_hashes(np.array([0]), 4) == first


def test_ngrams_do_not_cross_document_boundaries():
    tokens = Tokens(["a b c", "a", "b c"])
    rows, hashes = tokens.ngrams(tokens.hashes, 2)
    assert rows.tolist() == [0, 0, 2]
    assert hashes[0] != hashes[1] == hashes[2]


def test_hash_set_membership_lookup_is_exact():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    hash_set = HashSet(hashes[::7])
    query_indices, set_indices = hash_set.find(hashes)
    assert query_indices.tolist() == list(range(0, 5000, 7))
    assert (hash_set.hashes[set_indices] == hashes[query_indices]).all()
    assert not len(HashSet(hashes[:0]).find(hashes)[0])


def test_union_find_uses_smallest_index_as_root():
    edges = np.random.default_rng(2).integers(0, 300, (200, 2))
    union_find = UnionFind(300)
    for batch in np.array_split(edges, 5):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == find_connected_components(300, edges.tolist())


def test_calibration_recovers_known_slope_and_intercept():
    rng = np.random.default_rng(3)
    raw_scores = rng.normal(size=20_000)
    calibration = Calibration.fit(
        raw_scores, rng.random(20_000) < logistic(2 * raw_scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_bounded_sample_returns_distinct_rows_with_lowest_hashes(spark):
    df = spark.range(30_000).select((col("id") % 5000).alias("id"))
    expected = df.distinct().orderBy(xxhash64("id")).limit(200)
    assert bounded_sample(df, 200).collect() == expected.collect()


def test_labelled_sample_respects_limits_and_removes_near_duplicates(spark):
    rng = Random(4)
    original = generate_sentence(rng, 300)
    texts = [f"{original} {n}" for n in range(20)] + [
        generate_sentence(rng, 30) for _ in range(20)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, [1] * 40)
    assert labelled_sample(docs, labels_df, SampleLimits(40, 10**6)).count() == 21
    capped_sample = labelled_sample(docs, labels_df, SampleLimits(20, 500)).collect()
    assert 300 < sum(len(row.text) for row in capped_sample) <= 500


def test_labelled_sample_handles_nulls_and_duplicate_ids(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    sample = labelled_sample(
        docs, table(spark, "doc_id bigint, label int", label_rows), SampleLimits(9, 9)
    )
    assert sorted(map(tuple, sample.collect())) == [(1, 1, "b"), (2, 0, "")]
