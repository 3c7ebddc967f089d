"""Tests for toxicity scoring: exact nearest-neighbour search and accuracy on unlabelled documents."""

import pickle
import tracemalloc
from functools import partial
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadpulse.llm.kernels.block_max import BlockMaxIndex, SparseRows
from roadpulse.llm.kernels.full_scan import FullScanIndex
from roadpulse.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    labels,
    create_documents_df,
    words,
)

# Synthetic toxic terms for these tests.
INSULTS = ["grobwit", "snarkle", "wumpish", "drekkard", "quoxly"]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, terms, matrix[rows, terms])


def generate_normalized_rows(rng, n_rows, n_terms, density):
    matrix = rng.integers(1, 3, (n_rows, n_terms)) * (
        rng.random((n_rows, n_terms)) < density
    )
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@pytest.mark.parametrize(
    ("n_examples", "n_terms", "density"),
    [(700, 6, 0.3), (500, 90, 0.1), (400, 90, 0.06), (3, 4, 0.5)],
)
@pytest.mark.parametrize("index", [partial(BlockMaxIndex, block_size=8), FullScanIndex])
def test_index_search_matches_brute_force_including_ties(
    index, n_examples, n_terms, density
):
    rng = np.random.default_rng(n_examples)
    examples, queries = (
        generate_normalized_rows(rng, n, n_terms, density) for n in (n_examples, 60)
    )
    neighbours, similarities = index(to_sparse_rows(examples), n_terms).search(
        to_sparse_rows(queries), 5
    )
    for query, row_ids, scores in zip(queries, neighbours, similarities, strict=True):
        cosines = (examples @ query).round(10)
        expected_ids = [
            row_id
            for row_id in np.argsort(-cosines, kind="stable")[:5]
            if cosines[row_id]
        ]
        assert row_ids[scores > 0].tolist() == expected_ids
        assert scores[scores > 0] == pytest.approx(cosines[expected_ids])


def test_block_max_index_prunes_blocks_that_cannot_reach_top_k():
    examples = generate_normalized_rows(np.random.default_rng(1), 4000, 40, 0.05)
    index = BlockMaxIndex(to_sparse_rows(examples), 40, 8)
    scored_segments = set()
    original_score = BlockMaxIndex._score

    def score_spy(self, visits, segments, *args):
        scored_segments.update(segments.tolist())
        return original_score(self, visits, segments, *args)

    def count_scored_segments(k):
        with patch.object(BlockMaxIndex, "_score", score_spy):
            index.search(to_sparse_rows(np.eye(1, 40, 20)), k)
        return len(scored_segments)

    assert 10 * count_scored_segments(3) < count_scored_segments(4000)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    true_labels = [int(n % 5 == 0) for n in range(300)]
    token_lists = [
        words(rng, 80) + rng.choices(INSULTS, k=3 * is_toxic)
        for is_toxic in true_labels
    ]
    docs_df = documents(spark, map(" ".join, token_lists))
    return docs_df, true_labels, fit_toxicity(docs_df, labels(spark, true_labels[:200]))


def test_unlabelled_documents_are_scored_from_same_class_neighbours(corpus):
    docs_df, true_labels, model = corpus
    for row in model.score(docs_df).filter("doc_id >= 200").collect():
        assert abs(row.score - true_labels[row.doc_id]) < 0.2
        assert len(row.evidence) == 7
        assert all(
            e.example_id < 200 and e.label == true_labels[e.example_id]
            for e in row.evidence
        )
        assert row.evidence == sorted(
            row.evidence, key=lambda e: (-e.similarity, e.example_id)
        )


def test_texts_without_toxic_terms_fall_back_to_lexical_similarity(spark, corpus):
    docs_df, _, model = corpus
    texts = collect_column_by_id(docs_df, "text")
    queries = [texts[151], texts[150], texts[199][:200], "unheard of"]
    duplicate, toxic, excerpt, out_of_vocab = collect_column_by_id(
        model.score(documents(spark, queries)), "evidence"
    )
    assert duplicate[0] == (151, 0, pytest.approx(1))
    assert duplicate[1].similarity < 0.5
    assert toxic[0].label == 1
    assert excerpt[0].example_id == 199
    assert out_of_vocab == []


def test_broadcast_size_per_example_word_is_bounded(spark):
    texts = [" ".join(f"w{doc_id}x{n}" for n in range(500)) for doc_id in range(40)]
    docs_df = documents(spark, texts)
    model = fit_toxicity(docs_df, labels(spark, [0] * len(texts)))
    assert len(pickle.dumps(model.examples.value)) < 48 * 500 * len(texts)
    nearest_ids = [
        evidence[0].example_id
        for evidence in collect_column_by_id(model.score(docs_df), "evidence")
    ]
    assert nearest_ids == list(range(len(texts)))


def test_full_scan_index_build_has_bounded_peak_memory():
    vectors = to_sparse_rows(
        generate_normalized_rows(np.random.default_rng(2), 2000, 500, 0.2)
    )
    tracemalloc.start()
    try:
        FullScanIndex(vectors, 500)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 14 * len(vectors.terms)


def test_document_frequencies_include_unlabelled_documents(spark):
    docs_df = documents(spark, ["aa bb", "cc", "aa", "aa", "aa dd"])
    model = fit_toxicity(docs_df, labels(spark, [1, 0]), min_significance=None)
    idf_aa, idf_bb, idf_any_word = (
        1 + np.log(6 / (1 + doc_freq)) for doc_freq in (4, 1, 5)
    )
    query = np.array([idf_aa, 0, idf_any_word])
    example = np.array([idf_aa, idf_bb, idf_any_word * (1 + np.log(2))])
    cosine = query @ example / np.linalg.norm(query) / np.linalg.norm(example)
    assert collect_column_by_id(model.score(docs_df), "evidence")[2][0] == (
        0,
        1,
        pytest.approx(cosine),
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, corpus):
    model = corpus[2]
    long_toxic_text = "ba " * 100_000 + " ".join(INSULTS)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_toxic_text),
        (None, long_toxic_text),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"score": lit("x"), "label": lit("mine")}
    )
    scored_rows = model.score(docs_df).collect()
    assert [row.score > 0.5 for row in scored_rows] == [
        row.doc_id is None for row in scored_rows
    ]
    assert len(scored_rows) == len(rows)
    assert {row.label for row in scored_rows} == {"mine"}
    assert all(row.evidence == [] for row in scored_rows if not row.text)
    assert model.score(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([0, 0], 0.25)])
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, marks, score):
    model = fit_toxicity(
        documents(spark, ["a b", None][: len(marks)]), labels(spark, marks)
    )
    assert collect_column_by_id(
        model.score(documents(spark, ["a", ""])), "score"
    ) == pytest.approx([score] * 2)
