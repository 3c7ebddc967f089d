"""Tests for the quality classifier's optimiser and its accuracy on held-out documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadpulse.llm.quality import fit_quality, fit_linear_svm
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    labels,
    generate_sentence,
    create_documents_df,
    words,
)

# Word-level corruptions used to generate synthetic low-quality text.
WORD_CORRUPTIONS = [
    lambda word: f"{word.upper()}?!",
    lambda word: f"{word} >>",
    lambda word: " ".join([word] * 9),
]


def generate_low_quality_text(rng, kind):
    return " ".join(map(WORD_CORRUPTIONS[kind], words(rng, 30)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    true_labels = [int(n % 4 > 0) for n in range(320)]
    texts = [
        generate_sentence(rng, 60) if is_good else generate_low_quality_text(rng, n % 3)
        for n, is_good in enumerate(true_labels)
    ]
    docs = documents(spark, texts)
    return docs, true_labels, fit_quality(docs, labels(spark, true_labels[:200]))


def test_coordinate_descent_matches_subgradient_descent_objective():
    rng = np.random.default_rng(1)
    features = rng.random((150, 12)) < 0.4
    classes = (features[:, :3].sum(axis=1) + rng.normal(size=150) > 1).astype(int)
    svm = fit_linear_svm([np.flatnonzero(row) for row in features], classes, cost=1.0)
    assert svm.ratios[:3].min() > 0
    assert svm.ratios[12] == 0

    scaled = features * svm.ratios[:12]
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
    signed = np.column_stack([scaled, np.ones(150)]) * (2 * classes - 1)[:, None]
    ref_weights = np.zeros(13)
    for step in range(1, 20_000):
        ref_weights -= (
            ref_weights - signed[signed @ ref_weights < 1].sum(axis=0)
        ) / step

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    assert objective(np.append(svm.weights[:12], svm.bias)) < 1.01 * objective(
        ref_weights
    )


def test_keeps_only_high_quality_held_out_documents(corpus):
    docs, true_labels, model = corpus
    filtered_df = model.keep_good(
        docs.filter("doc_id >= 200").withColumn("score", lit("mine"))
    )
    assert collect_column_by_id(filtered_df, "doc_id") == [
        n for n in range(200, 320) if true_labels[n]
    ]
    assert filtered_df.first().score == "mine"


def test_partitioning_does_not_change_the_model(spark, corpus):
    docs, true_labels, model = corpus
    refit_model = fit_quality(
        docs.repartition(5), labels(spark, true_labels[:200]).repartition(3)
    )
    assert collect_column_by_id(
        refit_model.score(docs), "score"
    ) == collect_column_by_id(model.score(docs), "score")


def test_low_quality_suffix_lowers_score_of_long_document(spark, corpus):
    prefix = (generate_sentence(Random(2), 8) + " ") * 20_000
    suffix = " ".join(generate_low_quality_text(Random(3), kind) for kind in range(3))
    clean_score, corrupted_score = collect_column_by_id(
        corpus[2].score(documents(spark, [prefix, prefix + suffix])), "score"
    )
    assert corrupted_score < 0.3 < clean_score


def test_handles_edge_cases_and_column_name_collisions(spark, corpus):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    docs = create_documents_df(spark, rows).withColumn("Score", lit("x"))
    scores = [(row.text or "", row.score) for row in corpus[2].score(docs).collect()]
    assert len(scores) == len(rows)
    assert len(set(scores)) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    assert corpus[2].keep_good(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 1], 0.5)])
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, marks, score):
    model = fit_quality(
        documents(spark, ["a b", None][: len(marks)]), labels(spark, marks)
    )
    assert collect_column_by_id(
        model.score(documents(spark, ["a", ""])), "score"
    ) == pytest.approx([score] * 2)
