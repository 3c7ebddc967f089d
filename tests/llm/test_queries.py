"""Tests for the built-in corpus queries on the sample tables."""

import struct
import zlib
from hashlib import sha256

import duckdb
import pytest

from roadpulse.llm import queries
from roadpulse.plans.catalog import get_query_sql
from tests.comparing import assert_same_rows
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return lambda name: queries.read_corpus_table(spark, sample_dir, name)


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, sample_dir, sample, query, label, accuracy
):
    rows = query(spark, sample_dir).join(sample("labels"), "doc_id", "left").collect()
    assert len(rows) == sample("documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == row[label]
        for row in rows
        if row.held_out and row[label] is not None
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    ids = [
        row.doc_id
        for row in queries.read_training_labels(spark, sample_dir, "toxic").collect()
    ]
    assert {zlib.crc32(b"%d" % doc_id) % 5 for doc_id in ids} == {1, 2, 3, 4}


def test_token_digests_match_sha256_of_token_ids_and_text(spark, sample_dir, sample):
    encoded_df = queries.load_multilingual_codec(spark).encode(sample("documents"))
    for row in (
        queries.token_digests(spark, sample_dir).join(encoded_df, "doc_id").collect()
    ):
        assert (
            row.ids_sha256
            == sha256(struct.pack(f"<{row.n_tokens}I", *row.token_ids)).hexdigest()
        )
        assert row.decoded_sha256 == sha256(row.text.encode()).hexdigest()


def test_detects_all_verbatim_benchmark_items(spark, sample_dir, sample):
    items = sample("benchmark").collect()
    rows = (
        queries.benchmark_leaks(spark, sample_dir)
        .join(sample("documents"), "doc_id")
        .collect()
    )
    verbatim = {
        (row.doc_id, item.item_id)
        for row in rows
        for item in items
        if item.text in row.text
    }
    detected = {
        (row.doc_id, leak.item_id)
        for row in rows
        if row.contaminated
        for leak in row.leaks
    }
    assert verbatim <= detected
    assert 0 < len(detected) <= 1.2 * len(verbatim)


def test_embedding_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(get_query_sql(queries.embedding_groups)).fetchall()
    assert_same_rows(queries.embedding_groups(spark, sample_dir), expected)


def test_page_texts_contain_no_markup_or_css(spark, sample_dir, sample):
    texts = [row.text for row in queries.page_texts(spark, sample_dir).collect()]
    assert len(texts) == sample("pages").count()
    assert all(text and "</" not in text and "margin:" not in text for text in texts)


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.simhash_groups])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    rdd = query(spark, sample_dir).rdd
    expected = rdd.collect()
    assert simulate_executor_loss(spark, first_shuffle_id) > 0
    assert sorted(rdd.collect()) == sorted(expected)
