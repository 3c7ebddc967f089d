"""Queries that run the corpus operators on a directory of Parquet tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding, label).
"""

import hashlib
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from roadpulse.llm.batches import map_arrays
from roadpulse.llm.bpe import BytePairCodec, read_ranks
from roadpulse.llm.decontamination import find_leaks
from roadpulse.llm.embedding_dedup import find_embedding_duplicates
from roadpulse.llm.html_text import extract_text
from roadpulse.llm.line_dedup import dedup_lines
from roadpulse.llm.quality import QUALITY_THRESHOLD, fit_quality
from roadpulse.llm.simhash import near_duplicate_groups
from roadpulse.llm.toxicity import fit_toxicity
from roadpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)

TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``(doc_id, label)`` from the labels table's ``label_col``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~held_out()).select("doc_id", col(label_col).alias("label"))


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(spark, read_ranks(Path(vocabulary_dir, VOCABULARY_FILE)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return model.score(docs).select(
        *_prediction_columns(TOXICITY_THRESHOLD), "evidence"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, or by a tree model trained on the rule-labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return model.score(docs).select(*_prediction_columns(QUALITY_THRESHOLD))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    schema = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    digests = map_arrays(
        load_multilingual_codec(spark).round_trip("text"), _compute_digests, schema
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, and the removed line count."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matched items and positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    checked_docs = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return checked_docs.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each vector to near-duplicates with the same label and flag the first in each group."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "text"
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _compute_digests(trips: pa.Array) -> pa.Array:
    def sha256(buffers: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    token_ids, decoded = trips.flatten()
    fields = {
        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        "ids_sha256": sha256(ids.values.to_numpy().astype("<u4") for ids in token_ids),
        "decoded_sha256": sha256(text.as_py() for text in decoded),
    }
    return pa.record_batch(fields).to_struct_array()
