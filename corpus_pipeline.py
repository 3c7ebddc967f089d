"""Pipeline that turns raw documents into token IDs for language model training.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its output
is written as Parquet to the shared directory to avoid recomputing earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit, size

from roadpulse.llm.decontamination import drop_contaminated
from roadpulse.llm.line_dedup import drop_repeated_chunks
from roadpulse.llm.quality import fit_quality
from roadpulse.llm.queries import (
    load_multilingual_codec,
    read_corpus_table,
    read_training_labels,
)
from roadpulse.llm.simhash import drop_near_duplicates
from roadpulse.session import new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return fit_quality(docs, read_training_labels(spark, sf_dir, "quality")).keep_good(
        docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage's first occurrence, drop emptied documents, and recompute ``n_chars``."""
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the IDs decode back to the original text. Null text is treated as
    empty and produces no tokens.
    """
    round_trip = load_multilingual_codec(spark).round_trip("text")
    original_bytes = coalesce("text", lit("")).cast("binary")
    return docs.select(
        "doc_id",
        round_trip["token_ids"].alias("token_ids"),
        size(round_trip["token_ids"]).cast("bigint").alias("n_tokens"),
        (round_trip["decoded"] == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output."""
    run_dir = new_run_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
