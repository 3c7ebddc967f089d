"""Tests for line-level deduplication of repeated chunks."""

from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, xxhash64
from xxhash import xxh64_intdigest

from roadpulse.llm.line_dedup import dedup_lines, drop_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_sentence,
    create_documents_df,
)


def lines(seed, count):
    rng = Random(seed)
    return [generate_sentence(rng, 12) for _ in range(count)]


def run_line_dedup(spark, texts, **options):
    result = dedup_lines(documents(spark, map("\n".join, texts)), **options)
    return [
        text.split("\n") if text else []
        for text in collect_column_by_id(result, "text")
    ]


def hash_line_pair(pair):
    first, second = (xxh64_intdigest(line.encode(), 42) for line in pair)
    return (((first << 1 | first >> 63) ^ second) + 2**63) % 2**64


def brute_force_dedup(texts):
    pair_counts = Counter(pair for text in texts for pair in pairwise(text))
    seen = set()
    occurrences = [
        (doc_id, n, pair)
        for doc_id, text in enumerate(texts)
        for n, pair in enumerate(pairwise(text))
    ]
    first_occurrence = {pair: (doc_id, n) for doc_id, n, pair in reversed(occurrences)}

    def is_duplicate(chunk, position):
        doc_id, line_index = first_occurrence[chunk[:2]]
        return chunk in seen or (
            (doc_id, line_index) < position
            and tuple(texts[doc_id][line_index:][: len(chunk)]) == chunk
        )

    for doc_id, text in enumerate(texts):
        hashes = [
            -1,
            *(
                hash_line_pair(pair) if pair_counts[pair] > 1 else -1
                for pair in pairwise(text)
            ),
            -1,
        ]
        boundaries = [
            n
            for n, h in enumerate(hashes)
            if h < 0 or hashes[n - 1] > h < hashes[n + 1]
        ]
        retained_lines = []
        for start, end in pairwise(boundaries):
            chunk = tuple(text[start:end])
            retained_lines += (
                () if len(chunk) > 1 and is_duplicate(chunk, (doc_id, start)) else chunk
            )
            seen.add(chunk)
        yield retained_lines


def test_removes_entire_duplicate_passage_at_any_position(spark):
    passages = [lines(size, size) for size in (2, 3, 4, 7, 30)]
    unique_texts = [lines(100 + n, 4) for n in range(25)]
    texts = [
        text[: n // 5] + passages[n % 5] + text[n // 5 :]
        for n, text in enumerate(unique_texts)
    ]
    assert run_line_dedup(spark, texts) == texts[:5] + unique_texts[5:]


@pytest.mark.parametrize("copies_per_salt", [256, 2])
def test_overlapping_excerpts_match_brute_force(spark, monkeypatch, copies_per_salt):
    monkeypatch.setattr("roadpulse.llm.line_dedup._COPIES_PER_SALT", copies_per_salt)
    rng, source = Random(1), lines(1, 60)

    def generate_excerpt():
        start = rng.randrange(60)
        return source[start : start + rng.randint(1, 25)] + lines(rng.random(), 1)

    texts = [generate_excerpt() + generate_excerpt() for _ in range(40)]
    result = run_line_dedup(spark, texts)
    assert result == list(brute_force_dedup(texts))
    assert set().union(*result) == set().union(*texts)
    assert sum(map(len, result)) < 0.4 * sum(map(len, texts))


@pytest.mark.parametrize("paragraph_words", [50, None])
def test_removes_duplicate_paragraphs_but_keeps_single_lines_and_small_chunks(
    spark, paragraph_words
):
    at_threshold = generate_sentence(Random(1), 50)
    above_threshold = generate_sentence(Random(2), 51)
    texts = [
        [at_threshold, f"a{n}", "}", "", "}", f"b{n}", above_threshold]
        for n in range(2)
    ]
    expected = texts[1][:-1] if paragraph_words else texts[1]
    assert run_line_dedup(spark, texts, paragraph_words=paragraph_words) == [
        texts[0],
        expected,
    ]


def test_removes_entire_duplicate_passage_of_short_lines(spark):
    menu = [f"dish {n}" for n in range(30)]
    texts = [["first", *menu, "one"], ["second", *menu, "two"]]
    assert run_line_dedup(spark, texts) == [texts[0], ["second", "two"]]


def test_removes_entire_exact_duplicate_ending_in_two_short_lines(spark):
    texts = [[*lines(n, 5), f"Yours {n}", f"page {n}"] for n in range(12)]
    assert run_line_dedup(spark, texts * 2) == texts + [[]] * 12


def test_min_characters_applies_per_run_and_counts_each_line_once(spark):
    paragraph, other_paragraph = "a b c d", "e f g h"
    texts = [
        [paragraph, "i", "1", other_paragraph, "2", "j", "k", "3", "l", "m"],
        [paragraph, "i", "4", "l", "m"],
        [other_paragraph, "j", "k", "5", "l", "m"],
    ]
    result = run_line_dedup(spark, texts, min_characters=6, paragraph_words=3)
    assert result == [*texts[:2], ["5", "l", "m"]]


def test_hash_collisions_do_not_remove_distinct_lines(spark):
    texts = [lines(1, 3), lines(2, 3), lines(2, 3)]
    original_hash = xxhash64

    def hash_with_collisions(*columns):
        return original_hash(*columns) if len(columns) > 1 else original_hash(lit(0))

    with patch.object(F, "xxhash64", hash_with_collisions):
        assert run_line_dedup(spark, texts) == [*texts[:2], []]


def test_removes_duplicates_within_a_long_document(spark):
    unique_lines = [f"verse {n}" for n in range(10_000)]
    repeated_lines = lines(1, 2)
    text = [
        line for unique_line in unique_lines for line in (unique_line, *repeated_lines)
    ]
    assert run_line_dedup(spark, [text]) == [
        [unique_lines[0], *repeated_lines, *unique_lines[1:]]
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    passage = "\n".join(lines(1, 3))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "\n" * 99),
        (21, "\n" * 99),
        (30, passage),
        (30, passage),
    ]
    extra_columns = {
        name: create_map(lit(1), lit(2)) for name in ("row", "key", "lines", "removed")
    }
    docs = create_documents_df(spark, [*rows, (None, passage)]).withColumns(
        extra_columns | {"lines_removed": lit("x")}
    )

    result = dedup_lines(docs).select("doc_id", "text", "lines_removed")
    assert Counter(result.collect()) == Counter(
        [*((*row, 0) for row in rows), (None, "", 3)]
    )
    deduplicated_df = drop_repeated_chunks(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(rows)
    assert dedup_lines(docs.limit(0)).isEmpty()


def test_plan_has_one_file_scan_and_no_python_operators(spark, sample_dir, capsys):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").hint("merge")
    result = drop_repeated_chunks(docs)
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan
