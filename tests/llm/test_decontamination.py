"""Tests for benchmark contamination detection against a reference edit-distance implementation."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from roadpulse.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from roadpulse.llm.kernels.edit_search import find_best_match
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_sentence,
    table,
    create_documents_df,
    words,
)


def benchmark(spark, texts):
    return table(spark, "item_id bigint, text string", enumerate(texts))


def min_substring_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for n, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[n] + (pattern_word != text_word),
                    prev_costs[n + 1] + 1,
                    costs[n] + 1,
                )
            )
    return min(costs)


def apply_random_edits(rng, item, num_edits):
    edited = list(item)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice([[], ["new"], [edited[index], "new"]])
    return edited


def test_bit_parallel_search_matches_reference_edit_distance():
    rng = Random(1)
    for _ in range(400):
        pattern, text = (
            rng.choices(range(4), k=rng.randint(1, size)) for size in (70, 90)
        )
        edits, first, last = find_best_match(pattern, text)
        assert (
            edits
            == min_substring_edit_distance(pattern, text)
            == min_substring_edit_distance(pattern, text[first : last + 1])
        )


def test_high_recall_within_edit_limit_and_no_matches_beyond_it(spark):
    rng = Random(2)
    items = [words(rng, size) for size in (5, 9, 10, 15, 24, 35, 50, 64)]
    cases = [
        (n, len(item) // 5 + extra_edits)
        for n, item in enumerate(items)
        for extra_edits in [0] * 60 + [2] * 9
    ]
    texts = [
        words(rng, rng.choice([0, 20]))
        + apply_random_edits(rng, items[n], edits)
        + words(rng, n % 2 * 9)
        for n, edits in cases
    ]
    docs = documents(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, map(" ".join, items))
    expected_count = detected_count = 0
    for (n, _), text, leaks in zip(
        cases,
        texts,
        collect_column_by_id(find_leaks(docs, benchmark_df), "leaks"),
        strict=True,
    ):
        distance = min_substring_edit_distance(items[n], text)
        expected = [(n, distance)] if distance <= len(items[n]) // 5 else []
        assert [(leak.item_id, leak.edits) for leak in leaks] in (expected, [])
        expected_count = expected_count + len(expected)
        detected_count = detected_count + len(leaks)
    assert detected_count >= 0.98 * expected_count > 450


def test_finds_leak_span_ignoring_case_and_punctuation(spark):
    rng = Random(3)
    item = words(rng, 20)
    leaked_text = ",\n".join(item).upper()
    text = f"🙂 {generate_sentence(rng, 90_000)} {leaked_text}!! The end."
    ((leak,),) = collect_column_by_id(
        find_leaks(documents(spark, [text]), benchmark(spark, [" ".join(item)])),
        "leaks",
    )
    assert (text[leak.start : leak.end], leak.words, leak.edits) == (leaked_text, 20, 0)


def test_detects_partial_leaks_without_matching_across_documents(spark):
    rng = Random(4)
    essay, question, answer, short_item = (
        words(rng, size) for size in (300, 14, 40, 30)
    )
    items = [
        " ".join(essay),
        f"{' '.join(question)}\n{' '.join(answer)}",
        " ".join(short_item),
    ]
    texts = [essay, essay[100:250], question, short_item[:15], short_item[15:]]
    leaks_df = find_leaks(
        documents(spark, map(" ".join, texts)).coalesce(1), benchmark(spark, items)
    )
    assert [
        [leak.item_id for leak in leaks]
        for leaks in collect_column_by_id(leaks_df, "leaks")
    ] == [[0], [0], [1], [], []]


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_handles_edge_cases_and_column_name_collisions_across_block_sizes(
    spark, block_bytes
):
    rng = Random(5)
    a, b, c = (generate_sentence(rng, 20) for _ in range(3))
    items = [(1, a), (1, a), (2, a), (3, b), (None, c), (4, None), (5, ""), (6, "x")]
    benchmark_df = table(spark, "item_id bigint, text string", items)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{b} {a} {a}"),
        (None, f"{b} {a} {a}"),
        (0, c),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"leaks": lit("x"), "key": lit(1)}
    )

    result = find_leaks(docs, benchmark_df, block_bytes=block_bytes).collect()
    contaminated = [
        (row.doc_id, [leak.item_id for leak in row.leaks])
        for row in result
        if row.leaks
    ]
    assert sorted(contaminated, key=str) == [
        (0, [None]),
        (None, [1, 2, 3]),
        (None, [1, 2, 3]),
    ]
    clean_df = drop_contaminated(docs, benchmark_df, block_bytes=block_bytes)
    assert sorted(clean_df.collect()) == [
        (*row, "x", 1) for row in enumerate(EDGE_CASE_TEXTS)
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["a b c d e"])
    benchmark_df = benchmark(spark, ["a b c d e"])
    assert find_leaks(docs, benchmark_df.limit(0)).first().leaks == []
    assert find_leaks(docs.limit(0), benchmark_df).isEmpty()


def test_leak_rule_rejects_unattainable_recall():
    with pytest.raises(ValueError, match="recall"):
        LeakRule(recall=1)
