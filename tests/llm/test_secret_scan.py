"""Tests for secret scanning. All credentials are random, synthetic test values."""

import re
import string
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from roadpulse.llm import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_sentence,
    table,
    create_documents_df,
)

DICTIONARY = ["connection", "default", "manager", "request", "service", "timeout"]
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, label int"
)


def generate_finding(rng, kind):
    """Generate a secret (kind 0) or a negative example with a different context, path or value."""
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 30))
    )
    identifier = "".join(word.title() for word in rng.sample(DICTIONARY, 3))
    value, key_name, path = [
        (token, "api_key", "app/settings.py"),
        (token, "checksum", "app/settings.py"),
        (token, "api_key", "tests/fixture.py"),
        (identifier, "api_key", "app/settings.py"),
    ][kind]
    return (
        value,
        f'{generate_sentence(rng, 4)} {key_name} = "',
        f'" {generate_sentence(rng, 4)}',
        path,
        int(kind == 0),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [generate_finding(rng, n % 4) for n in range(400)] + [
        (None,) * 4 + (0,),
        ("a",) * 4 + (None,),
    ]
    return secret_scan.fit_secret_model(table(spark, FINDINGS_SCHEMA, rows), DICTIONARY)


def test_detects_unseen_secrets_without_false_positives(spark, model, capsys):
    rng = Random(2)
    findings = [generate_finding(rng, n % 4) for n in range(200)]
    rows = [(n, f[1] + f[0] + f[2], f[3]) for n, f in enumerate(findings)]
    secrets_df = secret_scan.scan_secrets(
        table(spark, "doc_id bigint, text string, file string", rows), model, "file"
    )
    secrets = {
        row.doc_id: rows[row.doc_id][1][row.start : row.end]
        for row in secrets_df.collect()
    }
    assert secrets == {n: f[0] for n, f in enumerate(findings) if f[4]}
    secrets_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_candidate_spans_match_python_regex(spark):
    rng = Random(3)
    parts = ["🙂", " ", "\0", "\n", '"', "=", "é", "short", "p@ss$0\\word", "A" * 16]
    texts = ["".join(rng.choices(parts, k=size)) for size in [30] * 50 + [30_000]]
    candidates_df = secret_scan.find_candidates(documents(spark, texts))
    assert sorted(
        candidates_df.select("doc_id", "start", "end", "candidate").collect()
    ) == [
        (n, *match.span(), match[0])
        for n, text in enumerate(texts)
        for match in re.finditer(secret_scan.CANDIDATE_PATTERN, text)
    ]


def test_extracts_unquoted_values_and_url_passwords_with_context(spark):
    texts = [
        "PAYMENT_GATEWAY_TOKEN=q7!zR2#xw # old",
        "db://app:Zk4$w9-Lp@host/x",
        "a=short b:c@d",
    ]
    candidates_df = secret_scan.find_candidates(documents(spark, texts))
    assert sorted(candidates_df.select("before", "candidate", "after").collect()) == [
        ("", "PAYMENT_GATEWAY_TOKEN=", "q7!zR2#xw # old"),
        ("PAYMENT_GATEWAY_TOKEN=", "q7!zR2#xw", " # old"),
        ("db://app:", "Zk4$w9-Lp", "@host/x"),
    ]


@pytest.mark.parametrize("length", [65, 80, 5000])
def test_long_password_candidates_are_not_truncated(spark, length):
    password = ("q7!zR2$xw*" * 500)[:length]
    texts = [
        f'password = "{password}"',
        f"db://app:{password}@host",
        f"KEY={password} # old",
    ]
    candidates_df = secret_scan.find_candidates(documents(spark, texts))
    assert collect_column_by_id(candidates_df, "candidate") == [password] * 3


def test_reports_long_password_as_one_complete_span(spark, model):
    token, before, after, path, _ = generate_finding(Random(5), 0)
    password = "!$".join(
        [token, *(generate_finding(Random(n), 0)[0] for n in range(3))]
    )[:80]
    docs = documents(spark, [before + password + after]).withColumn("file", lit(path))
    secrets_df = secret_scan.scan_secrets(docs, model, "file")
    assert secrets_df.drop("score").collect() == [(0, len(before), len(before) + 80)]


def test_detects_secret_nested_in_long_non_secret_value(spark):
    class UrlRejectingModel:
        def score(self, findings):
            return findings.withColumn(
                "score", (~col("candidate").contains("/")).cast("double")
            )

    url = "db://app:Zk4$w9-Lp@" + "eu.west." * 10 + "host/x"
    texts = [f'url = "{url}"', f"URL={url}"]
    secrets = secret_scan.scan_secrets(
        documents(spark, texts), UrlRejectingModel()
    ).collect()
    assert [texts[row.doc_id][row.start : row.end] for row in secrets] == [
        "Zk4$w9-Lp"
    ] * 2


def test_long_assignment_chain_yields_one_candidate(spark):
    candidates_df = secret_scan.find_candidates(
        documents(spark, ["a=" * 100_000 + '"'])
    )
    assert candidates_df.select("start", "end").collect() == [(2, 200_000)]


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    candidates_df = table(
        spark, "candidate string", [("TheseCats9",), ("",), ("x1y2",)]
    ).coalesce(1)
    coverage_df = candidates_df.select(
        secret_scan._dictionary_coverage(["the", "these", "sec", "cat"])
    )
    assert [row[0] for row in coverage_df.collect()] == [0.8, 0, 0]


def test_counts_common_words_across_documents(spark):
    docs = documents(spark, ["bbb aaa, to ccc", None, "ccc. éddd ddd9"])
    assert secret_scan.find_common_words(docs, size=2) == ["ccc", "aaa"]


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    value, before, after, *_ = generate_finding(Random(4), 0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "default" * 20_000),
        *[(None, before + value + after)] * 2,
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"score": lit("x"), "path": lit(1)}
    )
    docs = docs.withColumn("candidate", when(col("doc_id").isNull(), "app/settings.py"))
    secrets_df = secret_scan.scan_secrets(docs, model, path="candidate")
    assert secrets_df.drop("score").collect() == [
        (None, len(before), len(before + value))
    ]
    assert secret_scan.scan_secrets(docs.limit(0), model).isEmpty()


def test_reports_all_candidates_when_training_set_is_empty(spark):
    model = secret_scan.fit_secret_model(table(spark, FINDINGS_SCHEMA, []), [])
    assert secret_scan.scan_secrets(documents(spark, ["a" * 16]), model).collect() == [
        (0, 0, 16, 0.5)
    ]
