"""Tests for URL filter rules and the tree models that classify unmatched URLs."""

import math
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from roadpulse.llm.lexical import entropy
from roadpulse.llm.queries import URL_RULES
from roadpulse.llm.trees import fit_boosted_trees, fit_random_forest
from roadpulse.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.llm.corpus import collect_column_by_id, table, words

CASES = {
    "https://WWW.Example.NET/en/a?x=/de/#y": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/"),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "https://example.net": ("example.net", "", None),
    "https://example.net?/en/": ("example.net", "", None),
    "https://example.net:80/en/": ("example.net:80", "/en/", None),
    "https://planet/": ("planet", "/", None),
    "x://org/fr/\n://y": ("org", "/fr/\n://y", "org/fr/"),
    "://ÉXAMPLE.com/de/": ("Éxample.com", "/de/", None),
    "example.com/de/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "a://example.com/de/"
    + "ab/" * 50_000: ("example.com", "/de/" + "ab/" * 50_000, "example.com/de/"),
}


def generate_url(rng, is_spam):
    """Generate a synthetic URL. Spam URLs have a distinctive host, query string or extension."""
    host = "".join(words(rng, 2))
    path = "/".join(words(rng, rng.randint(1, 3)))
    base_url = f"https://{host}.example/{path}"
    if not is_spam:
        return base_url + rng.choice(["", ".html", "?page=2"])
    numbered_host_url = f"https://{host}{rng.getrandbits(40)}.example/{path}"
    return rng.choice(
        [numbered_host_url, f"{base_url}?a=1&b=2&c=3&d=4", f"{base_url}.exe"]
    )


def pages(spark, urls):
    return table(spark, "page_id bigint, url string", enumerate(urls))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(generate_url(rng, n % 2), n % 2) for n in range(400)] + [
        (None, 0),
        ("x", None),
    ]
    return fit_url_model(table(spark, "url string, label int", rows))


def test_parses_host_and_path_and_applies_matching_rule(spark, model):
    classified_rows = sorted(
        classify_urls(pages(spark, CASES), URL_RULES, model).collect()
    )
    assert [(row.host, row.path, row.rule) for row in classified_rows] == list(
        CASES.values()
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.score > 0.5 else ALLOW
        )


def test_classifies_unseen_urls_by_lexical_features(spark, model):
    rng = Random(2)
    test_df = pages(spark, [generate_url(rng, n % 2) for n in range(200)])
    assert (
        collect_column_by_id(classify_urls(test_df, [], model), "verdict")
        == [ALLOW, BLOCK] * 100
    )


def test_rare_suffix_does_not_cause_target_leakage(spark):
    def make_url(n):
        query = "?a=1&b=2&c=3" if n % 2 else ""
        return f"https://shop.example/page.x{n:03d}{query}"

    # Flip every eleventh label so that only each URL's unique extension could fit all the labels.
    rows = [(make_url(n), (n + (n % 11 == 0)) % 2) for n in range(400)]
    model = fit_url_model(
        table(spark, "url string, label int", rows), n_trees=5, depth=1
    )
    test_df = pages(spark, map(make_url, range(400, 500)))
    assert (
        collect_column_by_id(classify_urls(test_df, [], model), "verdict")
        == [ALLOW, BLOCK] * 50
    )


def test_handles_rule_ties_duplicate_rows_and_column_name_collisions(spark, model):
    rules = [Rule(BLOCK, "b.example", "/"), Rule(ALLOW, "example", "/a/")]
    pages_df = table(
        spark, "page_id bigint, url string", [(None, "x://b.example/a/")] * 2
    )
    pages_df = pages_df.withColumns(
        {"verdict": lit(1), "query": lit("mine"), "row": lit(2)}
    )
    classified_df = classify_urls(pages_df, rules, model).select(
        "page_id", "verdict", "query", "row"
    )
    assert classified_df.collect() == [(None, BLOCK, "mine", 2)] * 2
    assert classify_urls(pages_df.limit(0), rules, model).isEmpty()


def test_allows_urls_when_training_set_is_empty(spark):
    model = fit_url_model(table(spark, "url string, label int", []))
    result = classify_urls(pages(spark, ["x://a/"]), [], model).first()
    assert (result.score, result.verdict) == (0.5, ALLOW)


def test_entropy(spark):
    urls_df = pages(spark, ["", "aaa", "a\nb🙂", "aab"]).withColumn(
        "bits", entropy(col("url"))
    )
    assert collect_column_by_id(urls_df, "bits") == pytest.approx(
        [0, 0, 2, math.log2(3) - 2 / 3]
    )


@pytest.mark.parametrize("fit", [fit_boosted_trees, fit_random_forest])
def test_tree_models_learn_feature_interaction(spark, fit):
    rng = Random(3)
    points = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(1200)]
    rows = [(*point, int((point[0] > 0.3) != (point[1] > -0.2))) for point in points]
    train_df, test_df = (
        table(spark, "x double, y double, noise double, label int", split)
        for split in (rows[:900], rows[900:])
    )
    prediction = (
        fit(train_df, ["x", "y", "noise"], n_trees=15, depth=5).probability() > 0.5
    )
    assert test_df.filter(prediction.cast("int") == col("label")).count() > 0.95 * 300
