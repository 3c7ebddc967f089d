"""Rule-based URL classification, falling back to boosted trees over lexical features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
)

from roadpulse.llm.lexical import entropy, matches, match_rate
from roadpulse.llm.rows import pack_rows, unpack_rows
from roadpulse.llm.training import bounded_sample
from roadpulse.llm.trees import Ensemble, fit_boosted_trees
from roadpulse.operators.generic.keyed import broadcast_if_small
from roadpulse.session import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Statistics are computed for the host's top-level domain and the path's file extension.
_SUFFIXES = {
    "host_suffix": ("host", r"(?:^|\.)([^.:]*+)\.?(?::\d*)?$"),
    "extension": ("path", r"\.(\w{1,8})$"),
}
# Pseudo-count that smooths each suffix's block rate towards a prior of 0.5.
_PRIOR_URLS = 10
_FOLDS = 10


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A fitted tree ensemble and a statistics lookup table for each suffix type."""

    trees: Ensemble
    suffix_statistics: dict[str, DataFrame]


def fit_url_model(
    labelled: DataFrame, n_trees: int = 30, depth: int = 4, max_examples: int = 20_000
) -> UrlModel:
    """Fit a model to ``(url, label)`` rows, where 1 means block. Non-binary labels are ignored.

    Suffix statistics use all distinct rows; the trees train on a sample of ``max_examples``.
    Training features use out-of-fold statistics (10 folds) to prevent target leakage through rare
    suffixes. With no training examples, every score is 0.5.
    """
    valid = labelled.filter(col("label").isin(0, 1)).select(
        "url", col("label").cast("int")
    )
    valid = materialize(valid.distinct())
    counts = {suffix: _counts_per_fold(valid, suffix) for suffix in _SUFFIXES}
    sample = _with_fold(_with_url_parts(bounded_sample(valid, max_examples), "url"))
    out_of_fold_stats = {
        suffix: _out_of_fold_stats(df, suffix) for suffix, df in counts.items()
    }
    examples = _with_features(sample, out_of_fold_stats, "fold")
    trees = fit_boosted_trees(examples, list(_features()), n_trees, depth)
    return UrlModel(
        trees, {suffix: _overall_stats(df, suffix) for suffix, df in counts.items()}
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(url, label)`` for URLs that match a rule, so a model can generalize the rules."""
    with_rule = _with_url_parts(pages.select("url"), "url").select(
        "url", _best_rule(rules).alias("best")
    )
    label = (col("best.verdict") == BLOCK).cast("int")
    return with_rule.select("url", label.alias("label")).filter(
        col("label").isNotNull()
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` columns for each page's ``url``.

    The host follows the first ``://``, with ASCII letters lower-cased. If the URL is null or has
    no ``://``, host and path are empty and no rule matches. The longest matching rule applies,
    with ties broken by list order. If none matches, ``rule`` is null and the URL is blocked when
    ``score`` exceeds ``block_threshold``. Rows are classified independently, regardless of length,
    id or duplicates. Input columns are preserved unless they share a name with an added column.
    """
    parsed = _with_url_parts(pack_rows(pages), "row.url")
    scored = _with_features(parsed, model.suffix_statistics).withColumns(
        {"best": _best_rule(rules), "score": model.trees.probability()}
    )
    model_verdict = when(col("score") > block_threshold, BLOCK).otherwise(ALLOW)
    return unpack_rows(
        scored,
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", model_verdict),
        score=col("score"),
    )


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    url = coalesce(url_col, lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = df.withColumns({"url": url, "host": host, "path": path, "query": query})
    return parsed.withColumns(
        {
            name: regexp_extract(part, pattern, 1)
            for name, (part, pattern) in _SUFFIXES.items()
        }
    )


def _best_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(in_domain & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _with_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", pmod(F.hash("url"), lit(_FOLDS)))


def _counts_per_fold(labelled: DataFrame, suffix: str) -> DataFrame:
    grouped = _with_fold(_with_url_parts(labelled, "url")).groupBy(suffix, "fold")
    return materialize(
        grouped.agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
    )


def _overall_stats(counts: DataFrame, suffix: str) -> DataFrame:
    stat_columns = _suffix_stat_columns(suffix, F.sum("urls"), F.sum("blocked"))
    return broadcast_if_small(counts.groupBy(suffix).agg(*stat_columns))


def _out_of_fold_stats(counts: DataFrame, suffix: str) -> DataFrame:
    window = Window.partitionBy(suffix)
    n_urls, n_blocked = (
        F.sum(name).over(window) - col(name) for name in ("urls", "blocked")
    )
    return counts.select(
        suffix, "fold", *_suffix_stat_columns(suffix, n_urls, n_blocked)
    )


def _suffix_stat_columns(
    suffix: str, n_urls: Column, n_blocked: Column
) -> list[Column]:
    block_rate = (n_blocked + _PRIOR_URLS / 2) / (n_urls + _PRIOR_URLS)
    return [n_urls.alias(f"{suffix}_urls"), block_rate.alias(f"{suffix}_block_rate")]


def _features() -> dict[str, Column]:
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    features = {
        "url_length": length(url),
        "host_length": length(host),
        "host_depth": matches(host, r"[^.]+"),
        "path_depth": matches(path, r"[^/]+"),
        "host_hyphens": matches(host, "-"),
        "url_digits": match_rate(url, r"\d"),
        "host_digits": match_rate(host, r"\d"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": matches(query, r"[^&;]+"),
        "query_length": length(query),
    }
    for suffix in _SUFFIXES:
        features[f"{suffix}_urls"] = coalesce(f"{suffix}_urls", lit(0))
        features[f"{suffix}_block_rate"] = coalesce(f"{suffix}_block_rate", lit(0.5))
    return features


def _with_features(
    df: DataFrame, suffix_stats: dict[str, DataFrame], *join_keys: str
) -> DataFrame:
    for suffix, stats in suffix_stats.items():
        df = df.join(stats, [suffix, *join_keys], "left")
    return df.withColumns(_features())
