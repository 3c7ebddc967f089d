"""Bounded sampling of training data and probability calibration of classifier outputs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    exp,
    length,
    lit,
    xxhash64,
)

from roadpulse.llm.batches import map_texts
from roadpulse.llm.kernels.arrays import as_lists, mix64, run_starts
from roadpulse.llm.kernels.tokens import Tokens
from roadpulse.session import materialize

_SKETCH_SIZE = 12
_SKETCH_SHINGLE = 5


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of labelled documents and total characters in a training sample."""

    examples: int
    characters: int


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic map from raw scores to the probability of label 1 (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, raw_scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the calibration curve to out-of-sample ``raw_scores`` and their ``labels``.

        The curve is non-decreasing. Uninformative scores yield the smoothed positive rate, and
        empty input yields 0.5.
        """
        positives = int(labels.sum())
        negatives = len(labels) - positives
        baseline = cls(0.0, float(np.log((positives + 1) / (negatives + 1))))
        if not positives or not negatives:
            return baseline
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([raw_scores, np.ones(len(raw_scores))])
        # Newton steps with a fixed Hessian bound (Böhning and Lindsay, 1988) can't overshoot.
        inverse_bound = np.linalg.pinv(design.T @ design / 4)
        coefficients = np.zeros(2)
        for _ in range(1000):
            coefficients += inverse_bound @ (
                (targets - logistic(design @ coefficients)) @ design
            )
        return cls(*map(float, coefficients)) if coefficients[0] > 0 else baseline

    def probability(self, raw_score: Column) -> Column:
        """Return the calibrated probability of label 1."""
        return 1 / (1 + exp(-(raw_score * self.slope + self.intercept)))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the lowest content hashes, ordered by hash."""
    row_hash = xxhash64(*df.columns)
    # Prefilter by hash, or every task would send ``size`` rows to the task that applies the limit.
    fraction = (2 * size + 100) / max(
        df.agg(approx_count_distinct(row_hash)).first()[0], 1
    )
    candidates = df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.distinct().orderBy(row_hash, *df.columns).limit(size)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample labelled documents uniformly within ``limits``, returning ``(doc_id, label, text)``.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored.
    Ids are deduplicated by taking the maximum label and text; a null text is treated as empty.
    Only the first of any near-duplicates with the same label is kept, so that a large group isn't
    treated as independent examples. The corpus is scanned once and not shuffled.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = broadcast(bounded_sample(deduped_labels, limits.examples))
    sample = materialize(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
    )
    summaries = sample.select(
        xxhash64("doc_id").alias("draw"),
        "doc_id",
        "label",
        length("text").alias("characters"),
        map_texts("text", _minhash_signatures, "array<bigint>").alias("sketch"),
    )
    ids = pa.array(
        _select_diverse_ids(sorted(summaries.collect()), limits.characters), pa.int64()
    )
    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    return sample.join(broadcast(ids_df), "doc_id", "left_semi")


def _minhash_signatures(texts: list[str]) -> pa.Array:
    """Compute the MinHash signature of each text's shingles."""
    tokens = Tokens(texts)
    rows, shingles = tokens.ngrams(tokens.hashes, _SKETCH_SHINGLE)
    starts = run_starts(rows)
    minima = [
        np.minimum.reduceat(mix64(shingles + seed), starts)
        for seed in range(_SKETCH_SIZE)
    ]
    values = np.column_stack(minima).ravel().view(np.int64)
    return as_lists(np.repeat(rows[starts], _SKETCH_SIZE), values, len(texts))


def _select_diverse_ids(summaries: list, char_budget: int) -> list[int]:
    ids, seen_hashes = [], {0: set(), 1: set()}
    for summary in summaries:
        overlap = len(seen_hashes[summary.label].intersection(summary.sketch))
        if overlap <= _SKETCH_SIZE // 2 and summary.characters <= char_budget:
            ids.append(summary.doc_id)
            seen_hashes[summary.label].update(summary.sketch)
            char_budget -= summary.characters
    return ids
