"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed token and token-shape n-grams. Shape features detect
all-caps text, symbol noise and repeated words even for out-of-vocabulary tokens. Each binary
feature is scaled by its log-count ratio between the classes, and each vector is L2-normalised.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from roadpulse.llm.batches import map_texts
from roadpulse.llm.kernels.arrays import as_lists, count_pairs, mix64
from roadpulse.llm.kernels.tokens import SYMBOL, Tokens
from roadpulse.llm.training import Calibration, SampleLimits, labelled_sample

QUALITY_THRESHOLD = 0.3

_FEATURE_BITS = 20
_TOKEN_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (3, 6)
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 40
_TOLERANCE = 0.05


@dataclass(frozen=True)
class LinearSvm:
    """Linear SVM parameters: per-feature log-count ratios and weights, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Compute the decision value of each row from its distinct ``features``."""
        ratios = self.ratios[features]
        products = np.bincount(rows, ratios * self.weights[features], n_rows)
        return products / _l2_norm(np.bincount(rows, ratios**2, n_rows)) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Model returned by ``fit_quality``: a broadcast SVM and its probability calibration."""

    separator: Broadcast
    calibration: Calibration

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that ``text`` is good. Null is scored as empty (bias only)."""
        broadcast_svm = self.separator

        def compute_margins(texts: list[str]) -> pa.Array:
            return pa.array(
                broadcast_svm.value.margins(*ngram_features(texts), len(texts))
            )

        return self.calibration.probability(map_texts(text, compute_margins, "double"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the predicted probability as ``score``, replacing any existing column of that name.

        Rows are scored by text alone, including duplicates and null ids, without a shuffle.
        """
        return docs.withColumn("score", self.probability())

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter ``docs`` to rows scoring at least ``threshold``, leaving the columns unchanged."""
        return docs.filter(self.probability() >= threshold)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    limits: SampleLimits = SampleLimits(examples=5000, characters=20_000_000),
) -> QualityModel:
    """Train a quality model on the documents in ``labels`` (``doc_id``, ``label``; 1 is good).

    The training set is a ``labelled_sample`` bounded by ``limits``, and ``cost`` weights the hinge
    loss. Margins are calibrated by cross-validation. With only one class, every text gets the
    smoothed class prior; with no examples, every text gets 0.5.
    """

    def extract_features(texts: list[str]) -> pa.Array:
        rows, features = ngram_features(texts)
        return as_lists(rows, features.astype(np.int32), len(texts))

    features = map_texts("text", extract_features, "array<int>").alias("features")
    table = (
        labelled_sample(docs, labels, limits)
        .select("doc_id", "label", features)
        .toArrow()
    )
    order = np.argsort(table["doc_id"].to_numpy())
    examples = [table["features"][row].values.to_numpy() for row in order]
    classes = table["label"].to_numpy()[order]

    svm = fit_linear_svm(examples, classes, cost)
    calibration = Calibration.fit(
        _out_of_fold_margins(examples, classes, cost), classes
    )
    return QualityModel(docs.sparkSession.sparkContext.broadcast(svm), calibration)


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, hashed feature) pairs as parallel arrays, sorted ascending."""
    tokens = Tokens(texts, symbols=True)
    shapes = _token_shapes(tokens)
    ngrams = [tokens.ngrams(tokens.hashes, n) for n in _TOKEN_NGRAMS]
    ngrams += [tokens.ngrams(shapes, n) for n in _SHAPE_NGRAMS]
    rows, hashes = (np.concatenate(parts) for parts in zip(*ngrams, strict=True))
    return count_pairs(rows, hashes >> (64 - _FEATURE_BITS))[:2]


def fit_linear_svm(
    examples: list[np.ndarray], classes: np.ndarray, cost: float
) -> LinearSvm:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    ratios = _log_count_ratios(examples, classes)
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    signs = (2.0 * classes - 1).tolist()
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active_set = range(len(examples))
    for _ in range(_MAX_EPOCHS):
        max_violation, near_margin = 0.0, []
        for row in rng.permutation(active_set).tolist():
            features = examples[row].astype(np.intp)
            values = ratios[features]
            values /= _l2_norm(values @ values)
            gradient = signs[row] * (float(weights[features] @ values) + bias) - 1
            dual = min(
                max(duals[row] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            if delta := (dual - duals[row]) * signs[row]:
                weights[features] += delta * values
                bias += delta
                duals[row], max_violation = dual, max(max_violation, abs(gradient))
            if dual or gradient < 2 * _TOLERANCE:
                near_margin.append(row)
        if max_violation < _TOLERANCE and len(active_set) == len(examples):
            break
        # Shrinking heuristic: skip well-classified examples until the active set converges.
        active_set = (
            near_margin if max_violation >= _TOLERANCE else range(len(examples))
        )
    return LinearSvm(ratios, weights, bias)


def _l2_norm(sum_of_squares: np.ndarray) -> np.ndarray:
    return np.sqrt(sum_of_squares + 1e-12)


def _log_count_ratios(examples: list[np.ndarray], classes: np.ndarray) -> np.ndarray:
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for features, label in zip(examples, classes, strict=True):
        counts[label, features] += 1
    # Smooth in proportion to class size so that unseen features get a log-count ratio of zero.
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_negative, log_positive = np.log(counts / totals + 2 / totals.sum())
    return log_positive - log_negative


def _token_shapes(tokens: Tokens) -> np.ndarray:
    """Hash token shapes: symbols by value, words by case, leading digit or immediate repetition."""
    word_idx = np.flatnonzero(tokens.kinds != SYMBOL)
    shape_ids = np.where(tokens.starts_with_digit(), 3, tokens.capitals())[
        word_idx
    ].astype(np.uint64)
    hashes = tokens.hashes[word_idx]
    shape_ids[1:][hashes[1:] == hashes[:-1]] = 4
    shapes = tokens.hashes + 1
    shapes[word_idx] = shape_ids + 1
    return mix64(shapes)


def _out_of_fold_margins(
    examples: list[np.ndarray], classes: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each example's margin with an SVM trained on the other folds."""
    folds = np.argsort(np.argsort(classes, kind="stable")) % _CALIBRATION_FOLDS
    margins = np.zeros(len(examples))
    for fold in range(_CALIBRATION_FOLDS):
        train_rows = np.flatnonzero(folds != fold)
        svm = fit_linear_svm(
            [examples[row] for row in train_rows], classes[train_rows], cost
        )
        for row in np.flatnonzero(folds == fold):
            margins[row] = svm.margins(np.zeros_like(examples[row]), examples[row], 1)[
                0
            ]
    return margins
