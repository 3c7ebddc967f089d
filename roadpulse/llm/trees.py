"""Boosted trees and random forests, trained on a bounded sample and scored as SQL expressions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, least, lit

from roadpulse.llm.training import logistic

_BINS = 64


class Split(NamedTuple):
    """A tree node that routes rows with ``feature <= threshold`` to ``low``. Leaves are floats."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose outputs sum to log-odds if ``boosted``, otherwise to a probability."""

    trees: tuple[Split | float, ...]
    boosted: bool

    def probability(self) -> Column:
        """Return the probability of label 1, reading each feature from the column of that name."""
        raw_score = expr(" + ".join(map(_as_sql, self.trees)))
        return 1 / (1 + exp(-raw_score)) if self.boosted else least(raw_score, lit(1.0))


class _BinnedSample:
    """A labelled training sample with its features discretized into quantile bin indices."""

    def __init__(self, examples: DataFrame, features: Sequence[str]):
        numeric_df = examples.select(
            [col(name).cast("double") for name in ("label", *features)]
        )
        matrix = np.array(
            [column.to_numpy() for column in numeric_df.toArrow().columns]
        )
        self.labels, *feature_values = matrix[:, np.lexsort(matrix)]
        self.features = features
        self.thresholds = [_split_thresholds(column) for column in feature_values]
        self.bins = np.array(
            list(map(np.searchsorted, self.thresholds, feature_values))
        )

    def grow(
        self,
        targets: np.ndarray,
        weights: np.ndarray,
        depth: int,
        l2_reg: float,
        select_features: Callable[[], Sequence[int]],
    ) -> tuple[Split | float, np.ndarray]:
        """Fit one tree and return it with its predictions for the sample.

        Each leaf value is ``sum(targets) / (sum(weights) + l2_reg)`` over the leaf's rows.
        """
        predictions = np.zeros(len(targets))

        def find_best_split(rows: np.ndarray, feature: int) -> tuple[float, int, int]:
            bins = self.bins[feature, rows]
            cum_target, cum_weight = (
                np.bincount(bins, x[rows]).cumsum() for x in (targets, weights)
            )
            left_scores = cum_target**2 / (cum_weight + l2_reg)
            gains = (
                left_scores
                + (cum_target[-1] - cum_target) ** 2
                / (cum_weight[-1] - cum_weight + l2_reg)
                - left_scores[-1]
            )
            # Empty bins tie on gain; pick the middle one to maximize the margin.
            best_bins = np.flatnonzero(gains == gains.max())
            return gains.max(), feature, best_bins[len(best_bins) // 2]

        def build_node(rows: np.ndarray, depth_left: int) -> Split | float:
            if depth_left:
                gain, feature, split_bin = max(
                    find_best_split(rows, feature) for feature in select_features()
                )
                if gain > 1e-7:
                    is_low = self.bins[feature, rows] <= split_bin
                    children = build_node(rows[is_low], depth_left - 1), build_node(
                        rows[~is_low], depth_left - 1
                    )
                    threshold = float(self.thresholds[feature][split_bin])
                    return Split(self.features[feature], threshold, *children)
            predictions[rows] = leaf_value = targets[rows].sum() / (
                weights[rows].sum() + l2_reg
            )
            return float(leaf_value)

        return build_node(np.flatnonzero(weights), depth), predictions


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    n_trees: int,
    depth: int,
    rate: float = 0.3,
) -> Ensemble:
    """Fit trees to a 0/1 ``label`` by Newton boosting of the logistic loss (Friedman, 2001).

    ``examples`` is collected to the driver, so it must be a bounded sample. If it is empty, the
    model always predicts 0.5.
    """
    sample = _BinnedSample(examples, features)
    n_positive = sample.labels.sum()
    trees = [math.log((n_positive + 1) / (len(sample.labels) - n_positive + 1))]
    margins = np.full(len(sample.labels), trees[0])
    for _ in range(n_trees if len(margins) else 0):
        probs = logistic(margins)
        scaled_residuals = rate * (sample.labels - probs)
        hessians = probs * (1 - probs) + 1e-12
        tree, predictions = sample.grow(
            scaled_residuals, hessians, depth, 1.0, lambda: range(len(features))
        )
        trees.append(tree)
        margins += predictions
    return Ensemble(tuple(trees), boosted=True)


def fit_random_forest(
    examples: DataFrame, features: Sequence[str], n_trees: int, depth: int
) -> Ensemble:
    """Fit trees on bootstrap samples, sampling half of the features per split (Breiman, 2001).

    ``examples`` is collected to the driver, so it must be a bounded sample. If it is empty, the
    model always predicts 0.5.
    """
    sample = _BinnedSample(examples, features)
    n_rows = len(sample.labels)
    rng = np.random.default_rng(0)
    if not n_rows:
        return Ensemble((0.5,), boosted=False)

    def sample_features() -> Sequence[int]:
        return rng.permutation(len(features))[: math.ceil(len(features) / 2)].tolist()

    def fit_tree() -> Split | float:
        weights = np.bincount(
            rng.integers(n_rows, size=n_rows), minlength=n_rows
        ).astype(float)
        return sample.grow(
            weights * sample.labels / n_trees, weights, depth, 1e-9, sample_features
        )[0]

    return Ensemble(tuple(fit_tree() for _ in range(n_trees)), boosted=False)


def _split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, or between quantiles if cardinality is high."""
    points = np.unique(values)
    if len(points) > _BINS:
        points = np.unique(np.quantile(values, np.linspace(0, 1, _BINS)))
    return (points[:-1] + points[1:]) / 2


def _as_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF(`{tree.feature}` <= {tree.threshold!r}D, {_as_sql(tree.low)}, {_as_sql(tree.high)})"
