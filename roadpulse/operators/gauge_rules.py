"""Threshold rules over scraped gauges. Inputs use the ``gauge_samples`` schema."""

import math
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from roadpulse.functions.measures import CONGESTION
from roadpulse.operators.gauges import SERIES_INSTANT_KEYS
from roadpulse.operators.generic.keyed import compute_global_aggregate
from roadpulse.schema import (
    GAUGE_SERIES_KEYS,
    OCCUPANCY_METRIC,
    SPEED_METRIC,
    VEHICLES_METRIC,
)

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


class Threshold(NamedTuple):
    """A condition on one metric, using an operator from ``COMPARISONS``."""

    metric: str
    comparison: str
    bound: float

    def is_met(self) -> Column:
        """Match finite samples of this metric that satisfy the bound; supports predicate pushdown."""
        value = col("sample_value")
        meets_bound = COMPARISONS[self.comparison](value, self.bound)
        is_finite = (value > -math.inf) & (value < math.inf)
        return (col("metric_name") == self.metric) & is_finite & meets_bound


# Maps each rule name to the conditions that a series must meet at the same timestamp.
Rules = Mapping[str, Sequence[Threshold]]

LOW_SPEED = Threshold(SPEED_METRIC, "<", CONGESTION.speed_below)
HIGH_OCCUPANCY = Threshold(OCCUPANCY_METRIC, ">", CONGESTION.occupancy_above)
DASHBOARD_RULES: Rules = {
    "slow": [LOW_SPEED],
    "crowded": [HIGH_OCCUPANCY],
    "congested": [LOW_SPEED, HIGH_OCCUPANCY],
    "saturated": [Threshold(OCCUPANCY_METRIC, ">=", 85)],
    "heavy": [Threshold(VEHICLES_METRIC, ">=", 80)],
}


def series_threshold(samples: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the samples that meet ``threshold``, with their ``sample_value``."""
    return samples.filter(threshold.is_met()).select(
        *SERIES_INSTANT_KEYS, "sample_value"
    )


def passing_samples(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per matching ``rule_name``, series and timestamp, using a single scan.

    ``sample_values`` holds the matching values in the order of the rule's conditions.
    """
    if not rules or not all(rules.values()):
        raise ValueError("Give at least one rule, and at least one condition for each.")
    conditions = dict.fromkeys(
        Threshold(*condition) for rule in rules.values() for condition in rule
    )
    aliases = {
        condition: f"value_{index}" for index, condition in enumerate(conditions)
    }
    pivoted = (
        samples.filter(
            greatest(lit(False), *[condition.is_met() for condition in aliases])
        )
        .groupBy(*SERIES_INSTANT_KEYS)
        .agg(
            *[
                F.max(when(c.is_met(), col("sample_value"))).alias(aliases[c])
                for c in aliases
            ]
        )
    )
    rule_structs = [
        struct(
            lit(name).alias("rule_name"),
            array(*[aliases[Threshold(*condition)] for condition in rule]).alias(
                "sample_values"
            ),
        )
        for name, rule in rules.items()
    ]
    evaluated = pivoted.select(*SERIES_INSTANT_KEYS, inline(array(*rule_structs)))
    return evaluated.filter(forall("sample_values", isnotnull))


def count_rule_matches(
    samples: DataFrame, matches: DataFrame, rules: Rules
) -> DataFrame:
    """Count each rule's ``passing_samples`` at the latest scrape and at their earliest peak.

    ``n_series`` counts the series that matched at least once. Timestamps are null for empty input.
    """
    first_ts, last_ts = (
        compute_global_aggregate(samples, agg_func("sample_ts"))
        for agg_func in (F.min, F.max)
    )
    match_counts = (
        matches.groupBy("rule_name", "sample_ts").count().groupBy("rule_name")
    )
    match_counts = match_counts.agg(
        F.max(when(col("sample_ts") == last_ts, col("count"))).alias("last_count"),
        min_by("sample_ts", struct(-col("count"), "sample_ts")).alias("peak_at"),
        F.max("count").alias("peak_count"),
    )
    series_counts = (
        matches.select("rule_name", *GAUGE_SERIES_KEYS)
        .distinct()
        .groupBy("rule_name")
        .count()
    )
    rule_names = samples.sparkSession.range(1).select(
        explode(lit(list(rules))).alias("rule_name")
    )
    return (
        rule_names.join(match_counts, "rule_name", "left")
        .join(series_counts, "rule_name", "left")
        .select(
            "rule_name",
            last_ts.alias("last_at"),
            zeroifnull("last_count").alias("last_count"),
            coalesce("peak_at", first_ts).alias("peak_at"),
            zeroifnull("peak_count").alias("peak_count"),
            zeroifnull("count").alias("n_series"),
        )
    )
