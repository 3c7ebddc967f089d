"""Check queries with no SQL equivalent against brute-force results or their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import explode, lit, sequence

from roadpulse.models import hour_effects
from roadpulse.operators import coverage
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.plans.catalog import discover_queries
from roadpulse.schema import SERIES_KEYS
from roadpulse.sources.tables import read_table
from tests.building import create_input_df, reading, settings
from tests.comparing import assert_same_rows, collect_rows

QUERIES = discover_queries()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(spark, data_dir):
    return (
        filter_timed_readings(read_table(spark, data_dir, "readings"))
        .toArrow()
        .to_pylist()
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def means(pairs):
    return {key: fmean(values) for key, values in group_by_key(pairs).items()}


def test_smoothed_speed_matches_ewma_recurrence(spark, data_dir, rows, either_grouping):
    deduplicated_rows = {
        row["seq"]: row for row in rows if row["average_speed"] is not None
    }.values()
    ewma_by_series, expected = {}, []
    for row in sorted(deduplicated_rows, key=lambda row: (row["event_ts"], row["seq"])):
        series_key = tuple(row[column] for column in SERIES_KEYS)
        speed = row["average_speed"]
        ewma_by_series[series_key] = 0.3 * speed + 0.7 * ewma_by_series.get(
            series_key, speed
        )
        expected.append((row["seq"], *series_key, ewma_by_series[series_key]))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        smoothed_df = QUERIES["smoothed_series_speed"](spark, data_dir)
        assert_same_rows(smoothed_df.drop("event_ts"), expected)


@pytest.mark.parametrize("broadcast_hours", [1_000_000, 0])
def test_adjusted_speeds_match_ten_backfitting_iterations(
    spark, data_dir, rows, monkeypatch, broadcast_hours
):
    monkeypatch.setattr(hour_effects, "_MAX_BROADCAST_HOURS", broadcast_hours)
    speeds = [
        (row["road_id"], row["event_ts"].timestamp() // 3600, row["average_speed"])
        for row in rows
        if row["road_id"] is not None and row["average_speed"] is not None
    ]
    effect_by_hour = defaultdict(float)
    for _ in range(10):
        level_by_road = means(
            (road, speed - effect_by_hour[hour]) for road, hour, speed in speeds
        )
        effect_by_hour = means(
            (hour, speed - level_by_road[road]) for road, hour, speed in speeds
        )

    speeds_by_road = group_by_key((road, speed) for road, _, speed in speeds)
    expected = [
        (road, len(values), fmean(values), level_by_road[road])
        for road, values in speeds_by_road.items()
    ]
    assert_same_rows(QUERIES["adjusted_road_speed"](spark, data_dir), expected)


def test_approximate_percentile_rank_error_is_within_one_percent(spark, data_dir, rows):
    speeds_by_road_day = group_by_key(
        ((row["road_id"], row["event_ts"].date()), row["average_speed"])
        for row in rows
        if row["average_speed"] is not None
    )
    actual = collect_rows(QUERIES["approx_speed_quantiles"](spark, data_dir))
    assert len(actual) == len(speeds_by_road_day)
    for road, day, n_speeds, *estimates in actual:
        sorted_speeds = sorted(speeds_by_road_day[road, day])
        assert n_speeds == len(sorted_speeds)
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates, strict=True):
            assert estimate in sorted_speeds
            assert bisect_left(sorted_speeds, estimate) / n_speeds <= quantile + 0.01
            assert bisect_right(sorted_speeds, estimate) / n_speeds >= quantile - 0.01


def test_estimates_distinct_sensors_at_every_grouping_level(spark, data_dir, rows):
    sensors_by_group = group_by_key(
        (group, row["sensor_id"])
        for row in rows
        if row["sensor_id"] is not None
        for group in [
            ("zone_day", row["zone_name"], row["event_ts"].date()),
            ("zone", row["zone_name"], None),
            ("day", None, row["event_ts"].date()),
            ("network", None, None),
        ]
    )
    actual = collect_rows(QUERIES["approx_active_sensors"](spark, data_dir))
    assert len(actual) == len(sensors_by_group)
    for *group, n_readings, estimate in actual:
        assert n_readings == len(sensors_by_group[tuple(group)])
        assert estimate == pytest.approx(
            len(set(sensors_by_group[tuple(group)])), rel=0.05, abs=2
        )


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    def count_active_sensors(df):
        return coverage.active_sensors(coverage.sensor_sketches(df)).drop("n_readings")

    sensor_ids = explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    two_zones_df = create_input_df(spark, [reading(1), reading(2, zone_name="south")])
    readings_df = two_zones_df.withColumn("sensor_id", sensor_ids)
    for row in count_active_sensors(readings_df).collect():
        assert row.sensors == pytest.approx(200_000, rel=0.05)
    assert_same_rows(
        count_active_sensors(readings_df.union(readings_df).repartition(5)),
        count_active_sensors(readings_df),
    )
