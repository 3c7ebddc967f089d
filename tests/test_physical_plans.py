"""Tests for the physical plans that most affect performance on large tables."""

import re

import pytest

from roadpulse.jobs.quality import screen_readings
from roadpulse.models.speed_estimates import estimate_speeds
from roadpulse.operators.replay import held_series_summary, replay_zone_kpis
from roadpulse.plans.catalog import discover_queries
from tests.building import create_input_df, reading


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        result = discover_queries()[name](spark, sample_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, flags=re.MULTILINE))


def get_scanned_columns(plan):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for field in schema.split(",")}


@pytest.mark.parametrize(
    "name",
    [
        "zone_stats",
        "road_speed",
        "series_snapshot",
        "deduplicate_readings",
        "congestion_episodes",
        "sensor_label_history",
        "stuck_sensors",
        "late_arrivals",
        "speed_anomalies",
        "series_rank",
    ],
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, 1)
    assert "Python" not in plan


def test_kpi_queries_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of("zone_stats")) == {
        "zone_name",
        "vehicle_count",
        "occupancy_rate",
    }
    assert get_scanned_columns(plan_of("road_speed")) == {"road_id", "average_speed"}


def test_congestion_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of("congestion_report"))
    assert "LessThan(average_speed,30.0)" in pushed_filters
    assert "GreaterThan(occupancy_rate,50.0)" in pushed_filters


def test_dashboard_time_range_and_metric_filters_are_pushed_down(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of("occupancy_gauge_panel")
    )
    assert "GreaterThanOrEqual(sample_ts," in pushed_filters
    assert "EqualTo(metric_name,traffic_occupancy)" in pushed_filters


def test_timestamp_is_parsed_once(plan_of):
    assert plan_of("series_snapshot").count("RLIKE") == 1


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert count_nodes(plan_of("top_congested_roads"), "WindowGroupLimit") == 2


def test_co_congested_roads_avoids_collecting_or_intersecting_arrays(plan_of):
    assert not re.search("collect_list|array_intersect", plan_of("co_congested_roads"))


def test_consumer_lag_join_keys_include_offset_block_or_group(plan_of):
    plan = plan_of("consumer_lag")
    assert plan.count("topic_messages.parquet") == 1
    for join_keys in re.findall(r"Left keys.*partition_id.*", plan):
        assert re.search("block|group_name", join_keys)


def test_threshold_filter_is_pushed_down(plan_of):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of("series_threshold"))
    assert "LessThan(sample_value,30.0)" in pushed_filters


def count_input_scans(spark, action):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    readings = create_input_df(spark, [reading(1), reading(2, road_id=None)])
    action(readings.mapInArrow(count_rows, readings.schema))
    return rows_read.value / 2


def test_screening_scans_the_readings_once(spark, tmp_path):
    assert (
        count_input_scans(
            spark, lambda readings: screen_readings(readings, str(tmp_path))
        )
        == 1
    )


# The extra scan in held_series_summary reads only the label columns, to detect hot series keys.
@pytest.mark.parametrize(
    ("operator", "scans"),
    [(replay_zone_kpis, 1), (held_series_summary, 2), (estimate_speeds, 2)],
)
def test_no_extra_scan_for_max_timestamp(spark, operator, scans):
    assert (
        count_input_scans(spark, lambda readings: operator(readings).collect()) == scans
    )
