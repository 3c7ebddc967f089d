"""Check that each built-in query matches its reference SQL."""

from importlib import resources

import pytest

from roadpulse.operators.generic.grouping import MAX_ROWS_PER_KEY_SETTING
from roadpulse.plans.catalog import discover_queries, read_sql, get_query_sql
from tests.building import settings
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Queries that switch execution strategy when a skewed key has too many rows for one task.
ORDER_DEPENDENT_QUERIES = [
    "congestion_episodes",
    "fill_missed_scrapes",
    "held_series_summary",
    "ingest_ten_reading_files",
    "late_arrivals",
    "pack_json_batches",
    "replay_hourly_zone_kpis",
    "road_speed_percentiles",
    "rolling_road_speed",
    "sample_and_hold",
    "sensor_label_history",
    "series_rank",
    "speed_anomalies",
    "stream_band_changes",
    "stream_slowdown_alerts",
    "stuck_sensors",
    "sustained_congestion_alerts",
    "time_in_speed_band",
]


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    return assert_matches_sql(result, get_query_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
@pytest.mark.parametrize("key_limit", ["0", "15", "150"])
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, in_pieces, awkward_dir, name, key_limit
):
    with settings(spark, {MAX_ROWS_PER_KEY_SETTING: key_limit}):
        assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_fetched_batches_match_sql_excluding_location(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fetched_df = QUERIES["fetch_batches_by_name"](spark, data_dir).dropna(
        subset="location"
    )
    sql = read_sql(resources.files("roadpulse.plans.lake") / "batch_readings.sql")
    assert assert_matches_sql(fetched_df.drop("location"), sql, data_dir) > 0


@pytest.mark.parametrize("share", [0.0, 0.1, 1.0])
def test_sample_and_hold_is_independent_of_probe_fraction(
    spark, awkward_dir, monkeypatch, share
):
    monkeypatch.setattr("roadpulse.operators.replay._PROBED_SHARE", share)
    assert assert_query_matches_sql(spark, "sample_and_hold", awkward_dir) > 0


def test_co_congested_roads_are_paired_across_tiles(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("roadpulse.operators.network._ROADS_PER_TILE", 1)
    assert assert_query_matches_sql(spark, "co_congested_roads", awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
