"""Check hand-computed results for eleven readings covering boundaries, ties and a late arrival."""

from datetime import timedelta

import pytest

from roadpulse.functions.measures import CongestionRule
from roadpulse.operators import gauges, history, live, replay, snapshots
from roadpulse.schema import LABEL_COLUMNS, MEASURE_COLUMNS, SERIES_KEYS
from tests.building import at, create_input_df, reading, as_utc
from tests.comparing import assert_same_rows, collect_rows

# Sensor, road, road type, zone, vehicles, speed, occupancy, and seconds after the start.
EXAMPLE_READINGS = [
    ("s1", "r1", "avenue", "centre", 100, 20, 80, 0),
    ("s2", "r1", "avenue", "centre", 10, 90, 10, 2),
    ("s1", "r1", "street", "centre", 90, 10, 95, 4),
    ("s3", "r2", "highway", "north", 81, 30, 70, 6),
    ("s4", "r3", "street", "north", 80, 29, 50, 8),
    ("s5", "r4", "street", "works", 50, 29, 51, 10),
    ("s3", "r2", "highway", "north", 0, 119, 0, 12),
    ("s2", "r3", "avenue", "works", 119, 5, 85, 14.5),
    ("s4", "r4", "highway", "centre", 50, 50, 49, 16),
    ("s5", "r2", "avenue", "centre", 50, 60, 30, 18),
    ("s5", "r4", "street", "works", 30, 70, 20, 1),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        reading(
            seq,
            at(seconds=seconds),
            **dict(zip(LABEL_COLUMNS + MEASURE_COLUMNS, values, strict=True))
        )
        for seq, (*values, seconds) in enumerate(EXAMPLE_READINGS)
    ]
    return create_input_df(spark, rows)


@pytest.fixture(scope="module")
def snapshot(readings):
    return snapshots.series_snapshot(readings)


def collect_sequence_numbers(df):
    return sorted(row.seq for row in df.collect())


def test_road_speed_is_not_weighted_by_vehicle_count(readings):
    expected = [
        ("r1", 40.0, 3),
        ("r2", 209 / 3, 3),
        ("r3", 17.0, 2),
        ("r4", 149 / 3, 3),
    ]
    assert_same_rows(history.road_speed(readings), expected)


def test_zone_stats_count_every_reading(readings):
    expected = [
        ("north", 3, 161, 40.0),
        ("centre", 5, 300, 52.8),
        ("works", 3, 199, 52.0),
    ]
    assert_same_rows(history.zone_stats(readings), expected)


def test_congestion_thresholds_are_exclusive(readings):
    assert collect_sequence_numbers(history.filter_congested_readings(readings)) == [
        0,
        2,
        5,
        7,
    ]


def test_congestion_thresholds_are_configurable(readings, snapshot):
    rule = CongestionRule(speed_below=31, occupancy_above=49)
    assert collect_sequence_numbers(
        history.filter_congested_readings(readings, rule)
    ) == [0, 2, 3, 4, 5, 7]
    assert_same_rows(live.congested_count(snapshot, rule), [(4,)])


def test_late_reading_does_not_overwrite_newer_reading(snapshot):
    assert collect_sequence_numbers(snapshot) == [1, 2, 4, 5, 6, 7, 8, 9]


def test_snapshot_as_of_timestamp_is_inclusive(readings):
    assert collect_sequence_numbers(
        snapshots.series_snapshot(readings, as_of=as_utc(at(seconds=6)))
    ) == [1, 2, 3, 10]


def test_series_keeps_first_registered_sensor_and_road_type(readings):
    snapshot_df = snapshots.first_registered_snapshot(readings)
    assert snapshot_df.count() == 7
    assert_same_rows(
        snapshot_df.filter("road_id = 'r1'"),
        [("r1", "centre", "avenue", "s1", 90, 10.0, 95.0)],
    )
    expected = [("highway", 84.5), ("avenue", 25.0), ("street", 29.0)]
    assert_same_rows(live.road_type_speed(snapshot_df), expected)


def test_live_panels_count_each_series_once(snapshot):
    assert_same_rows(
        live.with_status(live.congested_count(snapshot)), [(3, "Critique", "red")]
    )
    assert_same_rows(
        live.zone_volume(snapshot), [("north", 80), ("centre", 200), ("works", 169)]
    )
    expected = [("highway", 84.5), ("avenue", 155 / 3), ("street", 68 / 3)]
    assert_same_rows(live.road_type_speed(snapshot), expected)
    assert sum(
        row.share_pct for row in live.zone_share(snapshot).collect()
    ) == pytest.approx(100)


def test_top_roads_breaks_ties_by_label(snapshot):
    display_df = live.format_top_roads(live.top_roads(snapshot))
    assert display_df.columns == ["Route", "Type", "Zone", "Véhicules"]
    assert collect_rows(display_df) == [
        ("r3", "avenue", "works", 119),
        ("r1", "street", "centre", 90),
        ("r3", "street", "north", 80),
        ("r2", "avenue", "centre", 50),
        ("r4", "highway", "centre", 50),
    ]


def test_replayed_samples_cover_every_status(readings):
    samples_df = replay.sample_and_hold(readings)
    assert samples_df.count() == 45
    status_df = gauges.compute_status_over_time(
        replay.as_gauge_samples(samples_df)
    ).orderBy("sample_ts")
    counts, labels = zip(
        *status_df.select("congested", "status_text").collect(), strict=True
    )
    assert counts == (1, 0, 1, 1, 1, 2, 2, 2, 3, 3)
    assert (labels[1], labels[2], labels[-1]) == ("Fluide", "Modéré", "Critique")


def test_replay_forward_fills_values_from_before_window_start(readings):
    samples_df = replay.sample_and_hold(
        readings, span=timedelta(seconds=2), as_of=as_utc(at(seconds=10))
    )
    actual_df = samples_df.filter("road_id = 'r4'").select("sample_ts", "seq")
    assert_same_rows(actual_df, [(at(seconds=8), 10), (at(seconds=10), 5)])


def test_trailing_window_bounds_are_inclusive(readings):
    samples_df = replay.as_gauge_samples(replay.sample_and_hold(readings))
    recent_df = gauges.filter_trailing_window(
        samples_df, timedelta(seconds=4), as_of=as_utc(at(seconds=10))
    )
    assert_same_rows(
        recent_df.select("sample_ts").distinct(), [(at(seconds=s),) for s in (6, 8, 10)]
    )


def test_forward_filled_means_are_weighted_by_tick_count(readings):
    summary_df = replay.held_series_summary(readings).filter(
        "road_id = 'r4' AND zone_name = 'works'"
    )
    assert_same_rows(
        summary_df.select("n_ticks", "mean_vehicles", "max_vehicles"),
        [(9, 370 / 9, 50)],
    )


def test_forward_filled_summary_matches_replayed_chart_legend(readings):
    chart_df = gauges.build_speed_chart(
        replay.as_gauge_samples(replay.sample_and_hold(readings, span=None))
    )
    assert_same_rows(
        chart_df.select(*SERIES_KEYS, "series_mean", "series_min").distinct(),
        replay.held_series_summary(readings).select(
            *SERIES_KEYS, "mean_speed", "min_speed"
        ),
    )
