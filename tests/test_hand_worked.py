"""Query tests on small synthetic inputs with hand-calculated expected results."""

import math

import pytest
from pyspark.errors import PySparkException

from roadpulse.operators import gauge_rules
from roadpulse.operators.messages import as_readings
from roadpulse.plans.catalog import discover_queries
from tests.building import (
    START,
    to_json_array,
    at,
    make_offset_commit,
    create_input_df,
    make_gauge_sample,
    jammed,
    make_message,
    payload,
    make_raw_file,
    reading,
    write_tables,
)
from tests.comparing import assert_same_rows

MONDAY = START.date()


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_congestion_rate(query):
    rows = [
        jammed(1),
        jammed(2, average_speed=30.0),
        jammed(3, road_id=None),
        reading(4),
    ]
    assert_same_rows(
        query("congestion_rate", readings=rows),
        [
            ("zone", "north", 4, 2, 0.5),
            ("road", "r1", 3, 1, 1 / 3),
            ("road", None, 1, 1, 1.0),
            ("road_type", "street", 4, 2, 0.5),
        ],
    )


def test_kpi_cube(query):
    cube = query(
        "kpi_cube", readings=[reading(1), jammed(2, zone_name=None, vehicle_count=30)]
    )
    assert cube.count() == 12
    assert_same_rows(
        cube.filter("NOT by_date AND NOT by_type").drop(
            "by_date", "by_type", "event_date"
        ),
        [
            (False, None, None, 2, 40, 35.0, 22.5, 55.0, 0.5),
            (True, None, None, 1, 30, 10.0, 10.0, 90.0, 1.0),
            (True, "north", None, 1, 10, 60.0, 60.0, 20.0, 0.0),
        ],
    )


def test_road_daily_profile(query):
    rows = [
        reading(1),
        reading(1),
        jammed(2, at(days=1, minutes=59)),
        reading(3, at(days=5)),
    ]
    assert_same_rows(
        query("road_daily_profile", readings=rows),
        [
            ("r1", False, 8, 3, 2, 10.0, 130 / 3, 1 / 3),
            ("r1", True, 8, 1, 1, 10.0, 60.0, 0.0),
        ],
    )


def test_road_peak_hour(query):
    counts = {0: 5, 60: 30, 80: 10, 300: 39}
    rows = [
        reading(1, at(minutes=minute), vehicle_count=n) for minute, n in counts.items()
    ]
    expected = [("r1", MONDAY, 84, at(minutes=30), 40, 1 / 3)]
    assert_same_rows(query("road_peak_hour", readings=rows), expected)


def test_zone_volume_change(query):
    counts = {0: 10, 25: 7, 144: 0, 168: 25}
    rows = [reading(1, at(hours=hour), vehicle_count=n) for hour, n in counts.items()]
    assert_same_rows(
        query("zone_volume_change", readings=rows).drop("zone_name", "hour_ts"),
        [*[(n, None, None, None, None) for n in (10, 7, 0)], (25, 0, 10, None, 2.5)],
    )


def test_top_congested_roads(query):
    rows = [jammed(1, road_id=road) for road in "aabcdeff"] + [reading(2, road_id="a")]
    top = query("top_congested_roads", readings=rows).select("place", "road_id")
    assert_same_rows(top, enumerate("fbcde", 1))


def test_latest_per_sensor(query):
    rows = [reading(1), jammed(2, average_speed=math.nan), reading(3, at(seconds=-1))]
    assert_same_rows(
        query("latest_per_sensor", readings=[row | {"road_id": None} for row in rows]),
        [("s1", None, "north", "s1--north", "street", 2, START, 10, None, 90.0)],
    )


def test_hidden_holders(query):
    rows = [reading(1), jammed(2, sensor_id="s2"), reading(3, road_type="quay")]
    assert_same_rows(
        query("hidden_holders", readings=[*rows, reading(4, road_id="r2")]),
        [
            ("s1", "r1", "north", "street", "quay", "s1", False, True, False),
            ("s2", "r1", "north", "street", "street", "s1", True, False, True),
        ],
    )


def test_live_versus_history(query):
    rows = [
        reading(1),
        reading(2, average_speed=20.0),
        reading(3, road_id="r2", event_time="soon"),
    ]
    assert_same_rows(
        query("live_versus_history", readings=rows),
        [("r1", 40.0, 20, 1, 20.0, 10, 0.5), ("r2", 60.0, 10, 0, None, None, None)],
    )


class TestGauges:
    EARLIER = at(seconds=-2)
    SAMPLES = (
        make_gauge_sample("vehicles", 9.0, at(minutes=-6), zone_name="south"),
        make_gauge_sample("speed", 10.0, EARLIER),
        make_gauge_sample("speed", 50.0, EARLIER, road_id="r2"),
        make_gauge_sample("occupancy", 85.0, EARLIER),
        make_gauge_sample("speed", math.nan),
        make_gauge_sample("occupancy", 50.0),
        make_gauge_sample("vehicles", 3.0, road_id=None),
        make_gauge_sample("vehicles", 3.0),
    )

    def test_kpis_over_time(self, query):
        assert_same_rows(
            query("live_kpis_over_time", gauge_samples=self.SAMPLES),
            [
                (at(minutes=-6), "zone_vehicles", "south", 9.0),
                (self.EARLIER, "road_type_speed", "street", 30.0),
                (START, "zone_vehicles", "north", 6.0),
            ],
        )

    def test_last_known_kpis(self, query):
        assert_same_rows(
            query("last_known_kpis", gauge_samples=self.SAMPLES),
            [
                ("road_type_speed", "street", self.EARLIER, 30.0),
                ("zone_vehicles", "north", START, 6.0),
                ("congested", None, START, 0.0),
            ],
        )

    def test_series_rank(self, query):
        ranks = query("series_rank", gauge_samples=self.SAMPLES)
        assert_same_rows(
            ranks.select("sample_value", "road_id", "place"),
            [
                (9.0, "r1", 1),
                (50.0, "r2", 1),
                (10.0, "r1", 2),
                (3.0, "r1", 1),
                (3.0, None, 2),
            ],
        )

    def test_rule_counters(self, query):
        assert_same_rows(
            query("evaluate_gauge_rules", gauge_samples=self.SAMPLES),
            [
                (name, START, 0, self.EARLIER, peak, peak)
                for name, peak in zip(
                    gauge_rules.DASHBOARD_RULES, [1, 1, 1, 1, 0], strict=True
                )
            ],
        )

    @pytest.mark.parametrize(
        ("threshold", "values"),
        [
            (("traffic_occupancy", ">", 50), [85.0]),
            (("traffic_occupancy", ">=", 50), [50.0, 85.0]),
            (("traffic_speed", "!=", 10), [50.0]),
        ],
    )
    def test_series_threshold_filters_any_metric(self, spark, threshold, values):
        samples = create_input_df(spark, self.SAMPLES, "gauge_samples")
        filtered = gauge_rules.series_threshold(
            samples, gauge_rules.Threshold(*threshold)
        )
        assert sorted(row.sample_value for row in filtered.collect()) == values


def test_infer_raw_schema(query):
    # Synthetic JSON objects with intentionally duplicated keys.
    texts = [
        '[{"zone":"a","zone":null},{"k":1,"gps":{"x":1,"x":2}}]',
        '[{"k":1e2,"on":true,"text":"{}","list":[]},7,{"on":"true","text":"1"}]',
        '{"ignored":1}',
    ]
    assert_same_rows(
        query(
            "infer_raw_schema", raw_files=[make_raw_file(text, text) for text in texts]
        ),
        [
            ("zone", "string", 1, 1),
            ("k", "double", 2, 0),
            ("gps", "struct", 1, 0),
            ("on", "string", 2, 0),
            ("text", "string", 2, 0),
            ("list", "array", 1, 0),
        ],
    )


def test_reconcile_topic_and_raw_zone(query):
    missing, matched, duplicated, raw_only = (
        reading(1, sensor_id=name) for name in "abcd"
    )
    differences = query(
        "reconcile_topic_and_raw_zone",
        topic_messages=[
            make_message(n, payload(row))
            for n, row in enumerate([missing, matched, duplicated])
        ],
        raw_files=[
            make_raw_file("a", to_json_array(matched, duplicated, duplicated, raw_only))
        ],
    )
    assert_same_rows(
        differences.drop("event_time"), [("a", 1, 0, "missing"), ("c", 1, 2, "surplus")]
    )


def test_decode_zero_filled(query):
    payloads = [payload(reading(1)), '{"zone":"north","occupancyRate":70}', "17"]
    result = query(
        "decode_zero_filled",
        topic_messages=[make_message(*pair) for pair in enumerate(payloads)],
    )
    assert_same_rows(result, [("north", 2, 1, 60.0, 30.0, 0, 1)])


def test_consumer_lag(query):
    lag = query(
        "consumer_lag",
        topic_messages=[
            *(make_message(offset, "") for offset in (3, 5, 20_000)),
            make_message(7, "", 1),
        ],
        offset_commits=[
            make_offset_commit(1, 99),
            make_offset_commit(2, 4),
            make_offset_commit(3, 8, 1),
            make_offset_commit(4, 9000, group="b"),
        ],
    )
    assert_same_rows(
        lag,
        [
            ("raw-lander", 0, 4, 2, at(seconds=5), 19_995_000_000),
            ("raw-lander", 1, 8, 0, None, 0),
            ("b", 0, 9000, 1, at(seconds=20_000), 0),
            ("b", 1, None, 1, at(seconds=7), 0),
        ],
    )


@pytest.mark.parametrize(("partition", "offset"), [(65_536, 1), (0, 2**48), (0, -1)])
def test_out_of_range_partition_or_offset_raises(spark, partition, offset):
    messages = create_input_df(
        spark,
        [make_message(1, "{}", partition) | {"msg_offset": offset}],
        "topic_messages",
    )
    with pytest.raises(PySparkException, match="doesn't fit"):
        as_readings(messages).collect()


def test_fewer_offset_bits_allow_more_partitions(spark):
    messages = create_input_df(
        spark, [make_message(1, "{}"), make_message(1, "{}", 65_536)], "topic_messages"
    )
    assert_same_rows(
        as_readings(messages, offset_bits=40).select("seq"), [(1,), (2**56 + 1,)]
    )


def test_time_in_speed_band(query):
    rows = [
        reading(1, at(minutes=950)),
        jammed(2, at(minutes=970)),
        reading(3, at(minutes=2000)),
    ]
    tuesday = at(days=1).date()
    assert_same_rows(
        query("time_in_speed_band", readings=rows).drop("road_id"),
        [
            (MONDAY, "green", 600.0, 1.0),
            (tuesday, "green", 600.0, 0.25),
            (tuesday, "red", 1800.0, 0.75),
        ],
    )


def test_learn_congestion_thresholds(query):
    rows = (
        [reading(1, occupancy_rate=41.5)] * 5
        + [jammed(2)] * 6
        + [jammed(3, road_id="r2")]
    )
    assert_same_rows(
        query("learn_congestion_thresholds", readings=rows),
        [("r1", 11, 42, 60.0, 10.0)],
    )


def test_speed_occupancy_fit(query):
    points = [(10.0, 70.0), (10.0, 90.0), (50.0, 30.0), (50.0, 50.0), (101.0, 5.0)] * 3
    rows = [reading(1, occupancy_rate=x, average_speed=y) for x, y in points]
    assert_same_rows(
        query("speed_occupancy_fit", readings=rows), [("r1", 12, 90.0, -1.0, 0.8)]
    )


def test_zone_spelling_variants(query):
    rows = [reading(1, zone_name=name) for name in ("Pré", "Pré", " pré", "Pre", None)]
    assert_same_rows(
        query("zone_spelling_variants", readings=rows),
        [("Pré", 2, "Pré", 30), (" pré", 1, "Pré", 30), ("Pre", 1, "Pre", 10)],
    )


def test_deduplicate_readings(query):
    rows = [
        reading(1),
        reading(1),
        jammed(2),
        *(reading(seq, sensor_id=None) for seq in (3, 3, 4)),
    ]
    deduplicated = query("deduplicate_readings", readings=rows).select(
        "seq", "average_speed", "copies"
    )
    assert_same_rows(deduplicated, [(2, 10.0, 3), (3, 60.0, 2), (4, 60.0, 1)])
