"""Tests for model accuracy on a held-out day and for data leakage from that day."""

import math
from collections import defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    left,
    lit,
    pmod,
    when,
    xxhash64,
)

from roadpulse.functions.times import QUARTER_HOUR, slot_index
from roadpulse.jobs import learning
from roadpulse.models import (
    congestion_outlook,
    incidents,
    speed_estimates,
    volume_forecast,
)
from roadpulse.models.road_profiles import cluster_roads
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.schema import MEASURE_COLUMNS
from roadpulse.sources.published import read_published
from roadpulse.sources.tables import read_table
from tests.building import at, create_input_df, jammed, reading
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_table(spark, sample_dir, "readings")


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "readings")


@pytest.fixture(scope="module")
def last_date(sample):
    return (
        filter_timed_readings(sample).agg(F.max(left("event_time", lit(10)))).first()[0]
    )


def override_columns_where(readings, condition, **values):
    return readings.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def override_columns_since(readings, start_time, **values):
    return override_columns_where(readings, col("event_time") >= start_time, **values)


class TestVolumeForecast:
    def test_outperforms_baseline(self, spark, sample, tmp_path):
        test_rows = (
            learning.publish_volume_forecast(sample, str(tmp_path)).dropna().collect()
        )
        mae = fmean(abs(row.forecast - row.actual) for row in test_rows)
        baseline_mae = fmean(abs(row.baseline - row.actual) for row in test_rows)
        assert mae < 0.6 * baseline_mae
        report = read_published(spark, f"{tmp_path}/volume_forecast_quality")
        assert_same_rows(report, [(len(test_rows), mae, baseline_mae)])

    def test_no_leakage_from_holdout_day(self, sample, last_date):
        perturbed = override_columns_since(sample, last_date, vehicle_count=999)
        assert_same_rows(
            volume_forecast.forecast_last_day(perturbed).drop("actual"),
            volume_forecast.forecast_last_day(sample).drop("actual"),
        )

    def test_forecasts_24_hours_for_each_zone_with_history(self, spark):
        rows = [
            reading(1, vehicle_count=-4),
            reading(2, at(hours=1), vehicle_count=-8),
            reading(3, at(days=1), vehicle_count=7),
            reading(4, at(days=1), zone_name="new"),
            reading(5, at(days=2), vehicle_count=None),
        ]
        expected = [
            ("north", at(hours=16 + hour), 7 if hour == 8 else None, -6.0, 0.0)
            for hour in range(24)
        ]
        assert_same_rows(
            volume_forecast.forecast_last_day(create_input_df(spark, rows)), expected
        )

    def test_edge_cases_produce_finite_forecasts(self, awkward):
        forecasts = volume_forecast.forecast_last_day(awkward).collect()
        assert forecasts
        assert all(0 <= row.forecast < math.inf for row in forecasts)


class TestCongestionOutlook:
    def test_congested_hours_rank_higher(self, spark, sample, tmp_path):
        predictions = learning.publish_congestion_outlook(
            sample, str(tmp_path)
        ).collect()
        positive_scores = np.array(
            [row.probability for row in predictions if row.congested]
        )
        negative_scores = np.array(
            [row.probability for row in predictions if not row.congested]
        )
        auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert auc > 0.9
        report = read_published(spark, f"{tmp_path}/congestion_outlook_quality")
        assert_same_rows(report, [(len(predictions), len(positive_scores), float(auc))])

    def test_predicts_each_hour_from_earlier_readings_only(self, sample, last_date):
        perturbed = override_columns_since(
            sample, f"{last_date}T08", average_speed=3.0, occupancy_rate=99.0
        )
        up_to_cutoff = col("hour_ts") <= lit(f"{last_date}T08:00:00Z").cast("timestamp")
        assert_same_rows(
            congestion_outlook.predict_last_day(perturbed)
            .filter(up_to_cutoff)
            .drop("congested"),
            congestion_outlook.predict_last_day(sample)
            .filter(up_to_cutoff)
            .drop("congested"),
        )

    @pytest.mark.parametrize(
        "past", [[], [reading(1)], [jammed(1)], [jammed(1), reading(2, at(hours=1))]]
    )
    def test_sparse_history_produces_valid_probabilities(self, spark, past):
        readings = create_input_df(spark, [*past, jammed(9, at(days=1), road_id="new")])
        (prediction,) = congestion_outlook.predict_last_day(readings).collect()
        assert prediction.congested
        assert 0 <= prediction.probability <= 1

    def test_edge_cases_produce_valid_probabilities(self, awkward):
        predictions = congestion_outlook.predict_last_day(awkward).collect()
        assert predictions
        assert all(0 <= row.probability <= 1 for row in predictions)


class TestSpeedEstimates:
    def test_outperforms_mean_speed_baseline(self, spark, sample, tmp_path):
        estimates = learning.publish_speed_estimates(sample, str(tmp_path)).collect()
        test_rows = [row for row in estimates if row.known_speed is not None]
        mean_speed = fmean(row.known_speed for row in test_rows)
        mae = fmean(abs(row.estimated_speed - row.known_speed) for row in test_rows)
        assert mae < 0.3 * fmean(abs(mean_speed - row.known_speed) for row in test_rows)
        report = read_published(spark, f"{tmp_path}/speed_estimates_quality")
        assert_same_rows(
            report, [(len(test_rows), mae, len(estimates) - len(test_rows))]
        )

    def test_no_leakage_from_holdout_day(self, sample, last_date):
        perturbed = override_columns_since(sample, last_date, average_speed=1.0)
        assert_same_rows(
            speed_estimates.estimate_speeds(perturbed).drop("known_speed"),
            speed_estimates.estimate_speeds(sample).drop("known_speed"),
        )

    def test_handles_unseen_categories_and_null_features(self, spark):
        overrides = {
            "road_id": None,
            "road_type": "new",
            "vehicle_count": None,
            "occupancy_rate": None,
        }
        rows = [
            reading(1),
            *[reading(2, average_speed=-1.0)] * 2,
            reading(3, at(days=1), **overrides),
        ]
        estimates = speed_estimates.estimate_speeds(create_input_df(spark, rows))
        assert_same_rows(estimates, [(2, None, 60.0), (3, 60.0, 60.0)])

    def test_estimate_is_null_without_training_data(self, spark):
        estimates = speed_estimates.estimate_speeds(
            create_input_df(spark, [reading(1)])
        )
        assert_same_rows(estimates, [(1, 60.0, None)])

    def test_edge_cases_produce_finite_estimates(self, awkward):
        estimates = speed_estimates.estimate_speeds(awkward).collect()
        assert estimates
        assert all(0 <= row.estimated_speed < math.inf for row in estimates)


class TestRoadClusters:
    @staticmethod
    def profiles_of(readings):
        counts = defaultdict(lambda: [[] for _ in range(24)])
        valid_readings = filter_timed_readings(readings).filter(
            "road_id IS NOT NULL AND vehicle_count >= 0"
        )
        for road, event_ts, count in collect_rows(
            valid_readings.select("road_id", "event_ts", "vehicle_count")
        ):
            counts[road][event_ts.hour].append(count)
        means = {
            road: np.array([fmean(values or [0]) for values in hourly])
            for road, hourly in counts.items()
        }
        return {
            road: hourly / hourly.sum()
            for road, hourly in means.items()
            if hourly.sum()
        }

    @pytest.mark.parametrize("data", ["sample", "awkward"])
    def test_assigns_each_road_to_nearest_centroid(
        self, spark, request, tmp_path, data
    ):
        readings = request.getfixturevalue(data)
        profiles = self.profiles_of(readings)
        roads = sorted(
            learning.publish_road_clusters(readings, str(tmp_path)).collect()
        )
        assert [row.road_id for row in roads] == sorted(profiles)
        assert list(dict.fromkeys(row.cluster_no for row in roads)) == [0, 1, 2, 3]

        clusters = [
            [row.road_id for row in roads if row.cluster_no == n] for n in range(4)
        ]
        centroids = np.array(
            [
                np.mean([profiles[road] for road in cluster], axis=0)
                for cluster in clusters
            ]
        )
        for row in roads:
            distances = np.linalg.norm(centroids - profiles[row.road_id], axis=1)
            assert row.distance == pytest.approx(distances[row.cluster_no], abs=1e-9)
            assert row.distance <= distances.min() + 0.001

        published = read_published(spark, f"{tmp_path}/cluster_profiles").drop(
            "n_roads"
        )
        assert_same_rows(
            published,
            [(*index, float(share)) for index, share in np.ndenumerate(centroids)],
        )

    def test_partitioning_does_not_change_the_clusters(self, sample):
        assert_same_rows(
            cluster_roads(sample.repartition(5)).roads, cluster_roads(sample).roads
        )

    @pytest.mark.parametrize(
        ("hours", "expected"),
        [([0, 0, 0], [0, 0, 0]), ([0, 1, 0, 2, -1], [0, 1, 0, 2, 3])],
    )
    def test_separates_distinct_profiles_peaking_in_same_period(
        self, spark, hours, expected
    ):
        rows = [
            reading(n, at(hours=hour), road_id=f"r{n}") for n, hour in enumerate(hours)
        ]
        roads = sorted(cluster_roads(create_input_df(spark, rows)).roads.collect())
        assert [row.cluster_no for row in roads] == expected


def test_distinguishes_incidents_from_rush_hours_and_sensor_faults(
    spark, either_grouping
):
    # Sensor ID -> (road, jam days, jam minutes), with times as offsets from the start.
    sensors = {
        "daily": ("rush", range(4), range(0, 60)),
        "first": ("crash", [2], range(120, 180)),
        "second": ("tailback", [2], range(135, 180)),
        "later": ("other crash", [3], range(135, 180)),
        "frozen": ("broken", [1], range(120, 180)),
        "liar": ("disputed", [1], range(120, 180)),
        "witness": ("disputed", [], []),
        "once": ("blip", [1], range(120, 135)),
    }
    rng, rows = Random(5), []
    for sensor, (road, jam_days, jam_minutes) in sensors.items():
        for day, minute in (
            (day, minute) for day in range(4) for minute in range(0, 240, 5)
        ):
            is_jam = day in jam_days and minute in jam_minutes
            row = (jammed if is_jam else reading)(
                len(rows), at(days=day, minutes=minute)
            )
            noise = 0 if is_jam and sensor == "frozen" else rng.random()
            speed = row["average_speed"] + noise
            rows.append(
                row | {"sensor_id": sensor, "road_id": road, "average_speed": speed}
            )

    jams = incidents.classify_jams(create_input_df(spark, rows))
    assert_same_rows(
        jams.select("road_id", "cause", "origin_road", "origin_at"),
        [
            *[("rush", "recurring", None, None)] * 4,
            ("crash", "incident", "crash", at(days=2, minutes=120)),
            ("tailback", "incident", "crash", at(days=2, minutes=120)),
            ("other crash", "incident", "other crash", at(days=3, minutes=135)),
            ("broken", "sensor_fault", None, None),
            ("disputed", "sensor_fault", None, None),
            ("blip", "unexplained", None, None),
        ],
    )


def test_classifies_standstills_busy_roads_and_cascading_incidents(spark):
    standstill = (0, 0.0, 100.0)
    slow_traffic = (4, 3.0, 92.0)
    # Sensor ID -> (road, zone, baseline occupancy, measures during the jam, onset minute).
    sensors = {
        **{f"blocked {n}": ("blocked", "z1", 20, standstill, 60) for n in range(3)},
        "lone": ("broken", "z2", 20, standstill, 60),
        "busy": ("always busy", "z3", 40, slow_traffic, 60),
        **{
            road: (road, "z4", 20, slow_traffic, 60 + 15 * n)
            for n, road in enumerate("ABC")
        },
        None: ("unlabelled", None, 20, slow_traffic, 60),
    }
    rng, rows = Random(6), []
    for sensor, (
        road,
        zone,
        baseline_occupancy,
        jam_measures,
        onset,
    ) in sensors.items():
        for day, minute in (
            (day, minute) for day in range(4) for minute in range(0, 240, 5)
        ):
            measures = (
                jam_measures
                if day == 2 and onset <= minute < onset + 60
                else (20, 60, baseline_occupancy)
            )
            if measures != standstill:
                measures = (measures[0], measures[1] + rng.random(), measures[2])
            labels = {"sensor_id": sensor, "road_id": road, "zone_name": zone}
            row = reading(len(rows), at(days=day, minutes=minute), **labels)
            rows.append(row | dict(zip(MEASURE_COLUMNS, measures, strict=True)))

    assert_same_rows(
        incidents.classify_jams(create_input_df(spark, rows)).select(
            "road_id", "cause", "origin_road"
        ),
        [
            *[
                (road, "incident", road)
                for road in ("blocked", "always busy", "unlabelled")
            ],
            *[(road, "incident", "A") for road in "ABC"],
            ("broken", "sensor_fault", None),
        ],
    )


def test_daily_rush_hour_variation_causes_few_false_positives(spark):
    rng, rows = Random(7), []
    for road in range(40):
        peak_minute = rng.uniform(90, 270)
        peak_load = rng.uniform(40, 90)
        for day in range(5):
            centre = rng.gauss(peak_minute, 15)
            amplitude = peak_load * rng.uniform(0.8, 1.1)
            for minute in range(0, 360, 5):
                load = amplitude * math.exp(
                    -(((minute - centre) / 50) ** 2)
                ) + rng.uniform(5, 15)
                measures = {
                    "occupancy_rate": min(load, 100),
                    "average_speed": max(80 - load, 3),
                }
                labels = {"sensor_id": f"s{road}", "road_id": f"r{road}"}
                rows.append(
                    reading(
                        len(rows), at(days=day, minutes=minute), **labels, **measures
                    )
                )
    causes = [
        row.cause
        for row in incidents.classify_jams(create_input_df(spark, rows)).collect()
    ]
    assert causes.count("incident") <= 0.02 * len(causes)
    assert causes.count("recurring") > 120


def test_detects_blockages_injected_into_sample_data(sample):
    # Block each road for one hour on a Tuesday, choosing the hour by hashing the road ID.
    hour = pmod(xxhash64("road_id"), lit(24))
    is_blocked = col("event_time").startswith(format_string("2026-03-31T%02d", hour))
    noise = pmod("seq", lit(100)) / 100
    standstill = {"average_speed": 5 + noise, "occupancy_rate": 90 + noise}
    with_blockages = override_columns_where(sample, is_blocked, **standstill)

    quarter_hour_count = count_distinct(slot_index("event_ts", QUARTER_HOUR)).alias(
        "quarters"
    )
    injected = filter_timed_readings(sample.filter(is_blocked).dropna()).groupBy(
        "road_id"
    )
    injected = injected.agg(F.max("event_ts").alias("at"), quarter_hour_count).filter(
        "quarters >= 2"
    )

    jams = injected.join(incidents.classify_jams(with_blockages), "road_id")
    causes = [
        row.cause for row in jams.filter("at BETWEEN started_at AND last_at").collect()
    ]
    assert len(causes) >= 0.95 * injected.count() > 20
    # A blockage during a road's daily standstill is indistinguishable from recurring congestion.
    assert causes.count("incident") >= 0.9 * len(causes)
