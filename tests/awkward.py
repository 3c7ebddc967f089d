"""Random input tables with a high rate of nulls, ties, duplicates and boundary values.

All data here, including the malformed JSON, is synthetic.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from roadpulse.functions.wire import WIRE_FIELDS

# Late on a Saturday, just before the North American daylight saving time transition.
_START_TIME = datetime(2026, 3, 7, 22)

_SENSORS = ["s1", "s2", "s3", "S1", "r1", "", None]
_ROADS = ["r1", "r1", "r2", "r3", 'r "4" \\ →', "\U0001f6a7", "ｒ", "", None]
_ROAD_TYPES = ["street", "street", "quay", "", None]
_ZONES = ["Pré", "Pré", "Pré", "PRÉ ", "Pre", "port", "", None]
_COUNTS = [0, 1, 29, 30, 49, 50, 69, 70, 79, 80, -1, 2**31 - 1, None]
_SPEEDS = [
    5.0,
    5.0,
    12.5,
    29.9,
    30.0,
    49.9,
    50.0,
    90.0,
    0.0,
    -1.0,
    math.nan,
    -math.inf,
    None,
]
_OCCUPANCIES = [
    0.0,
    50.0,
    50.1,
    70.0,
    85.0,
    99.5,
    100.0,
    127.0,
    -1.0,
    math.nan,
    math.inf,
    None,
]
_STEP_SECONDS = [
    0,
    0,
    0.000001,
    0.999999,
    1,
    2,
    2,
    60,
    299,
    300,
    300,
    900,
    900,
    1800,
    1801,
    7200,
]
_DELAY_SECONDS = [0, 0, 1, -90, 600, 900, 901, 90_000]
_INVALID_TIMES = [
    None,
    "",
    "2026",
    "2026-02-30T08:00:00",
    "2026-03-07T24:00:00",
    "2026-03-07T23:59:60",
    "2026-03-07 22:00:00",
    "2026-03-07T22:00:00Z",
    "2026-03-07T22:00:00.",
    "2026-03-07T22:00:00\n",
    "2026-03-07T22:00:00.1234567890",
]
_INVALID_READING_PAYLOADS = [
    "null",
    "17",
    "[]",
    '"text"',
    json.dumps('{"vehicleCount":1}'),
    '[{"vehicleCount":1}]',
    '{"vehicleCount":"37"}',
    '{"vehicleCount":41.0}',
    '{"vehicleCount":2147483648}',
    '{"averageSpeed":"Infinity"}',
    '{"averageSpeed":"12"}',
    '{"occupancyRate":true}',
]
_UNKNOWN_FIELDS = [
    {"lane": 2},
    {"battery": 70},
    {"battery": 70.5},
    {"serial": 2**64},
    {"owner": None},
    {"Zone": True},
    {"gps": {"zone": 1}},
    {"loops": [1, "a"]},
    {"note": '"},{"zone":['},
]
_METRICS = ["traffic_speed", "traffic_occupancy", "traffic_vehicles"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    payloads = [_serialize_reading(rng, row) for row in rng.choices(readings, k=150)]
    return {
        "readings": readings,
        "sensor_measures": _generate_measurements(rng, readings[:120]),
        "topic_messages": _generate_messages(rng, payloads),
        "offset_commits": _generate_offset_commits(rng),
        "raw_files": _files(rng, payloads),
        "gauge_samples": _generate_gauge_samples(rng),
        "road_links": _generate_road_links(rng),
        "incident_reports": _generate_reports(rng),
    }


def _generate_labels(rng: Random) -> dict:
    return {
        "road_id": rng.choice(_ROADS),
        "road_type": rng.choice(_ROAD_TYPES),
        "zone_name": rng.choice(_ZONES),
    }


def _generate_measures(rng: Random) -> dict:
    return {
        "vehicle_count": rng.choice(_COUNTS),
        "average_speed": rng.choice(_SPEEDS),
        "occupancy_rate": rng.choice(_OCCUPANCIES),
    }


def _generate_readings(rng: Random) -> list[dict]:
    """Generate sensor readings whose labels and measures tend to repeat for a few rows."""
    rows = []
    for sensor in _SENSORS:
        row = {"sensor_id": sensor} | _generate_labels(rng) | _generate_measures(rng)
        for days in (0, 1, 7):
            time = _START_TIME + timedelta(days=days)
            for _ in range(50):
                time += timedelta(seconds=rng.choice(_STEP_SECONDS))
                row = row | (_generate_labels(rng) if rng.random() < 0.2 else {})
                row |= _generate_measures(rng) if rng.random() < 0.5 else {}
                iso_time = time.isoformat() + (
                    rng.choice(["", "999"]) if time.microsecond else ""
                )
                row["event_time"] = (
                    iso_time if rng.random() < 0.95 else rng.choice(_INVALID_TIMES)
                )
                row["received_at"] = time + timedelta(
                    seconds=rng.choice(_DELAY_SECONDS)
                )
                rows.append(row)
    rows += _generate_concurrent_congestion(rng)
    rows.sort(key=lambda row: row["received_at"])
    rows = [row | {"seq": 3 * index - 100} for index, row in enumerate(rows)]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def _generate_concurrent_congestion(rng: Random) -> list[dict]:
    """Generate congested readings for many roads in two zones within a few hours."""
    times = [
        _START_TIME + timedelta(days=2, minutes=5 * rng.randrange(48))
        for _ in range(120)
    ]
    congested = {
        "sensor_id": "s4",
        "vehicle_count": 90,
        "average_speed": 8.0,
        "occupancy_rate": 95.0,
    }
    return [
        _generate_labels(rng)
        | congested
        | {"zone_name": rng.choice(["port", ""]), "event_time": time.isoformat()}
        | {"received_at": time}
        for time in times
    ]


def _generate_measurements(rng: Random, readings: list[dict]) -> list[dict]:
    return [
        row
        | {
            "measure_id": 7 * index,
            "speed_kmh": rng.choice([0, 30, -1, 32767, None]),
            "occupancy_pct": rng.choice([0, 51, 127, None]),
            "measured_at": row["received_at"] if index % 20 else None,
        }
        for index, row in enumerate(readings)
    ]


def _serialize_reading(rng: Random, row: dict) -> str:
    if rng.random() < 0.15:
        return rng.choice(_INVALID_READING_PAYLOADS)
    fields = {
        field: row[column]
        for field, column in WIRE_FIELDS.items()
        if rng.random() < 0.95
    }
    for field, value in fields.items():
        if isinstance(value, float) and not math.isfinite(value):
            fields[field] = "NaN"
    items = list((fields | rng.choice(_UNKNOWN_FIELDS)).items())
    rng.shuffle(items)
    return json.dumps(dict(items), ensure_ascii=rng.random() < 0.5)


def _generate_messages(rng: Random, payloads: list[str]) -> list[dict]:
    malformed_payloads = [None, "", " ", payloads[0][:-1], f"{payloads[1]} x"]
    return [
        {
            "partition_id": rng.choice([0, 0, 1, 5]),
            "msg_offset": 100 * index,
            "msg_key": rng.choice(_SENSORS),
            "payload": rng.choice(payloads + malformed_payloads),
            "appended_at": _START_TIME
            + timedelta(seconds=index * rng.choice([99.5, 100])),
        }
        for index in range(250)
    ]


def _generate_offset_commits(rng: Random) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "group_name": rng.choice(
                ["raw-lander", "raw-lander", "Raw-Lander", "audit"]
            ),
            "partition_id": rng.choice([0, 1, 9]),
            "next_offset": rng.choice([-5, 4096, 8200, 12_250, 24_900, 99_999]),
            "committed_at": _START_TIME + timedelta(minutes=rng.randrange(3)),
        }
        for commit_id in range(20)
    ]


def _files(rng: Random, payloads: list[str]) -> list[dict]:
    arrays = [
        f"[{', '.join(rng.choices(payloads, k=rng.randint(1, 6)))}]" for _ in range(50)
    ]
    contents = [
        *arrays,
        arrays[0],
        arrays[1][:-9],
        f"{arrays[2]}]",
        "",
        "[]",
        "null",
        "{}",
    ]
    return [
        {
            "file_name": f"file-{index}.json",
            "file_text": text,
            "written_at": _START_TIME + timedelta(minutes=30 * rng.randrange(8)),
        }
        for index, text in enumerate(contents)
    ]


def _generate_gauge_samples(rng: Random) -> list[dict]:
    """Generate mostly congested series, with scrape intervals chosen to hit boundary cases."""
    scrape_times = [_START_TIME + timedelta(minutes=110)]
    for gap_seconds in rng.choices(
        [2, 10, 11, 298, 300], weights=[40, 50, 2, 2, 1], k=90
    ):
        scrape_times.append(scrape_times[-1] + timedelta(seconds=gap_seconds))
    rows_by_key = {}
    for _ in range(12):
        series = _generate_labels(rng) | {"exporter": rng.choice(["a", "b"])}
        noise_rate = rng.choice([0.02, 0.5])
        for sample_ts in scrape_times[rng.randrange(20) : rng.choice([30, None, None])]:
            baseline = zip(_METRICS, [10.0, 90.0, 80.0], strict=True)
            for metric, value in [
                *baseline,
                *([("up", 1.0)] if rng.random() < 0.1 else []),
            ]:
                if rng.random() < noise_rate:
                    value = rng.choice(_SPEEDS + _OCCUPANCIES)
                if rng.random() > noise_rate:
                    key = series | {"sample_ts": sample_ts, "metric_name": metric}
                    rows_by_key[tuple(key.values())] = key | {"sample_value": value}
    return rng.sample(list(rows_by_key.values()), len(rows_by_key))


def _generate_road_links(rng: Random) -> list[dict]:
    """Generate a road graph with cycles, self-loops, duplicate edges and roads without sensors."""
    roads = [*_ROADS, "unmeasured", "also unmeasured"]
    return [
        {
            "link_id": link_id,
            "from_road": rng.choice(roads),
            "to_road": rng.choice([*roads, "dead end"]),
            "length_m": rng.choice([100, 100, 250, 4000, 2**31 - 1, 0, -5, None]),
        }
        for link_id in range(45)
    ]


def _generate_reports(rng: Random) -> list[dict]:
    start_times = [
        _START_TIME
        + timedelta(days=rng.choice([0, 2, 2, 30]), minutes=5 * rng.randrange(48))
        for _ in range(60)
    ]
    return [
        {
            "report_id": report_id,
            "road_id": rng.choice([*_ROADS, "unmeasured"]),
            "opened_at": start_time if report_id % 17 else None,
            "closed_at": start_time
            + timedelta(seconds=rng.choice([-60, 0, 1, 900, 3600, 10**9])),
        }
        for report_id, start_time in enumerate(start_times)
    ]
