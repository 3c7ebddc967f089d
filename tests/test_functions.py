"""Tests for column expressions: the JSON wire format, timestamp strings and colour bands."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, struct, transform

from roadpulse.functions import bands, times, wire
from roadpulse.schema import READING_FIELDS
from tests.building import create_input_df, reading
from tests.comparing import assert_same_rows, collect_rows


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [result for (result,) in collect_rows(df.select(expression(col("value"))))]


def test_encode_decode_round_trip(spark):
    rows = [
        reading(1, road_id='a "b" \\ \n\t\x01 →', zone_name="Pré ", sensor_id=""),
        reading(2, vehicle_count=-(2**31), average_speed=1e-7, occupancy_rate=1e21),
        reading(3) | dict.fromkeys(READING_FIELDS),
        reading(4, average_speed=-math.inf, road_id='"averageSpeed":"Infinity"'),
    ]
    readings_df = create_input_df(spark, rows).select(*READING_FIELDS)
    decoded_df = readings_df.select(
        wire.decode_reading(wire.encode_reading()).alias("reading")
    )
    assert_same_rows(decoded_df.select("reading.*"), readings_df)


def test_decode_reading_requires_exactly_one_well_typed_object(spark):
    # Synthetic payloads, deliberately malformed.
    payloads = [
        None,
        "",
        "null",
        "{oops",
        "{} {}",
        "{},{}",
        "{}}",
        "{}]",
        "[{}]",
        "{'zone':'a'}",
        '{"zone":"a",}',
        '{"averageSpeed":NaN}',
        '{"averageSpeed":"nan"}',
        '{"averageSpeed":"null"}',
        '{"averageSpeed":""}',
        '{"vehicleCount":"NaN"}',
        '{"vehicleCount":1e2}',
        '{"vehicleCount":01}',
        '{"zone":"a","vehicleCount":5}],"x":[1',
        '{"zone":"a"}],"closed":true} junk',
        '{"zone":"a"},{"zone":"b"}]} junk',
        '{}],"items":[{},{"zone":"a"}',
    ]
    assert evaluate(spark, wire.decode_reading, payloads) == [None] * len(payloads)


def test_decode_array_rejects_trailing_content(spark):
    # Synthetic file contents, deliberately malformed.
    payloads = [
        '[{"zone":"a"}],"count":1',
        '[{"zone":"a"}],[{}]]}',
        '[17],["0"]]}',
        "[][]",
        "[1],[2]",
    ]
    assert evaluate(spark, wire.decode_array, payloads) == [None] * len(payloads)


def test_nan_field_does_not_affect_parsing_of_other_numbers(spark):
    numbers = ["1e999", "-1e999", "0.1", "12345678901234567890123", "5e-324"]
    payloads = [
        f'{{"averageSpeed":{s},"occupancyRate":{n}}}'
        for s in ("1", '"NaN"')
        for n in numbers
    ]
    decoded = evaluate(spark, wire.decode_reading, payloads)
    assert [row["occupancy_rate"] for row in decoded] == list(map(float, numbers)) * 2


def test_nan_decodes_to_null_regardless_of_json_representation(spark):
    payloads = [
        '{"averageSpeed":"NaN","occupancyRate":7}',
        ' { "occupancyRate" : 0.7e1 , "average\\u0053peed" : "\\u004eaN" } ',
        '{"AverageSpeed":50,"corrupt":"x","closed":false,"occupancyRate":7.0}',
    ]
    for decoded in evaluate(spark, wire.decode_reading, payloads):
        assert (decoded["average_speed"], decoded["occupancy_rate"]) == (None, 7.0)


def test_decode_array_preserves_rejected_text_and_decodes_valid_elements(spark):
    # Synthetic array elements, all but one deliberately invalid.
    elements = [
        '{"vehicleCount":"37"}',
        '{"vehicleCount":1}',
        "null",
        '"{}"',
        '"[x]"',
        "[1]",
    ]
    (decoded,) = evaluate(spark, wire.decode_array, [f"[{','.join(elements)}]"])
    assert [element["rejected_text"] for element in decoded] == [
        elements[0],
        None,
        *elements[2:],
    ]
    assert decoded[1]["reading"]["vehicle_count"] == 1


def test_decode_array_handles_very_large_field(spark):
    def decode_zone_lengths(size):
        payload = concat(
            lit('[{"zone":"'), repeat(lit("x"), size), lit('"},{"zone":"a"}]')
        )
        return transform(
            wire.decode_array(payload), lambda item: length(item.reading.zone_name)
        )

    assert evaluate(spark, decode_zone_lengths, [21_000_000], "int") == [
        [21_000_000, 1]
    ]


def test_parse_event_time_truncates_to_microseconds(spark):
    timestamps = [
        "2026-03-08T02:30:00.123456789",
        "2026-12-31T23:59:59.9999999",
        "2026-02-29T00:00:00",
    ]
    assert evaluate(spark, times.parse_event_time, timestamps) == [
        datetime(2026, 3, 8, 2, 30, 0, 123456),
        datetime(2026, 12, 31, 23, 59, 59, 999999),
        None,
    ]


def test_parse_event_time_converts_from_source_time_zone(spark):
    timestamps = ["2026-01-05T08:00:00", "2026-07-05T08:00:00.5"]
    parsed = evaluate(
        spark, lambda text: times.parse_event_time(text, "Europe/Paris"), timestamps
    )
    assert parsed == [datetime(2026, 1, 5, 7), datetime(2026, 7, 5, 6, 0, 0, 500000)]


def test_timestamps_round_trip_across_session_dst_transition(spark):
    timestamps = [
        "2026-03-08T02:30:00",
        "2026-03-08T05:30:10.05",
        "1969-12-31T23:59:59.999999",
    ]
    formatted = evaluate(
        spark,
        lambda text: times.format_utc_timestamp(times.parse_event_time(text)),
        timestamps,
    )
    assert formatted == timestamps


def test_utc_date_and_hour_before_epoch(spark):
    def extract_date_and_hour(text):
        event_ts = times.parse_event_time(text)
        return struct(
            times.utc_date(event_ts).alias("date"),
            times.utc_hour(event_ts).alias("hour"),
        )

    actual = evaluate(spark, extract_date_and_hour, ["1969-12-31T23:59:59.5"])
    assert actual == [{"date": date(1969, 12, 31), "hour": 23}]


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (bands.VEHICLE_BANDS, {49: "green", 50: "yellow", 79: "yellow", 80: "red"}),
        (bands.SPEED_BANDS, {-1: "red", 30: "yellow", 49: "yellow", 50: "green"}),
        (
            bands.OCCUPANCY_BANDS,
            {49: "green", 50: "yellow", 70: "orange", 85: "red", None: None},
        ),
        (bands.TOP_ROAD_BANDS, {29: "green", 30: "yellow", 70: "red"}),
        (bands.STATUS_LABELS, {0: "Fluide", 1: "Modéré", 2: "Modéré"}),
        (bands.STATUS_LABELS, {3: "Critique", 5000: "Critique"}),
    ],
)
def test_band_lower_bounds_are_inclusive(spark, scale, expected):
    assert evaluate(spark, lambda _: scale.of("value"), expected, "int") == list(
        expected.values()
    )
