"""Check traffic queues and travel times on small road networks against hand-computed results."""

from roadpulse.operators import impact, routes
from tests.building import at, create_input_df, jammed, reading
from tests.comparing import assert_same_rows


def links(spark, **lengths):
    """Build a road links DataFrame, where ``ab=100`` is a 100 m link from road a to road b."""
    rows = [
        {
            "link_id": link_id,
            "from_road": endpoints[0],
            "to_road": endpoints[1],
            "length_m": length,
        }
        for link_id, (endpoints, length) in enumerate(lengths.items())
    ]
    return create_input_df(spark, rows, "road_links")


def test_cycle_shares_queue_and_is_not_a_bottleneck_if_it_has_an_exit(
    spark, either_grouping
):
    links_df = links(spark, ab=1, ba=1, bc=1, cd=1, dc=1, be=1, ef=1, fg=1)
    rows = [jammed(0, road_id=road) for road in "abcdeg"] + [
        jammed(1, at(minutes=15), road_id="e")
    ]
    assert_same_rows(
        routes.rank_bottlenecks(create_input_df(spark, rows), links_df),
        [("c", 1, 1, 4, 4), ("d", 2, 1, 4, 4), ("e", 3, 2, 4, 3), ("g", 4, 1, 1, 1)],
    )


def test_fastest_route_varies_by_hour(spark):
    links_df = links(spark, az=1000, ab=100, bc=100, cz=100, zy=100, xz=0)
    speeds = [("a", 0, 36), ("b", 0, 36), ("a", 1, 36), ("b", 1, 1), ("c", 1, 36)]
    rows = [
        reading(0, at(hours=hour), road_id=r, average_speed=speed)
        for r, hour, speed in speeds
    ]
    times_df = routes.travel_times(
        create_input_df(spark, rows), links_df, destination="z"
    )
    expected = {
        "a": (30, 100),
        "b": (20, 370),
        "c": (10, 10),
        "z": (0, 0),
        "y": (None, None),
    }
    assert_same_rows(
        times_df.withColumn("travel_seconds", times_df.travel_seconds.cast("int")),
        [
            (road, 8 + hour_offset, seconds)
            for road, hourly_times in expected.items()
            for hour_offset, seconds in enumerate(hourly_times)
        ],
    )


def test_incident_queue_stops_at_first_uncongested_road(spark):
    def make_reading(road, minute, speed):
        return jammed(minute, at(minutes=minute), road_id=road, average_speed=speed)

    incident_road_rows = [
        make_reading("a", *pair)
        for pair in [
            (-61, 9),
            (-60, 80),
            (-1, 60),
            (-1, 60),
            (0, 4),
            (20, 29),
            (700, 30),
        ]
    ]
    other_road_rows = [
        make_reading("b", 0, 5),
        make_reading("c", 19, 5),
        make_reading("d", 20, 5),
        make_reading("e", 5, 5),
        make_reading("f", 5, 5),
    ]
    report = {
        "report_id": 1,
        "road_id": "a",
        "opened_at": at(),
        "closed_at": at(minutes=20),
    }
    reports = [
        report,
        report | {"report_id": 2, "road_id": "x"},
        report | {"report_id": 3, "closed_at": at()},
    ]
    result = impact.incident_impact(
        create_input_df(spark, reports, "incident_reports"),
        create_input_df(spark, incident_road_rows + other_road_rows),
        links(spark, ba=1, cb=1, ac=1, dc=1, ed=1, af=1),
    )
    assert_same_rows(
        result, [(1, "a", 70.0, 4.0, 2, at(minutes=700)), (2, "x", None, None, 0, None)]
    )
