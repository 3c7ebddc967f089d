"""Reading columns, grouping keys and input table schemas."""

LABEL_COLUMNS = ("sensor_id", "road_id", "road_type", "zone_name")
MEASURE_COLUMNS = ("vehicle_count", "average_speed", "occupancy_rate")
READING_FIELDS = (*LABEL_COLUMNS, *MEASURE_COLUMNS, "event_time")

# Identifies a dashboard time series, shared by all sensors that report these labels.
SERIES_KEYS = ("road_id", "zone_name", "road_type")
# Identifies a placement (one sensor at one location), the grain at which latest values are kept.
PLACEMENT_KEYS = ("sensor_id", "road_id", "zone_name")
# Scraped series are also keyed by the exporter process.
GAUGE_SERIES_KEYS = ("exporter", *SERIES_KEYS)

TIME_ORDER = ("event_ts", "seq")
POSITION_COLUMNS = ("partition_id", "msg_offset")

# Metric names used to export the three measures as gauges.
SPEED_METRIC = "traffic_speed"
OCCUPANCY_METRIC = "traffic_occupancy"
VEHICLES_METRIC = "traffic_vehicles"
MEASURE_METRICS = {
    "average_speed": SPEED_METRIC,
    "occupancy_rate": OCCUPANCY_METRIC,
    "vehicle_count": VEHICLES_METRIC,
}

_LABELS_SCHEMA = "sensor_id string, road_id string, road_type string, zone_name string"

POSITION_SCHEMA = "partition_id bigint, msg_offset bigint"
READING_SCHEMA = (
    f"{_LABELS_SCHEMA}, vehicle_count int, average_speed double, occupancy_rate double, "
    "event_time string"
)

TABLE_SCHEMAS = {
    "readings": f"seq bigint, {READING_SCHEMA}, received_at timestamp",
    "sensor_measures": (
        f"measure_id bigint, {_LABELS_SCHEMA}, vehicle_count int, speed_kmh smallint, "
        "occupancy_pct smallint, measured_at timestamp"
    ),
    "topic_messages": f"{POSITION_SCHEMA}, msg_key string, payload string, appended_at timestamp",
    "offset_commits": (
        "commit_id bigint, group_name string, partition_id bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "raw_files": "file_name string, file_text string, written_at timestamp",
    "gauge_samples": (
        "sample_ts timestamp, metric_name string, exporter string, road_id string, "
        "zone_name string, road_type string, sample_value double"
    ),
    "road_links": "link_id bigint, from_road string, to_road string, length_m int",
    "incident_reports": (
        "report_id bigint, road_id string, opened_at timestamp, closed_at timestamp"
    ),
}
