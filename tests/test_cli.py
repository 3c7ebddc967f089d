"""End-to-end tests that run CLI commands against local directories."""

import duckdb
import pytest

from roadpulse.cli import batch, main, streams
from roadpulse.plans.catalog import discover_queries
from roadpulse.sources.published import read_published
from roadpulse.sources.raw_zone import read_raw_files
from roadpulse.sources.tables import read_table
from roadpulse.streaming.running import read_log
from tests.building import at, jammed, make_measurement, reading, write_tables
from tests.comparing import assert_same_rows

# Smoke test cases for the remaining commands: command -> (options, expected output location).
COMMAND_LINES = {
    "end-to-end": (
        "--measurements {measurements} --out {out}",
        "analytics/traffic_zone_stats",
    ),
    "export-gauges": ("--readings {readings} --out {out}", "exported_gauges"),
    "downsample": ("--samples {samples} --out {out}", "gauge_minutes"),
    "land": ("--readings {readings} --raw {out}/raw --load monday", "raw"),
    "pack": (
        "--measurements {measurements} --raw {out}/raw --load past --size 3",
        "raw",
    ),
    "repair": ("--topic {topic} --commits {commits} --raw {out}/raw", "raw"),
    "evaluate-rules --rule mid:traffic_speed>=5,traffic_speed<30": (
        "--samples {samples} --out {out}",
        "passing_samples",
    ),
    "review-incidents": (
        "--reports {reports} --readings {readings} --links {links} --out {out}",
        "unusable_reports",
    ),
    "travel-times": (
        "--readings {readings} --links {links} --out {out} --destination r2",
        "travel_times",
    ),
    "upsert-sensors": ("--readings {readings} --out {out}", "sensor_state"),
    "restate-days": (
        "--readings {readings} --out {out} --load monday",
        "daily_zone_stats",
    ),
    "backfill-runs": ("--readings {readings} --out {out}", "zone_stats_history"),
    "screen": ("--readings {readings} --out {out}", "clean_readings"),
    "learn": ("--readings {readings} --out {out}", "road_clusters"),
    "query": ("--name road_speed --data {data} --out {out}", "road_speed"),
    "ingest-arrays": (
        "--topic {topic} --raw {out}/raw --job {out} --every once",
        "raw",
    ),
    "resume": ("--topic {topic} --commits {commits} --job {out} --every once", "log"),
    "drop-retries": ("--topic {topic} --job {out} --every once", "log"),
    "drop-retries --within 60": ("--topic {topic} --job {out} --every once", "log"),
    "keep-latest": ("--topic {topic} --job {out} --every once", "table"),
    "live-kpis": ("--readings {readings} --job {out} --every once", "table"),
    "zone-windows": ("--readings {readings} --job {out} --every once", "table"),
    "road-windows": ("--readings {readings} --job {out} --every once", "table"),
    "sessions": ("--readings {readings} --job {out} --every once", "table"),
    "join-gauges": ("--samples {samples} --job {out} --every once", "table"),
    "congestion-alerts": ("--topic {topic} --job {out} --every once", "log"),
    "slowdown-alerts": (
        "--samples {samples} --readings {readings} --job {out} --every once",
        "log",
    ),
    "band-alerts": ("--readings {readings} --job {out} --every once", "log"),
}


@pytest.fixture
def run(spark):
    return lambda command_line: main(command_line.split(), spark)


def test_pipeline_from_measurements_to_validated_report(spark, run, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, sensor_measures=[make_measurement(n) for n in range(4)]
    )
    path_options = f"--raw {data_dir}/raw --out {data_dir}/out"
    scheduled_run_command = (
        f"scheduled-run {path_options} --scheduled-at 2026-01-05T09:00 --retry-delay 0"
    )
    assert run(f"validate {path_options}") == 1
    assert run(scheduled_run_command) == 1

    for command_line in [
        f"publish --measurements {data_dir}/sensor_measures.parquet --topic {data_dir}/topic",
        f"ingest --topic {data_dir}/topic --raw {data_dir}/raw --job {data_dir}/ingest --every once --by-time",
        f"refresh {path_options}",
        f"validate {path_options}",
        scheduled_run_command,
        f"compact {path_options}",
        f"merge-files {path_options}",
        f"subscribe --topic {data_dir}/topic --job {data_dir}/decoded --every once",
        f"live-kpis --readings {data_dir}/decoded/log --job {data_dir}/live --every once",
        f"keep-road-speed --raw {data_dir}/raw --job {data_dir}/roads --every once",
    ]:
        assert run(command_line) == 0, command_line

    capsys.readouterr()
    run(f"show --table {data_dir}/out/traffic_zone_stats")
    assert "|north|4|40|20.0|" in capsys.readouterr().out.replace(" ", "")
    assert read_published(spark, f"{data_dir}/out/compacted_readings").count() == 1
    assert (
        read_published(spark, f"{data_dir}/out/running_zone_stats").first().n_readings
        == 4
    )
    assert_same_rows(
        read_published(spark, f"{data_dir}/roads/table"), [("r1", 60.0, 4)]
    )
    assert read_published(spark, f"{data_dir}/live/table").count() == 5

    run(f"superseded --table {data_dir}/out/traffic_zone_stats")
    (superseded_dir,) = capsys.readouterr().out.split()
    current_files = read_published(
        spark, f"{data_dir}/out/traffic_zone_stats"
    ).inputFiles()
    assert not any(superseded_dir in file for file in current_files)

    run(f"locate --table {data_dir}/out/traffic_zone_stats")
    (current_version_dir,) = capsys.readouterr().out.split()
    run(f"export --table {data_dir}/out/traffic_zone_stats --out {data_dir}/copied")
    run(f"export-zones --raw {data_dir}/raw --out {data_dir}/plain")
    for table_dir in (
        current_version_dir,
        f"{data_dir}/copied/traffic_zone_stats",
        f"{data_dir}/plain/traffic_zone_stats",
    ):
        assert duckdb.sql(
            f"SELECT total_vehicles FROM '{table_dir}/**/*.parquet'"
        ).fetchall() == [(40,)]
        assert_same_rows(
            spark.read.parquet(table_dir).select("total_vehicles"), [(40,)]
        )


def test_files_on_disk_give_same_results_as_raw_files_table(
    spark, run, sample_dir, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for index, row in enumerate(read_table(spark, sample_dir, "raw_files").collect()):
        text = (
            row.file_text.replace("[{", "[\n{\r\n", 1) if index % 2 else row.file_text
        )
        (raw_dir / row.file_name).write_bytes(text.encode())

    path_options = f"--raw {raw_dir} --out {tmp_path}"
    assert run(f"scheduled-run {path_options} --scheduled-at 2026-01-05T09:00") == 0
    assert run(f"validate {path_options}") == run(f"compact {path_options}") == 0
    assert run(f"keep-road-speed --raw {raw_dir} --job {tmp_path} --every once") == 0
    for table_name, query_name in {
        "run_reports": "scheduled_run_report",
        "traffic_zone_stats": "refresh_analytics",
        "table": "stream_raw_road_speed",
    }.items():
        expected_df = discover_queries()[query_name](spark, sample_dir)
        actual_df = read_published(spark, f"{tmp_path}/{table_name}")
        assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    compacted_by_date = read_published(spark, f"{tmp_path}/compacted_readings").groupBy(
        "event_date"
    )
    expected_df = discover_queries()["compact_raw_zone"](spark, sample_dir)
    assert_same_rows(
        compacted_by_date.count(), expected_df.select("event_date", "n_kept")
    )


@pytest.mark.parametrize(
    ("options", "congested"),
    [
        ("", 0),
        ("--as-of 2026-01-05T08:00:59", 1),
        ("--as-of 2026-01-05T09:00:59+01:00", 1),
        ("--as-of 2026-01-05T08:01", 0),
        ("--first-registered", 1),
    ],
)
def test_dashboard_options(spark, run, tmp_path, options, congested):
    data_dir = write_tables(
        tmp_path, readings=[jammed(1), reading(2, at(minutes=1), sensor_id="s2")]
    )
    run(f"dashboard --readings {data_dir}/readings.parquet --out {data_dir} {options}")
    panels_df = read_published(spark, f"{data_dir}/dashboard_panels")
    assert panels_df.filter("panel = 'congested'").first().kpi_value == congested
    assert_same_rows(
        read_published(spark, f"{data_dir}/top_roads"), [("r1", "street", "north", 10)]
    )


def test_published_table_can_be_read_by_downstream_job(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path, readings=[reading(1), reading(2, vehicle_count=-1)]
    )
    run(f"screen --readings {data_dir}/readings.parquet --out {data_dir}")
    run(f"upsert-sensors --readings {data_dir}/clean_readings --out {data_dir}")
    assert_same_rows(
        read_published(spark, f"{data_dir}/sensor_state").select("seq"), [(1,)]
    )


@pytest.mark.parametrize("command", COMMAND_LINES)
def test_command_writes_output(spark, run, awkward_dir, tmp_path, command):
    table_by_option = {
        "readings": "readings",
        "measurements": "sensor_measures",
        "samples": "gauge_samples",
        "commits": "offset_commits",
        "links": "road_links",
        "reports": "incident_reports",
    }
    paths = {
        option: f"{awkward_dir}/{name}.parquet"
        for option, name in table_by_option.items()
    }
    paths |= {"topic": f"{awkward_dir}/topic_*", "data": awkward_dir, "out": tmp_path}
    options, output = COMMAND_LINES[command]
    assert run(f"{command} {options.format(**paths)}") == 0

    if output == "log":
        output_df = read_log(spark, str(tmp_path))
    elif output == "raw":
        output_df = read_raw_files(spark, f"{tmp_path}/raw")
    else:
        output_df = read_published(spark, f"{tmp_path}/{output}")
    assert not output_df.isEmpty()


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize("command", [*batch.COMMANDS, *streams.COMMANDS])
def test_every_command_prints_help(run, command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{command.__name__.replace('_', '-')} --help")
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out
