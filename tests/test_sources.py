"""Tests for published tables, the raw zone, topics and the shared folder."""

import gzip
import json
import os
from datetime import date
from types import SimpleNamespace
from urllib.parse import quote

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from roadpulse import session
from roadpulse.functions.wire import WIRE_FIELDS
from roadpulse.operators.messages import encode_measurements, decode_valid_messages
from roadpulse.operators.raw_files import parse_file_elements, file_readings
from roadpulse.sources import raw_zone, topic
from roadpulse.sources.folders import Folder, Load
from roadpulse.sources.published import (
    MergeSpec,
    PublishedTable,
    export,
    publish,
    read_published,
)
from roadpulse.sources.tables import stream_with_schema
from tests.building import (
    to_json_array,
    at,
    create_input_df,
    make_measurement,
    payload,
    reading,
    count_rows_per_file,
)
from tests.comparing import assert_same_rows
from tests.kafka_stand_in import kafka_stand_in

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


def create_daily_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, key string, n bigint")


def add(stored, new):
    return stored.unionByName(new).groupBy("day", "key").agg(F.sum("n").alias("n"))


def list_files(folder):
    return {path for path in folder.rglob("*") if path.is_file()}


class TestPublishedTable:
    def test_missing_table_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_published(spark, str(tmp_path))

    def test_reader_keeps_snapshot_when_table_is_replaced(self, spark, tmp_path):
        snapshot_df = publish(spark.range(2), str(tmp_path))
        publish(spark.range(5, 6), str(tmp_path))
        assert_same_rows(snapshot_df, [(0,), (1,)])
        assert_same_rows(read_published(spark, str(tmp_path)), [(5,)])

    def test_failed_write_preserves_previous_version(self, spark, tmp_path):
        publish(spark.range(2), str(tmp_path))
        with pytest.raises(PySparkException):
            publish(
                spark.range(9).select(expr("1 div (id - 8)").alias("id")), str(tmp_path)
            )
        assert_same_rows(read_published(spark, str(tmp_path)), [(0,), (1,)])

    def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
        self, spark, tmp_path
    ):
        table = PublishedTable(spark, str(tmp_path), partition_by="day")
        initial_df = create_daily_df(
            spark, (MONDAY, "a", 1), (TUESDAY, "a", 1), (None, "a", 1)
        )
        table.merge(initial_df, add, Load("x"))
        files_before = set(table.read().inputFiles())
        for _ in range(2):
            table.merge(
                create_daily_df(spark, (TUESDAY, "a", 2), (None, "a", 4)),
                add,
                Load("y"),
            )
        assert_same_rows(
            table.read(), [(MONDAY, "a", 1), (TUESDAY, "a", 3), (None, "a", 5)]
        )
        (unchanged_file,) = files_before & set(table.read().inputFiles())
        assert f"day={MONDAY}" in unchanged_file

    def test_upsert_matches_null_keys(self, spark, tmp_path):
        table = PublishedTable(spark, str(tmp_path))
        table.upsert(
            create_daily_df(spark, (MONDAY, None, 1), (MONDAY, "", 1)), ["day", "key"]
        )
        table.upsert(
            create_daily_df(spark, (MONDAY, None, 2), (None, None, 3)), ["day", "key"]
        )
        assert_same_rows(
            table.read(), [(MONDAY, None, 2), (MONDAY, "", 1), (None, None, 3)]
        )

    def test_rewrite_can_empty_a_partition(self, spark, tmp_path):
        table = PublishedTable(spark, str(tmp_path), partition_by="day")
        table.replace(create_daily_df(spark, (MONDAY, "a", 1), (TUESDAY, "a", 1)))
        table.rewrite_partitions([TUESDAY], lambda stored: stored.limit(0))
        assert_same_rows(table.read(), [(MONDAY, "a", 1)])

    def test_rewrite_rejects_rows_outside_target_partitions(self, spark, tmp_path):
        table = PublishedTable(spark, str(tmp_path), partition_by="day")
        table.replace(create_daily_df(spark, (MONDAY, "a", 1), (TUESDAY, "a", 1)))
        with pytest.raises(ValueError, match=str(MONDAY)):
            table.rewrite_partitions(
                [TUESDAY], lambda _: create_daily_df(spark, (MONDAY, "b", 1))
            )
        assert table.read().count() == 2

    def test_merge_fails_if_concurrent_writer_commits_first(self, spark, tmp_path):
        def merge_with_concurrent_write(stored, new):
            publish(spark.range(7, 8), str(tmp_path))
            return stored.union(new)

        table = PublishedTable(spark, str(tmp_path))
        table.replace(spark.range(1))
        with pytest.raises(FileExistsError):
            table.merge(spark.range(1, 2), merge_with_concurrent_write)
        assert_same_rows(table.read(), [(7,)])

    def test_writer_deletes_only_its_own_old_versions(self, spark, tmp_path):
        publish(
            create_daily_df(spark, (None, "a", 0)), str(tmp_path), partition_by="day"
        )
        (tmp_path / "notes.txt").write_text("someone else's")
        files_before = list_files(tmp_path)

        table = PublishedTable(
            spark, str(tmp_path), partition_by="day", keep_versions=1
        )
        table.replace(create_daily_df(spark, (MONDAY, "a", 1)))
        for _ in range(3):
            table.merge(create_daily_df(spark, (TUESDAY, "a", 1)), add)

        assert_same_rows(table.read(), [(MONDAY, "a", 1), (TUESDAY, "a", 3)])
        assert files_before <= list_files(tmp_path)
        assert len(list(tmp_path.glob("data-*"))) == 3

    def test_appends_are_merged_on_read_and_compacted(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("roadpulse.sources.published._GENERATION_SIZE", 3)
        table = PublishedTable(spark, str(tmp_path), partition_by="day")
        merge_spec = MergeSpec(["day", "key"], {"n": "sum(n)"}, keep="n != 0")
        for batch_id in [*range(10), 9]:
            changes_df = create_daily_df(
                spark, (MONDAY, None, 1), (None, "a", (-1) ** batch_id)
            )
            table.append(changes_df, merge_spec, Load("x", batch_id))
        assert_same_rows(read_published(spark, str(tmp_path)), [(MONDAY, None, 10)])
        assert len({file.split("/day=")[0] for file in table.read().inputFiles()}) == 2
        assert sum(count_rows_per_file(tmp_path).values()) == 20
        with pytest.raises(ValueError, match="Export"):
            table.current_folders()

    def test_published_table_cannot_be_streamed(self, spark, tmp_path):
        publish(create_input_df(spark, [reading(1)]), str(tmp_path))
        with pytest.raises(ValueError, match="published table"):
            stream_with_schema(spark, str(tmp_path), "readings")


class TestExport:
    def test_external_reader_sees_only_latest_complete_export(self, spark, tmp_path):
        export(spark.range(3), str(tmp_path), "table")
        export(spark.range(7, 8), str(tmp_path), "table")
        with pytest.raises(PySparkException):
            export(
                spark.range(9).select(expr("1 div (id - 8) AS id")),
                str(tmp_path),
                "table",
            )
        assert duckdb.read_parquet(f"{tmp_path}/table/**/*.parquet").fetchall() == [
            (7,)
        ]
        assert sum(count_rows_per_file(tmp_path / "_earlier").values()) == 3

    def test_does_not_overwrite_unmanaged_folder(self, spark, tmp_path):
        spark.range(2).write.parquet(f"{tmp_path}/table")
        with pytest.raises(FileExistsError):
            export(spark.range(1), str(tmp_path), "table")
        assert spark.read.parquet(f"{tmp_path}/table").count() == 2


class TestRawZone:
    def test_failed_load_is_not_visible_and_can_be_retried(self, spark, tmp_path):
        def write_then_fail(path):
            spark.range(3).write.json(path)
            raise OSError("disk full")

        folder = Folder(spark, str(tmp_path))
        with pytest.raises(OSError, match="disk full"):
            folder.add_load(Load("a"), write_then_fail)
        assert raw_zone.read_raw_files(spark, str(tmp_path)).count() == 0
        folder.add_load(Load("a"), spark.range(3).write.json)
        assert raw_zone.read_raw_files(spark, str(tmp_path)).count() == 3

    def test_time_partitioned_write_preserves_fields_and_is_idempotent(
        self, spark, tmp_path
    ):
        rows = [
            reading(1, road_id=None),
            reading(2, at(days=1)),
            reading(3, event_time="soon"),
        ]
        for load_id in ("a", "a", "b"):
            raw_zone.land_lines_by_time(
                create_input_df(spark, rows), str(tmp_path), Load(load_id), ["seq"]
            )

        landed_df = raw_zone.read_lines_by_time(spark, str(tmp_path), "seq bigint")
        expected = [(1, MONDAY, 8), (2, TUESDAY, 8), (3, None, None)]
        assert_same_rows(
            landed_df.select("seq", *raw_zone.TIME_PARTITION_COLUMNS), expected * 2
        )
        files = list(tmp_path.rglob("part-*.json.gz"))
        assert len(files) == 6
        for file in files:
            assert list(json.loads(gzip.decompress(file.read_bytes()))) == [
                *WIRE_FIELDS,
                "seq",
            ]

    def test_time_partitioned_write_compresses_json(self, spark, tmp_path):
        rows = [reading(n, at(seconds=n), sensor_id=f"s{n % 97}") for n in range(2000)]
        raw_zone.land_lines_by_time(
            create_input_df(spark, rows), str(tmp_path), Load("a"), ["seq"]
        )
        stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        assert 0 < stored_bytes < sum(len(payload(row)) for row in rows) / 4

        expected_df = create_input_df(spark, rows).drop("received_at")
        landed_df = raw_zone.read_lines_by_time(spark, str(tmp_path), "seq bigint")
        assert_same_rows(landed_df.select(*expected_df.columns), expected_df)

    def test_date_range_read_prunes_partitions(self, spark, tmp_path, capsys):
        readings_df = create_input_df(spark, [reading(1), reading(2, at(days=1))])
        raw_zone.land_lines_by_time(readings_df, str(tmp_path), Load("a"), ["seq"])
        filtered_df = raw_zone.read_lines_by_time(
            spark, str(tmp_path), "seq bigint", (TUESDAY, TUESDAY)
        )
        assert_same_rows(filtered_df.select("seq"), [(2,)])
        filtered_df.explain()
        assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out

    def test_reads_mixed_layouts_from_one_folder(self, spark, tmp_path):
        raw_zone.land_lines_by_time(
            create_input_df(spark, [reading(1)]), str(tmp_path), Load("a"), ["seq"]
        )
        (tmp_path / "array.json").write_text(
            to_json_array(reading(2), "17", reading(3))
        )
        (tmp_path / "pretty é%.json").write_text(
            f"[\n{payload(reading(4))},\r\n{{}}\n]\n"
        )
        # Synthetic files that are deliberately not valid JSON arrays.
        invalid_files = {
            "object": payload(reading(5)),
            "cut": to_json_array(reading(6))[:-5],
            "em pty": "",
        }
        for name, text in invalid_files.items():
            (tmp_path / name).write_text(text)
        elements_df = parse_file_elements(raw_zone.read_raw_files(spark, str(tmp_path)))
        assert_same_rows(
            elements_df.groupBy("rejected").count(), [(False, 5), (True, 4)]
        )
        malformed_df = elements_df.filter("element_no < 0").select(
            "file_name", "rejected_text"
        )
        assert_same_rows(
            malformed_df, [(quote(name), text) for name, text in invalid_files.items()]
        )

    @pytest.mark.parametrize("path", ["a b", "a b/", "a b/x.json", "a b/*.json"])
    def test_file_names_are_relative_for_any_path_format(self, spark, tmp_path, path):
        (tmp_path / "a b").mkdir()
        (tmp_path / "a b" / "x.json").write_text("[]")
        files_df = raw_zone.read_raw_files(spark, f"{tmp_path}/{path}")
        assert_same_rows(files_df.drop("written_at"), [("x.json", "[]")])

    def test_opens_only_selected_files(self, spark, tmp_path):
        for name in ("old", "new"):
            (tmp_path / name).write_text(to_json_array(reading(1, road_id=name)))
        names_df = raw_zone.list_raw_files(spark, str(tmp_path)).filter(
            "file_name = 'new'"
        )
        files_df = raw_zone.open_raw_files(spark, str(tmp_path), names_df)
        assert_same_rows(file_readings(files_df).select("road_id"), [("new",)])
        assert len(files_df.inputFiles()) == 1

    def test_missing_folder_raises(self, spark, tmp_path):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            raw_zone.read_raw_files(spark, str(tmp_path / "nowhere"))


class TestTopic:
    def test_folder_topic_preserves_message_order_per_sensor(
        self, spark, in_pieces, tmp_path
    ):
        measurements = [
            make_measurement(n, sensor_id=["a", "a", "b", None][n % 4])
            for n in range(200, 0, -1)
        ]
        messages_df = encode_measurements(
            create_input_df(spark, measurements, "sensor_measures")
        )
        topic.FolderTopic(str(tmp_path)).publish(messages_df)

        files = sorted(tmp_path.rglob("part-*.parquet"))
        stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert len(files) > 1
        assert len(stored_rows) == len(measurements)
        for key in ("a", "b", None):
            key_rows = [row for row in stored_rows if row["msg_key"] == key]
            assert key_rows == sorted(key_rows, key=lambda row: row["msg_offset"])
            assert len({row["partition_id"] for row in key_rows}) == 1

    @pytest.mark.parametrize(
        ("address", "expected"),
        [
            ("kafka://a:9092,b:9092/roads", topic.KafkaTopic("a:9092,b:9092", "roads")),
            ("kafka://a:9092", topic.KafkaTopic("a:9092", "traffic-events")),
            ("hdfs:///topics/roads", topic.FolderTopic("hdfs:///topics/roads")),
        ],
    )
    def test_open_topic_parses_address(self, address, expected):
        assert topic.open_topic(address) == expected

    def test_kafka_records_are_partitioned_by_key_unless_key_is_null(
        self, spark, in_pieces
    ):
        measurements = [
            make_measurement(n, sensor_id=["a", None][n % 2]) for n in range(200)
        ]
        records_df = topic._to_kafka_records(
            encode_measurements(create_input_df(spark, measurements, "sensor_measures"))
        )
        partition_counts_df = (
            records_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert_same_rows(partition_counts_df, [("a", 1), (None, 8)])

    def test_kafka_topic_round_trips_through_fake_connector(self, spark, tmp_path):
        spark.dataSource.register(kafka_stand_in(tmp_path))
        kafka = topic.KafkaTopic(
            "broker.invalid:9092", "roads", connector="kafka_stand_in"
        )
        measurements = [
            make_measurement(n, sensor_id="é", vehicle_count=n) for n in (3, 1, 2)
        ]
        kafka.publish(
            encode_measurements(create_input_df(spark, measurements, "sensor_measures"))
        )

        received_df = kafka.read(spark)
        assert received_df.dtypes == create_input_df(spark, [], "topic_messages").dtypes
        decoded_df = decode_valid_messages(received_df).select(
            "msg_key", "msg_offset", "vehicle_count"
        )
        assert_same_rows(decoded_df, [("é", 0, 1), ("é", 1, 2), ("é", 2, 3)])
        assert kafka.subscribe(spark).isStreaming


class TestSharedFolder:
    @staticmethod
    def cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    def test_run_folder_is_under_configured_checkpoint_dir(self):
        spark = self.cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        assert session.new_run_folder(spark).startswith("hdfs:///shared/roadpulse-")

    def test_cluster_session_requires_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_folder(self.cluster_session())

    def test_local_session_falls_back_to_temp_dir(self):
        context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda path: setattr(
            context, "getCheckpointDir", lambda: path
        )
        spark = SimpleNamespace(conf={}, sparkContext=context)
        folder = session.get_shared_folder(spark)
        assert os.path.isdir(folder)
        assert session.get_shared_folder(spark) == folder
