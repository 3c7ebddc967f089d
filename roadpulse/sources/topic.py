"""The message topic: a Kafka topic, or a folder of Parquet files that emulates one.

Both accept ``(measure_id, msg_key, payload)`` rows and return the schema of the
``topic_messages`` table.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, pmod, when, xxhash64

from roadpulse.schema import POSITION_COLUMNS, TABLE_SCHEMAS
from roadpulse.sources.folders import Folder, create_file_stream_reader

DEFAULT_TOPIC = "traffic-events"
_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic. A message's offset is its ``measure_id``, so offsets have gaps."""

    path: str
    partitions: int = 64

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages`` atomically.

        Files are ordered by partition and offset, which preserves each sensor's message order
        while still letting several tasks write a skewed partition.
        """
        records = messages.select(
            pmod(xxhash64("msg_key"), lit(self.partitions)).alias("partition_id"),
            col("measure_id").alias("msg_offset"),
            "msg_key",
            "payload",
            current_timestamp().alias("appended_at"),
        )
        ordered = records.repartitionByRange(*POSITION_COLUMNS).sortWithinPartitions(
            *POSITION_COLUMNS
        )

        def write(path: str) -> None:
            ordered.write.parquet(path)
            Folder(messages.sparkSession, path).stamp_in_order()

        Folder(messages.sparkSession, self.path).create(
            f"segment-{uuid.uuid4().hex}", write
        )

    def has_messages(self, spark: SparkSession) -> bool:
        """Return whether anything has been published to the topic."""
        return bool(Folder(spark, self.path).names())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch."""
        return self._load(spark.read)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest."""
        return self._load(create_file_stream_reader(spark))

    def _load(self, reader) -> DataFrame:
        reader = reader.schema(TABLE_SCHEMAS["topic_messages"])
        return reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. The session needs the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = DEFAULT_TOPIC
    connector: str = "kafka"
    # Limits that split a skewed partition across tasks, and a backlog across micro-batches.
    messages_per_task: int = 1_000_000
    messages_per_batch: int = 1_000_000_000

    def publish(self, messages: DataFrame) -> None:
        """Send ``messages``, keyed by sensor."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        _to_kafka_records(messages).write.save(
            format=self.connector, mode="append", **options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return self._load(spark.read)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest retained offset or the job's checkpoint."""
        return self._load(
            spark.readStream.option("maxOffsetsPerTrigger", self.messages_per_batch)
        )

    def _load(self, reader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": self.messages_per_task,
        }
        return _from_kafka_records(reader.load(format=self.connector, **options))


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open the topic at ``address``: ``kafka://host:port[,host:port][/topic]`` or a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name or DEFAULT_TOPIC)


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema.

    Kafka only preserves a key's order within one producer, so each sensor is sent by a single task.
    Messages with a null key belong to no sensor, and are salted to spread them evenly.
    """
    salt = when(col("msg_key").isNull(), col("measure_id"))
    ordered = messages.repartition("msg_key", salt).sortWithinPartitions("measure_id")
    return ordered.select(col("msg_key").alias("key"), col("payload").alias("value"))


def _from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``topic_messages`` schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("appended_at"),
    )
