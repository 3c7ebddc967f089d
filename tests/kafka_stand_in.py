"""A fake of Spark's Kafka connector that mimics its options and columns without a broker."""

import json
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)


def kafka_stand_in(directory: Path) -> type[DataSource]:
    """Return a data source that stores each topic as a single-partition file in ``directory``."""

    class TopicReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, servers: str, topic: str):
            self.file = directory / f"{servers}-{topic}"

        def write(self, iterator):
            with self.file.open("a") as log:
                log.writelines(
                    f"{json.dumps([row.key, row.value])}\n" for row in iterator
                )
            return WriterCommitMessage()

        def read(self, partition):
            for offset, line in enumerate(self.file.read_text().splitlines()):
                key, value = json.loads(line)
                yield key.encode(), value.encode(), 0, offset, datetime.now(UTC)

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            assert self.options["startingOffsets"] == "earliest"
            return TopicReaderWriter(
                self.options["kafka.bootstrap.servers"], self.options["subscribe"]
            )

        def writer(self, schema, overwrite):
            return TopicReaderWriter(
                self.options["kafka.bootstrap.servers"], self.options["topic"]
            )

    return FakeKafkaDataSource
