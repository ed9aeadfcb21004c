"""A fake Spark Kafka connector that stores each topic in a file and needs no broker.

It uses the real connector's options and columns. The bootstrap servers option sets the directory.
"""

import pickle
import sys
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

SHARD = 3
SENT_AT = datetime(2021, 5, 1, 12, tzinfo=UTC)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_topic_records(topic_file):
    """Return the key, value and headers of every record in a topic."""
    return pickle.loads(topic_file.read_bytes()) if topic_file.exists() else []


def _rows(topic_file):
    records = enumerate(read_topic_records(topic_file))
    return [(key, value, SHARD, offset, SENT_AT) for offset, (key, value, _) in records]


@dataclass
class _Reader(DataSourceReader):
    topic_file: Path

    def read(self, partition):
        return iter(_rows(self.topic_file))


@dataclass
class _StreamReader(DataSourceStreamReader):
    topic_file: Path
    start: str

    def initialOffset(self):
        return {"earliest": {"offset": 0}, "latest": self.latestOffset()}[self.start]

    def latestOffset(self):
        return {"offset": len(read_topic_records(self.topic_file))}

    def partitions(self, start, end):
        return [InputPartition((start["offset"], end["offset"]))]

    def read(self, partition):
        return iter(_rows(self.topic_file)[slice(*partition.value)])


@dataclass
class _CommitMessage(WriterCommitMessage):
    records: list


@dataclass
class _Writer(DataSourceWriter):
    topic_file: Path

    def write(self, iterator):
        return _CommitMessage(
            [(row.key, row.value, dict(row.headers)) for row in iterator]
        )

    def commit(self, messages):
        new_records = [record for message in messages for record in message.records]
        self.topic_file.write_bytes(
            pickle.dumps(read_topic_records(self.topic_file) + new_records)
        )


class FakeKafka(DataSource):
    def schema(self):
        return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def reader(self, schema):
        return _Reader(self._topic_file("subscribe"))

    def streamReader(self, schema):
        return _StreamReader(
            self._topic_file("subscribe"), self.options["startingOffsets"]
        )

    def writer(self, schema, overwrite):
        return _Writer(self._topic_file("topic"))

    def _topic_file(self, option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[option])
