"""Tests for the Kafka source and sink, using a file-backed fake of Spark's Kafka connector."""

import json
import pickle
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from streamguard.cli.places import Places
from streamguard.streaming.attention import start_publisher
from tests.support import make_record

BOOTSTRAP_SERVERS = "one:9092,two:9092"


@pytest.fixture
def places(spark, tmp_path, monkeypatch):
    """Return a `Places` that stores each Kafka topic as a directory of pickled row lists.

    The classes are defined locally so that they are pickled by value.
    """

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, topic_dir):
            self.rows = [
                row
                for file in topic_dir.iterdir()
                for row in pickle.loads(file.read_bytes())
            ]

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(self.rows[start["offset"] :]), {"offset": len(self.rows)}

        def readBetweenOffsets(self, start, end):
            return iter(self.rows[start["offset"] : end["offset"]])

    class Writer(DataSourceWriter):
        def __init__(self, topic_dir):
            self.topic = topic_dir

        def write(self, rows):
            (self.topic / uuid.uuid4().hex).write_bytes(
                pickle.dumps([(row.key, row.value) for row in rows])
            )
            return WriterCommitMessage()

    class TopicFiles(DataSource):
        def schema(self):
            return "key binary, value binary, timestamp timestamp, partition int, offset bigint"

        def folder(self, topic_option):
            return Path(
                self.options["root"],
                self.options["kafka.bootstrap.servers"],
                self.options[topic_option],
            )

        def simpleStreamReader(self, schema):
            return Reader(self.folder("subscribe"))

        def writer(self, schema, overwrite):
            return Writer(self.folder("topic"))

    def redirect_kafka_format(original_format):
        return lambda builder, source: original_format(
            builder, TopicFiles.name() if source == "kafka" else source
        )

    spark.dataSource.register(TopicFiles)
    for builder_cls in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(
            builder_cls, "format", redirect_kafka_format(builder_cls.format)
        )
    return Places(spark, kafka_options={"root": str(tmp_path)})


def test_attention_is_published_from_source_to_target_topic_in_order(
    places, options, tmp_path
):
    source_dir = tmp_path / BOOTSTRAP_SERVERS / "behaviour"
    target_dir = tmp_path / BOOTSTRAP_SERVERS / "attention"
    for topic_dir in (source_dir, target_dir):
        topic_dir.mkdir(parents=True)
    records = [
        make_record("p", 3, 125),
        make_record("p", 2, 120),
        make_record("p", 4, 130),
    ]
    (source_dir / "sent").write_bytes(
        pickle.dumps([(*record, index, 0) for index, record in enumerate(records)])
    )

    messages_df = places.messages(f"kafka://{BOOTSTRAP_SERVERS}/behaviour")
    sink = places.sink(f"kafka://{BOOTSTRAP_SERVERS}/attention")
    start_publisher(messages_df, sink, options).finish()

    messages_by_task = filter(
        None, (pickle.loads(file.read_bytes()) for file in target_dir.iterdir())
    )
    final_messages, earlier_messages = sorted(messages_by_task, key=len)
    key = {"window": "[2025-03-01 12:02:00, 2025-03-01 12:32:00]", "key": "p"}
    assert [
        tuple(map(json.loads, message)) for message in earlier_messages + final_messages
    ] == [
        (key, key | {"avg": "2.0", "now": "2.0"}),
        (key, key | {"avg": "5.0", "now": "3.0"}),
        (key, key | {"avg": "9.0", "now": "4.0"}),
    ]
