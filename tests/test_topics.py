"""Tests for folder-backed and Kafka topics. Broker addresses and credentials are fake."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from saleslens.sources.topics import (
    ATTEMPT_HEADER,
    TOKEN_HEADER,
    FolderTopic,
    KafkaTopic,
)
from saleslens.streaming.broker_check import check_round_trip, secured_broker_round_trip
from tests.compare import assert_rows, collect_rows
from tests.samples import START, message, make_messages_df, write_messages

CLIENT_PROPERTIES = {
    "security.protocol": "SASL_SSL",
    "kafka.sasl.jaas.config": "example.Login required;",
}
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "broker.example:9098",
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.jaas.config": "example.Login required;",
}


def texts(spark, *values):
    return make_messages_df(spark, [message(value) for value in values])


def test_folder_topic_messages_have_unique_partition_and_offset(spark, tmp_path):
    topic = FolderTopic.inside(str(tmp_path), "news")
    topic.write(texts(spark, "a", "b").coalesce(1))
    topic.write(texts(spark, "c").coalesce(1))
    ordered_df = topic.read(spark).orderBy("msg_offset")
    assert collect_rows(ordered_df.select("topic", "msg_value")) == [
        ("news", v) for v in (b"a", b"b", b"c")
    ]
    assert ordered_df.select("msg_partition", "msg_offset").distinct().count() == 3


def test_write_with_repeated_idempotency_token_is_skipped(spark, tmp_path):
    topic = FolderTopic.inside(str(tmp_path), "news")
    for token in ("job-1", "job-1", "job-11"):
        topic.write(texts(spark, token), token)
    assert_rows(topic.read(spark).select("msg_value"), [(b"job-1",), (b"job-11",)])


def test_failed_write_publishes_nothing(spark, tmp_path):
    topic = FolderTopic.inside(str(tmp_path), "news")
    topic.write(texts(spark, "first"))
    failing_df = spark.range(8).selectExpr(
        "NULL AS msg_key", "if(id = 7, raise_error('disk full'), 'lost') AS msg_value"
    )
    with pytest.raises(Exception, match="disk full"):
        topic.write(failing_df)
    assert_rows(topic.read(spark).select("msg_value"), [(b"first",)])


def test_read_applies_starting_offsets_per_partition(spark, tmp_path):
    positions = [(partition, offset) for partition in range(3) for offset in (1, 5, 9)]
    write_messages(
        tmp_path, [message("x", partition=p, offset=o) for p, o in positions]
    )
    starting_offsets = {"topicA": {0: 5, 1: 6}, "another": {2: 9}}
    unread_df = FolderTopic(str(tmp_path), "topicA").read(spark, starting_offsets)
    assert_rows(
        unread_df.select("msg_partition", "msg_offset"),
        [(0, 5), (0, 9), (1, 9), (2, 1), (2, 5), (2, 9)],
    )


@pytest.fixture
def connector(spark, monkeypatch):
    """Stub Spark's Kafka connector to return one record and capture options and written rows."""
    captured = {}
    record_df = spark.range(1).selectExpr(
        "binary('k') AS key",
        "binary('v') AS value",
        "'news' AS topic",
        "1 AS partition",
        "7L AS offset",
        f"timestamp_seconds({START.timestamp():.0f}) AS timestamp",
        "0 AS timestampType",
    )

    def capture_options(reader, format=None, **options):
        captured.update(options, **({"format": format} if format else {}))
        return reader

    for reader_class in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader_class, "format", capture_options)
        monkeypatch.setattr(reader_class, "options", capture_options)
        monkeypatch.setattr(reader_class, "load", lambda reader: record_df)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: captured.update(options, rows=writer._df),
    )
    return captured


def test_kafka_batch_read_spans_earliest_to_latest_offset(spark, connector):
    messages = KafkaTopic("broker.example:9098", "news", CLIENT_PROPERTIES).read(spark)
    offset_bounds = {"startingOffsets": "earliest", "endingOffsets": "latest"}
    expected = {
        "format": "kafka",
        "subscribe": "news",
        **offset_bounds,
        **CONNECTION_OPTIONS,
    }
    assert expected.items() <= connector.items()
    assert collect_rows(messages) == [(b"k", b"v", "news", 1, 7, START, 0)]
    assert messages.dtypes == texts(spark).dtypes


def test_kafka_read_seeks_to_saved_offsets(spark, connector):
    messages = KafkaTopic("broker.example:9098", "news", partitions=3).read(
        spark, {"news": {1: 8}}
    )
    assert json.loads(connector["startingOffsets"]) == {
        "news": {"0": -2, "1": 8, "2": -2}
    }
    assert messages.isEmpty()


def test_kafka_read_seeks_without_explicit_partition_count(spark, connector):
    KafkaTopic("broker.example:9098", "news").read(
        spark, {"news": {2: 5, 0: 8}, "other": {7: 1}}
    )
    assert json.loads(connector["startingOffsets"]) == {
        "news": {"0": 8, "1": -2, "2": 5}
    }


def test_kafka_write_sets_batch_token_and_attempt_headers(spark, connector):
    attempts = []
    for _ in range(2):
        KafkaTopic("broker.example:9098", "news").write(texts(spark, "v"), "job-7")
        attempts.append(dict(connector["rows"].first().headers))
    assert [headers[TOKEN_HEADER] for headers in attempts] == [b"job-7"] * 2
    assert attempts[0][ATTEMPT_HEADER] != attempts[1][ATTEMPT_HEADER]


def test_kafka_stream_starts_at_earliest_offset_and_is_unbounded(spark, connector):
    KafkaTopic(
        "broker.example:9098", "news", CLIENT_PROPERTIES, messages_per_batch=500
    ).stream(spark)
    expected = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        **CONNECTION_OPTIONS,
    }
    assert expected.items() <= connector.items()
    assert "endingOffsets" not in connector


def test_kafka_write_uses_same_credentials_as_read(spark, connector):
    topic = KafkaTopic("broker.example:9098", "news", CLIENT_PROPERTIES)
    topic.write(make_messages_df(spark, [message("v", key="k")]))
    assert connector.pop("rows").toArrow().to_pylist() == [{"key": b"k", "value": b"v"}]
    assert connector == {
        "format": "kafka",
        "mode": "append",
        "topic": "news",
        **CONNECTION_OPTIONS,
    }
    assert "Login" not in repr(topic)


def test_round_trip_reports_fallback_to_folder_topics(spark, awkward_dir):
    hops_df = secured_broker_round_trip(spark, awkward_dir).drop("topic")
    assert_rows(
        hops_df, [(hop, "folder", 1800, 1800, True) for hop in ("batch", "stream")]
    )


def test_round_trip_detects_modified_message(spark, tmp_path):
    class UppercasingTopic(FolderTopic):
        def write(self, messages, token=None):
            super().write(
                messages.selectExpr("msg_key", "upper(msg_value) AS msg_value"), token
            )

    first_topic = FolderTopic.inside(str(tmp_path), "a")
    second_topic = UppercasingTopic.inside(str(tmp_path), "b")
    hops_df = check_round_trip(texts(spark, "quiet", None), first_topic, second_topic)
    assert_rows(hops_df.select("hop", "intact"), [("batch", True), ("stream", False)])
