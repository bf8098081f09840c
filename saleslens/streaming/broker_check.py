"""Verify that a broker connection handles batch and streaming reads and writes without data loss.

Run it against scratch topics before a job goes live, so that wrong authentication options or a
missing permission fail here rather than halfway through a load.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64, zeroifnull

from saleslens.sources import datasets
from saleslens.sources.folders import Folder
from saleslens.sources.topics import FolderTopic, KafkaTopic, Topic, filter_from_offsets
from saleslens.streaming.runs import StreamRun, running
from saleslens.workspace import new_folder

# Session settings under this prefix are Kafka client properties, including `bootstrap.servers`.
CLIENT_PREFIX = "spark.saleslens.kafka."

SCRATCH_TOPICS = ("saleslens-check-batch", "saleslens-check-stream")


def check_round_trip(
    messages: DataFrame, batch_topic: Topic, stream_topic: Topic
) -> DataFrame:
    """Write messages to one scratch topic, stream them to another, and compare both to the input.

    Returns one row per hop with ``sent`` and ``received`` counts, and whether keys and values are
    ``intact`` according to an order-independent checksum. Messages from earlier runs are ignored.
    """
    spark = messages.sparkSession
    sent_count, checksum = _count_and_checksum(messages).first()
    end_offsets = {
        topic.name: _get_end_offsets(spark, topic)
        for topic in (batch_topic, stream_topic)
    }
    batch_topic.write(messages)
    run = StreamRun.one_off(spark)
    stream_df = filter_from_offsets(batch_topic.stream(spark), end_offsets)
    with running(
        run.each_batch(stream_df, "broker_check", stream_topic.write)
    ) as query:
        query.awaitTermination()

    def check_hop(name: str, topic: Topic) -> DataFrame:
        return _count_and_checksum(
            filter_from_offsets(topic.read(spark), end_offsets)
        ).select(
            lit(name).alias("hop"),
            lit("kafka" if isinstance(topic, KafkaTopic) else "folder").alias(
                "transport"
            ),
            lit(topic.name).alias("topic"),
            lit(sent_count).cast("bigint").alias("sent"),
            col("messages").alias("received"),
            ((col("messages") == sent_count) & (col("checksum") == checksum)).alias(
                "intact"
            ),
        )

    return check_hop("batch", batch_topic).union(check_hop("stream", stream_topic))


def _get_end_offsets(spark: SparkSession, topic: Topic) -> dict[int, int]:
    if isinstance(topic, FolderTopic):
        Folder(spark, topic.path).create()
    return dict(
        topic.read(spark)
        .groupBy("msg_partition")
        .agg(F.max("msg_offset") + 1)
        .collect()
    )


def _count_and_checksum(messages: DataFrame) -> DataFrame:
    row_hash = xxhash64(isnull("msg_key"), "msg_key", isnull("msg_value"), "msg_value")
    checksum = zeroifnull(F.sum(row_hash.cast("decimal(28, 0)")))
    return messages.agg(count("*").alias("messages"), checksum.alias("checksum"))


def _get_client_properties(spark: SparkSession) -> Mapping[str, str]:
    return {
        key.removeprefix(CLIENT_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(CLIENT_PREFIX)
    }


def secured_broker_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send both archived topics through the session's broker, or through folders if it has none.

    ``spark.saleslens.kafka.bootstrap.servers`` sets the broker. The ``transport`` column shows
    which was used: a folder-backed run tests only the job code, not authentication.
    """
    properties = _get_client_properties(spark)
    if servers := properties.get("bootstrap.servers"):
        topics = [KafkaTopic(servers, name, properties) for name in SCRATCH_TOPICS]
    else:
        folder = new_folder(spark, "broker-check")
        topics = [FolderTopic.inside(folder, name) for name in SCRATCH_TOPICS]
    return check_round_trip(datasets.read_combined_topics(spark, data_dir), *topics)
