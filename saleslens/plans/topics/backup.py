"""Back up a topic's raw messages, restore them to a new topic, and migrate consumer offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_list, lit, sha2, zeroifnull

from saleslens.operators.joins import join_lookup
from saleslens.operators.ordered import with_row_number
from saleslens.plans.topics.positions import compute_consumer_lag, get_latest_commits
from saleslens.schemas import MESSAGE_TYPES, TOPIC_PARTITION, to_ddl
from saleslens.sources import datasets
from saleslens.sources.tables import StoredTable
from saleslens.sources.topics import (
    PAYMENT_TOPIC,
    FolderTopic,
    Offsets,
    filter_from_offsets,
)
from saleslens.workspace import new_folder, pin

# Restored topics have an extra column, which regular consumers ignore.
RESTORED_TYPES = {**MESSAGE_TYPES, "old_offset": "bigint"}


class TopicBackup:
    """Incremental, byte-for-byte backup of the messages present in the named topic at each run."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.table = StoredTable(spark, path)
        self.name = name

    def next_offsets(self) -> Offsets:
        """Return the next offset to back up per partition, usable as a read's starting offsets."""
        if not self.table.exists():
            return {}
        end_offsets = (
            self.table.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        )
        return {self.name: dict(end_offsets.collect())}

    def add(self, messages: DataFrame) -> None:
        """Append the messages that arrived since the last run, without shuffling them."""
        topic_messages = messages.select(*MESSAGE_TYPES).withColumn(
            "topic", lit(self.name)
        )
        self.table.append(filter_from_offsets(topic_messages, self.next_offsets()))

    def restore(self, topic: FolderTopic) -> None:
        """Restore to a new topic, preserving partitions, order and timestamps. Offsets restart at 0."""
        numbered = with_row_number(self.table.read(), ["msg_partition"], ["msg_offset"])
        restored = numbered.withColumnRenamed("msg_offset", "old_offset").withColumns(
            {"topic": lit(topic.name), "msg_offset": col("row_no") - 1}
        )
        restored.select(*RESTORED_TYPES).write.parquet(topic.path)

    def carried_positions(self, commits: DataFrame) -> DataFrame:
        """Translate each consumer's latest committed offset to its ``next_offset`` in a restored topic."""
        commits = commits.filter(col("topic") == self.name)
        messages = self.table.read()
        consumer_lag = compute_consumer_lag(commits, messages).drop("next_offset")
        consumed_count = zeroifnull(col("count") - col("unread_messages"))
        return (
            get_latest_commits(commits)
            .join(consumer_lag, ["reader_name", *TOPIC_PARTITION], "left")
            .join(messages.groupBy("msg_partition").count(), "msg_partition", "left")
            .select("reader_name", "msg_partition", consumed_count.alias("next_offset"))
        )


def map_restored_offsets(
    spark: SparkSession, topic: FolderTopic, consumer_offsets: DataFrame
) -> DataFrame:
    """Return each restored message's old and new offsets and the number of consumers yet to read it."""
    messages = spark.read.schema(to_ddl(RESTORED_TYPES)).parquet(topic.path)
    # Each collected list has one offset per consumer of the partition.
    partition_offsets = consumer_offsets.groupBy("msg_partition").agg(
        collect_list("next_offset").alias("stops")
    )
    pending_consumers = array_size(
        F.filter("stops", lambda next_offset: next_offset <= col("msg_offset"))
    )
    return join_lookup(messages, partition_offsets, ["msg_partition"]).select(
        "msg_partition",
        "old_offset",
        col("msg_offset").alias("new_offset"),
        "msg_timestamp",
        sha2("msg_value", 256).alias("value_sha256"),
        zeroifnull(pending_consumers).cast("bigint").alias("unread_by"),
    )


def _simulate_retention_snapshots(messages: DataFrame) -> list[DataFrame]:
    """Return two overlapping snapshots: the first and the last two thirds of each partition."""
    numbered = pin(with_row_number(messages, ["msg_partition"], ["msg_offset"]))
    with_counts = join_lookup(
        numbered, messages.groupBy("msg_partition").count(), ["msg_partition"]
    )
    return [
        with_counts.filter("3 * (row_no - 1) < 2 * count"),
        with_counts.filter("3 * row_no > count"),
    ]


def backup_and_restore_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the payment topic before and after a third of it expires, then restore it in full."""
    base_dir = new_folder(spark, "backup")
    backup = TopicBackup(spark, f"{base_dir}/backup", PAYMENT_TOPIC)
    for snapshot in _simulate_retention_snapshots(
        datasets.payment_topic(data_dir).read(spark)
    ):
        backup.add(snapshot)
    topic = FolderTopic.inside(base_dir, "restored")
    backup.restore(topic)
    offsets_table = StoredTable(spark, f"{base_dir}/positions")
    offsets_table.replace(
        backup.carried_positions(datasets.offset_commits(spark, data_dir))
    )
    return map_restored_offsets(spark, topic, offsets_table.read())
