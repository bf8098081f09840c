"""Consumer offset tracking: resume from committed offsets and measure consumer lag."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    current_timestamp,
    desc_nulls_last,
    lit,
    max_by,
    zeroifnull,
)

from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.operators.joins import join_lookup
from saleslens.operators.totals import aggregate_by_group
from saleslens.schemas import COMMIT_TYPES, TOPIC_PARTITION, to_ddl
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.tables import StoredTable
from saleslens.sources.topics import Offsets, Topic
from saleslens.workspace import new_folder, pin

SUMMARY_READER = "country_summary"


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer's latest commit per topic partition, even if it rewinds the offset."""
    return commits.groupBy("reader_name", *TOPIC_PARTITION).agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )


class IncrementalSummary:
    """Summarise a topic incrementally, processing only new messages on each run.

    Stores two tables under ``path``: ``summaries``, partitioned by run, and ``commits``.
    The summary is written before offsets are committed. If a run fails in between, the next one
    reuses its run ID and overwrites that partition, so no message is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, reader: str = SUMMARY_READER):
        self.spark = spark
        self.reader = reader
        self.summaries = StoredTable(spark, f"{path}/summaries", partition_by="run")
        self.commits = StoredTable(spark, f"{path}/commits")

    def run(self, topic: Topic, initial_commits: DataFrame | None = None) -> DataFrame:
        """Summarise unread messages by country. ``initial_commits`` seeds the commit log."""
        commit_log = self._commit_log(initial_commits)
        last_commit_id = commit_log.agg(F.max("commit_id")).first()[0] or 0
        run_id = last_commit_id + 1
        messages = topic.read(self.spark, self._saved_offsets(commit_log))

        # Derive totals and end offsets from one read so they stay consistent as messages arrive.
        partition_totals = pin(
            aggregate_by_group(
                decode_payments(
                    messages, ["amount", "country"], [*TOPIC_PARTITION, "msg_offset"]
                ),
                [*TOPIC_PARTITION, "country"],
                count("*").alias("messages"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
        summary = partition_totals.groupBy("country").agg(
            *sum_columns("messages", "orders", "sales")
        )
        run_summary = summary.withColumn("run", lit(run_id).cast("bigint"))
        self.summaries.replace_partitions(run_summary, [run_id])
        self._commit(partition_totals, last_commit_id)
        return self.summaries.read([run_id]).drop("run")

    def _commit_log(self, initial_commits: DataFrame | None) -> DataFrame:
        if initial_commits is None:
            initial_commits = self.spark.createDataFrame([], to_ddl(COMMIT_TYPES))
        return (
            initial_commits.unionByName(self.commits.read())
            if self.commits.exists()
            else initial_commits
        )

    def _saved_offsets(self, commit_log: DataFrame) -> Offsets:
        """Collect this consumer's committed offsets. One per partition fits in driver memory."""
        offsets = defaultdict(dict)
        for commit in get_latest_commits(
            commit_log.filter(col("reader_name") == self.reader)
        ).collect():
            offsets[commit.topic][commit.msg_partition] = commit.next_offset
        return offsets

    def _commit(self, partition_totals: DataFrame, last_commit_id: int) -> None:
        next_offset = (F.max("last_offset") + 1).alias("next_offset")
        row_number = (
            F.row_number().over(Window.orderBy(*TOPIC_PARTITION)).cast("bigint")
        )
        commit_metadata = {
            "commit_id": last_commit_id + row_number,
            "reader_name": lit(self.reader),
            "committed_at": current_timestamp(),
        }
        end_offsets = partition_totals.groupBy(*TOPIC_PARTITION).agg(next_offset)
        self.commits.append(
            end_offsets.withColumns(commit_metadata).select(*COMMIT_TYPES)
        )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each consumer's unread count and oldest unread timestamp per partition of its topics.

    Committed offsets split each partition into ranges. Messages are counted once, by range, and a
    consumer's lag is the cumulative count from the end of the partition back to its offset.
    """
    latest_commits = get_latest_commits(commits)
    range_counts = pin(_count_by_offset_range(messages, latest_commits))
    consumer_offsets = (
        latest_commits.select("reader_name", "topic")
        .distinct()
        .join(range_counts.select(*TOPIC_PARTITION).distinct(), "topic")
        .join(latest_commits, ["reader_name", *TOPIC_PARTITION], "left")
    )
    descending_window = Window.partitionBy(*TOPIC_PARTITION).orderBy(
        desc_nulls_last("next_offset")
    )
    return (
        consumer_offsets.unionByName(range_counts, allowMissingColumns=True)
        .select(
            *consumer_offsets.columns,
            zeroifnull(F.sum("messages").over(descending_window)).alias(
                "unread_messages"
            ),
            F.min("oldest").over(descending_window).alias("oldest_unread"),
        )
        .filter(all_not_null("reader_name"))
    )


def _count_by_offset_range(messages: DataFrame, latest_commits: DataFrame) -> DataFrame:
    """Count messages by the highest ``next_offset`` at or below their offset (null if none)."""
    boundaries = latest_commits.groupBy(*TOPIC_PARTITION).agg(
        collect_set("next_offset").alias("stops")
    )
    range_start = array_max(
        F.filter("stops", lambda boundary: boundary <= col("msg_offset"))
    )
    return (
        join_lookup(messages, boundaries, TOPIC_PARTITION)
        .groupBy(*TOPIC_PARTITION, range_start.alias("next_offset"))
        .agg(count("*").alias("messages"), F.min("msg_timestamp").alias("oldest"))
    )


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the summary consumer's unread messages, then commit its new offsets."""
    job = IncrementalSummary(spark, new_folder(spark, "incremental"))
    return job.run(
        datasets.payment_topic(data_dir), datasets.offset_commits(spark, data_dir)
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer and partition to help plan restarts."""
    return compute_consumer_lag(
        datasets.offset_commits(spark, data_dir),
        datasets.read_combined_topics(spark, data_dir),
    )
