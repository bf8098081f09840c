"""Replay archived input through a streaming job to backfill its output or simulate a restart."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from saleslens import settings
from saleslens.operators.joins import join_lookup
from saleslens.sources.folders import Folder
from saleslens.sources.topics import FolderTopic
from saleslens.streaming.jobs import StreamJob
from saleslens.streaming.runs import StreamRun, catch_up, running
from saleslens.workspace import new_folder

_BYTES_PER_STATE_PARTITION = 4 * 2**20
_MIN_STATE_PARTITIONS = 4

# Spark would otherwise run no-data micro-batches between deliveries to advance the watermark.
_ONE_BATCH_PER_DELIVERY = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def create_archive_run(
    spark: SparkSession,
    archive_path: str,
    every_seconds: float | None = None,
    overrides: Mapping[str, str] | None = None,
) -> StreamRun:
    """Create a run with state partitions sized to the archive, capped at the session's setting.

    Spark cannot coalesce state partitions as it does batch shuffle partitions, and each one writes
    several files per micro-batch.
    """
    required = math.ceil(
        Folder(spark, archive_path).size() / _BYTES_PER_STATE_PARTITION
    )
    partitions = min(
        settings.get_shuffle_partitions(spark), max(_MIN_STATE_PARTITIONS, required)
    )
    overrides = {settings.SHUFFLE_PARTITIONS: str(partitions), **(overrides or {})}
    return StreamRun.one_off(spark, every_seconds=every_seconds, overrides=overrides)


def run_to_end(spark: SparkSession, job: StreamJob, topic: FolderTopic) -> DataFrame:
    """Run the job over an entire archived topic, without staging it, and return the result."""
    with running(
        job.start(topic.stream(spark), create_archive_run(spark, topic.path))
    ) as query:
        query.awaitTermination()
    return job.result()


class StagedBatches:
    """Batches staged as ``delivery=0``, ``delivery=1`` ... and moved to an inbox one at a time."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_folder(spark, "deliveries"))
        self._folder.create("inbox")
        self._delivered = 0
        self.staging = f"{self._folder.path}/staging"
        self.inbox = f"{self._folder.path}/inbox"

    def staged_files(self, batch_index: int) -> int:
        """Count the files or subdirectories still staged for the given batch."""
        return self._folder.count(f"staging/delivery={batch_index}/[^_.]*")

    def deliver_next(self) -> None:
        """Atomically move the next batch's files into the inbox."""
        if self.staged_files(self._delivered):
            self._folder.publish(
                f"staging/delivery={self._delivered}", f"inbox/{self._delivered}"
            )
        self._delivered += 1

    def feed(self, query: StreamingQuery, num_batches: int) -> None:
        """Process the next ``num_batches`` batches as one micro-batch each, then stop the query."""
        with running(query):
            for _ in range(num_batches):
                self.deliver_next()
                catch_up(query)


def stage_topic(
    messages: DataFrame, batches: int, empty_batches: int = 0
) -> StagedBatches:
    """Stage each topic partition as equal offset ranges, one per batch, in arrival order."""
    staged = StagedBatches(messages.sparkSession)
    _assign_delivery_batches(messages, batches).write.parquet(
        staged.staging, partitionBy="delivery"
    )
    for batch_index in range(batches + empty_batches):
        if not staged.staged_files(batch_index):
            messages.limit(0).write.parquet(f"{staged.staging}/delivery={batch_index}")
    return staged


def _assign_delivery_batches(messages: DataFrame, batches: int) -> DataFrame:
    # Decimals keep the arithmetic exact for any 64-bit offsets.
    offset_bounds = messages.groupBy("msg_partition").agg(
        F.min("msg_offset").cast("decimal(20, 0)").alias("lowest"),
        F.max("msg_offset").alias("highest"),
    )
    batch_index = expr(
        f"{batches:d} * (msg_offset - lowest) DIV (highest - lowest + 1)"
    )
    with_bounds = join_lookup(messages, offset_bounds, ["msg_partition"])
    return with_bounds.select(*messages.columns, batch_index.alias("delivery"))


def run_in_batches(
    spark: SparkSession,
    job: StreamJob,
    topic: FolderTopic,
    legs: Sequence[int],
    empty_batches: int = 0,
) -> DataFrame:
    """Replay an archived topic in arrival order and return the job's result.

    ``legs`` lists the number of batches to process each time the job starts, so ``[1, 2]``
    restarts it after the first of three batches. The last ``empty_batches`` batches are empty.
    """
    staged = stage_topic(topic.read(spark), sum(legs) - empty_batches, empty_batches)
    replay_topic = FolderTopic(staged.inbox, topic.name)
    run = create_archive_run(
        spark, topic.path, every_seconds=0, overrides=_ONE_BATCH_PER_DELIVERY
    )
    for num_batches in legs:
        staged.feed(job.start(replay_topic.stream(spark), run), num_batches)
    return job.result()
