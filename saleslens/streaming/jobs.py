"""Base classes and helpers for streaming jobs that consume a topic."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saleslens.sources.tables import KeyedTable
from saleslens.streaming.runs import StreamRun


def with_watermark(messages: DataFrame, delay_minutes: int | None) -> DataFrame:
    """Set a watermark on the message timestamp, so a job can evict old state and drop late data.

    This bounds the state of jobs that group or compare by message time. None sets no watermark.
    """
    if delay_minutes is None:
        return messages
    return messages.withWatermark("msg_timestamp", f"{delay_minutes} minutes")


class StreamJob(ABC):
    """A job that consumes a message stream and keeps a durable output up to date."""

    name: ClassVar[str]

    @abstractmethod
    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start the job, resuming from the run's checkpoint if there is one."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed batch. Safe to read while the job runs."""


class RunningAggregate(StreamJob):
    """A streaming aggregation whose changed groups are upserted into a table after each batch.

    Unless ``with_watermark`` is applied, all messages are included and state is never evicted.
    """

    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.keys)

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate the messages to one row per combination of ``keys``."""

    def store(self, updates: DataFrame, token: str) -> None:
        """Upsert a batch's updated totals. They are absolute values, so retries are idempotent."""
        self.table.upsert(updates, token)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.each_batch(
            self.aggregate(messages), self.name, self.store, mode="update"
        )

    def result(self) -> DataFrame:
        return self.table.current()
