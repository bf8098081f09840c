"""Starting and stopping streaming queries."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from saleslens import settings
from saleslens.workspace import new_folder

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Spark's default state store holds all state on the heap. RocksDB spills it to disk.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so overrides must not be applied concurrently.
_START_LOCK = threading.Lock()

# Takes a micro-batch and an idempotency token that is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    Without ``every_seconds``, the query processes the available input and stops. Restarting with
    the same ``checkpoint`` resumes it. ``overrides`` are Spark settings for this query. ``suffix``
    is appended to the query name, which must be unique among a session's active queries.
    """

    checkpoint: str
    every_seconds: float | None = None
    overrides: Mapping[str, str] = field(default_factory=dict)
    suffix: str = ""

    @classmethod
    def one_off(cls, spark: SparkSession, **kwargs) -> "StreamRun":
        """Create a run with a new checkpoint and unique suffix, so runs of a job can overlap."""
        return cls(
            new_folder(spark, "progress"), suffix=f"_{uuid.uuid4().hex[:8]}", **kwargs
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start a writer as a named query."""
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every_seconds * 1000:.0f} milliseconds"
            )
        with _START_LOCK, settings.applied(
            spark, {**_get_state_store_defaults(spark), **self.overrides}
        ):
            return writer.start(
                queryName=name + self.suffix, checkpointLocation=self.checkpoint
            )

    def each_batch(
        self, stream: DataFrame, name: str, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a named query that passes each micro-batch to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is checkpointed: it survives restarts and changes with a new checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer, name)


def _get_state_store_defaults(spark: SparkSession) -> Mapping[str, str]:
    return {} if spark.conf.get(_STATE_PROVIDER, None) else _ROCKSDB_STATE_CONF


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the ``with`` block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Wait until the query has processed everything that arrived before this call."""
    # The first call can return early if a source poll began before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()
