"""Message topics backed by a Kafka broker or by a Parquet folder with the same schema.

Jobs are written against ``Topic`` and run unchanged on either.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    current_timestamp,
    date_trunc,
    isnull,
    lit,
    map_entries,
    monotonically_increasing_id,
    spark_partition_id,
)

from saleslens.schemas import MESSAGE_TYPES, TOPIC_PARTITION, to_ddl
from saleslens.sources.folders import Folder, create_file_stream_reader

PAYMENT_TOPIC = "topicA"
SUMMARY_TOPIC = "topicB"
LIVE_TOPIC = "topicC"

TOKEN_HEADER = "saleslens-batch"
ATTEMPT_HEADER = "saleslens-attempt"

# Maps the columns of Spark's Kafka source to this project's column names.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}
_KAFKA_EARLIEST = -2
_CREATE_TIME_TYPE = 0

# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_OFFSETS_PER_WRITE = 2**33

# Offsets by topic name and partition number. Partitions may be omitted.
Offsets = Mapping[str, Mapping[int, int]]


class Topic(Protocol):
    """A named message log, read with the ``schemas.MESSAGE_TYPES`` schema."""

    name: str

    def read(self, spark: SparkSession, start: Offsets | None = None) -> DataFrame:
        """Read the available messages. Partitions listed in ``start`` begin at that offset."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages from the earliest offset."""

    def write(self, messages: DataFrame, token: str | None = None) -> None:
        """Append ``msg_key`` and ``msg_value``. ``token`` identifies the write across retries."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector on the classpath.

    ``client`` holds Kafka client properties such as ``security.protocol`` or ``sasl.jaas.config``.
    They are passed through unchanged on every read and write, and are excluded from ``repr``.

    A read from saved offsets seeks to them. The connector needs an offset for every partition and
    fails if the topic has any beyond the highest saved one; set ``partitions`` in that case.

    Retried writes have at-least-once delivery, which is all the connector guarantees. Records
    carry the token and an attempt id as headers, so consumers can detect duplicates.
    """

    bootstrap_servers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int | None = None
    messages_per_task: int = 2_000_000
    messages_per_batch: int | None = None

    def read(self, spark: SparkSession, start: Offsets | None = None) -> DataFrame:
        options = {**self._read_options(), "endingOffsets": "latest"}
        if saved_offsets := (start or {}).get(self.name):
            partitions = range(max(max(saved_offsets) + 1, self.partitions or 0))
            offsets = {
                number: saved_offsets.get(number, _KAFKA_EARLIEST)
                for number in partitions
            }
            options["startingOffsets"] = json.dumps({self.name: offsets})
        records = spark.read.format("kafka").options(**options).load()
        return filter_from_offsets(_from_kafka_records(records), start)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._read_options()
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return _from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def write(self, messages: DataFrame, token: str | None = None) -> None:
        records = messages.select("msg_key", "msg_value").toDF("key", "value")
        if token:
            headers = (
                TOKEN_HEADER,
                token.encode(),
                ATTEMPT_HEADER,
                uuid.uuid4().hex.encode(),
            )
            records = records.withColumn(
                "headers", map_entries(create_map(*map(lit, headers)))
            )
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        properties = {**self.client, "bootstrap.servers": self.bootstrap_servers}
        return {
            f"kafka.{key.removeprefix('kafka.')}": value
            for key, value in properties.items()
        }

    def _read_options(self) -> dict[str, str]:
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, one task reads a whole partition regardless of its size.
            "maxRecordsPerPartition": str(self.messages_per_task),
        }


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, used to archive a Kafka topic or to run without a broker.

    Each write is committed atomically as a new subfolder, and a retry with the same token is
    skipped. Each task writes its own partition; offsets increase across writes but are not
    contiguous. Only one writer at a time is supported.
    """

    path: str
    name: str
    bytes_per_batch: int | None = None

    @classmethod
    def inside(cls, parent: str, name: str) -> "FolderTopic":
        """Return the topic stored at ``parent/name``."""
        return cls(f"{parent}/{name}", name)

    def read(self, spark: SparkSession, start: Offsets | None = None) -> DataFrame:
        reader = spark.read.schema(to_ddl(MESSAGE_TYPES))
        return filter_from_offsets(
            reader.parquet(self.path, recursiveFileLookup=True), start
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = create_file_stream_reader(spark, to_ddl(MESSAGE_TYPES))
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.parquet(self.path)

    def write(self, messages: DataFrame, token: str | None = None) -> None:
        folder = Folder(messages.sparkSession, self.path)
        write_dir = f"write-{token or uuid.uuid4().hex}"
        if folder.exists(write_dir):
            # Spark commits streaming state only when a batch is evaluated, so force a no-op write.
            messages.write.save(format="noop", mode="append")
            return
        last_claim = folder.last_number(_offset_claim_file)
        folder.write_text(_offset_claim_file(last_claim + 1), write_dir)
        row_in_task = monotonically_increasing_id() % _OFFSETS_PER_WRITE
        metadata = {
            "topic": lit(self.name),
            "msg_partition": spark_partition_id(),
            "msg_offset": row_in_task + last_claim * _OFFSETS_PER_WRITE,
            "msg_timestamp": date_trunc("millisecond", current_timestamp()),
            "timestamp_type": lit(_CREATE_TIME_TYPE),
        }
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        _with_message_types(messages.withColumns(metadata)).write.parquet(
            f"{folder.path}/{staging_dir}"
        )
        folder.publish(staging_dir, write_dir)


def _offset_claim_file(number: int) -> str:
    """Return the path of the file that reserves a write's offset range. Readers ignore it."""
    return f"_claims/{number:012d}"


def _from_kafka_records(records: DataFrame) -> DataFrame:
    return _with_message_types(records.withColumnsRenamed(_KAFKA_COLUMNS))


def _with_message_types(messages: DataFrame) -> DataFrame:
    return messages.select(
        *(col(name).cast(dtype) for name, dtype in MESSAGE_TYPES.items())
    )


def filter_from_offsets(messages: DataFrame, start: Offsets | None) -> DataFrame:
    """Drop messages that precede their partition's starting offset."""
    offset_rows = [
        {"topic": topic, "msg_partition": partition, "start": offset}
        for topic, offsets in (start or {}).items()
        for partition, offset in offsets.items()
    ]
    if not offset_rows:
        return messages
    offset = col("msg_offset")
    # This coarse filter is pushed down to the scan, so Parquet can skip files already consumed.
    for topic, offsets in start.items():
        has_start = (col("topic") == topic) & _in_partitions(sorted(offsets))
        messages = messages.filter(
            ~has_start | (offset >= min(offsets.values(), default=0))
        )
    # Safe to broadcast: one row per partition, all of which the caller already holds in memory.
    offsets_df = broadcast(
        messages.sparkSession.createDataFrame(pa.Table.from_pylist(offset_rows))
    )
    return (
        messages.join(offsets_df, list(TOPIC_PARTITION), "left")
        .filter(isnull("start") | (offset >= col("start")))
        .select(*MESSAGE_TYPES)
    )


def _in_partitions(partition_ids: list[int]) -> Column:
    """Build a partition predicate, as a range where possible to suit Parquet min/max statistics."""
    if partition_ids and partition_ids[-1] - partition_ids[0] == len(partition_ids) - 1:
        return col("msg_partition").between(partition_ids[0], partition_ids[-1])
    return col("msg_partition").isin(partition_ids)
