"""Ingest the live topic into validated, deduplicated or current-state tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from saleslens.functions.amounts import is_valid_payment
from saleslens.functions.columns import all_not_null
from saleslens.functions.text import decode_utf8
from saleslens.operators.labelling import union_labelled
from saleslens.operators.picking import last_per_group
from saleslens.operators.repeats import deduplicate_stream
from saleslens.schemas import (
    MESSAGE_TYPES,
    PAYMENT_FIELDS,
    POSITION_COLUMNS,
    RECEIVED_PAYMENT_TYPES,
    VERSION_ORDER,
    to_ddl,
)
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.routed import RoutedTables
from saleslens.sources.tables import KeyedTable
from saleslens.streaming.jobs import StreamJob
from saleslens.streaming.replay import run_in_batches
from saleslens.streaming.runs import StreamRun
from saleslens.workspace import new_folder

LANDING_TABLES = RoutedTables(
    {"payments": RECEIVED_PAYMENT_TYPES, "dead_letters": MESSAGE_TYPES}
)


class ValidatedLanding(StreamJob):
    """Route valid payments to a table and raw invalid messages to dead letters, exactly once."""

    name = "screened_landing"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        destination = when(is_valid_payment(), "payments").otherwise("dead_letters")
        decoded = decode_payments(messages, keep=messages.columns)
        routed = decoded.withColumn("destination", destination)
        return run.start(
            self.spark, LANDING_TABLES.stream_writer(routed, self.path), self.name
        )

    def result(self) -> DataFrame:
        """Return each message's destination. Use ``LANDING_TABLES`` to read the full tables."""
        raw_bytes = octet_length("msg_value").cast("bigint").alias("raw_bytes")
        columns_by_table = {
            "payments": ["payment_id", "amount"],
            "dead_letters": [raw_bytes],
        }
        tables = {
            name: LANDING_TABLES.read(self.spark, self.path, name).select(
                *POSITION_COLUMNS, *columns
            )
            for name, columns in columns_by_table.items()
        }
        combined = union_labelled("destination", tables)
        return combined.select(
            *POSITION_COLUMNS, "destination", "payment_id", "amount", "raw_bytes"
        )


class MessageDeduplicator(StreamJob):
    """Deduplicate messages by key, value and timestamp, and append them to a folder.

    Without a watermark a duplicate may arrive arbitrarily late, so state is kept for every message:
    its key, its timestamp and the SHA-256 of its value rather than the value itself.
    """

    name = "resend_filter"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        hashed = messages.withColumn("digest", unhex(sha2("msg_value", 256)))
        deduped = deduplicate_stream(
            hashed, ["msg_key", "digest", "msg_timestamp"]
        ).drop("digest")
        writer = deduped.writeStream.format("parquet").option("path", self.path)
        return run.start(self.spark, writer, self.name)

    def result(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(MESSAGE_TYPES)).parquet(self.path)


class CurrentPayments(StreamJob):
    """Maintain a table of the latest payment per key; a message with a null value deletes its key.

    Rows carry their message's timestamp and position, and deletes are kept as tombstones, so a late
    message or a retried batch cannot overwrite a newer row or restore a deleted one.
    """

    name = "current_payments"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["msg_key"], newest_by=VERSION_ORDER)

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        keyed = messages.filter(all_not_null("msg_key")).withColumn(
            "deleted", isnull("msg_value")
        )
        changes = decode_payments(keyed, keep=["msg_key", *VERSION_ORDER, "deleted"])
        return run.each_batch(changes, self.name, self._apply)

    def _apply(self, changes: DataFrame, token: str) -> None:
        self.table.upsert(last_per_group(changes, ["msg_key"], VERSION_ORDER), token)

    def result(self) -> DataFrame:
        active = self.table.current().filter(~col("deleted"))
        return active.select(decode_utf8("msg_key"), "msg_timestamp", *PAYMENT_FIELDS)


def stream_land_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live topic with a restart halfway, and return each message's destination."""
    job = ValidatedLanding(spark, new_folder(spark, "landing"))
    return run_in_batches(spark, job, datasets.live_topic(data_dir), legs=[1, 1])


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in three batches and return the deduplicated messages."""
    job = MessageDeduplicator(spark, new_folder(spark, "distinct-messages"))
    messages = run_in_batches(spark, job, datasets.live_topic(data_dir), legs=[3])
    fields = ["payment_id", "amount", "country"]
    payments = decode_payments(messages, fields, keep=["msg_key", "msg_timestamp"])
    return payments.select(decode_utf8("msg_key"), "msg_timestamp", *fields)


def stream_current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in three batches into a current-state table of payments."""
    job = CurrentPayments(spark, new_folder(spark, "current-payments"))
    return run_in_batches(spark, job, datasets.live_topic(data_dir), legs=[3])
