"""Inputs for the named queries: Parquet tables (files or folders) in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from saleslens.operators.row_ids import with_file_row_ids
from saleslens.schemas import COMMIT_TYPES, FILE_LINE_TYPES, PAYMENT_TYPES, to_ddl
from saleslens.sources.folders import create_file_stream_reader
from saleslens.sources.topics import LIVE_TOPIC, PAYMENT_TOPIC, FolderTopic

# Maximum micro-batch size when streaming a stored backlog.
_BACKLOG_BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{table}.parquet"


def payment_topic(data_dir: str) -> FolderTopic:
    """Return the archived payment topic: unkeyed messages, including resends and corrections."""
    path = table_path(data_dir, "payment_messages")
    return FolderTopic(path, PAYMENT_TOPIC, _BACKLOG_BYTES_PER_BATCH)


def live_topic(data_dir: str) -> FolderTopic:
    """Return the archived live topic: messages keyed by payment ID, including tombstones."""
    return FolderTopic(
        table_path(data_dir, "live_messages"), LIVE_TOPIC, _BACKLOG_BYTES_PER_BATCH
    )


def read_topics_by_table(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the payment and live topics into a dict keyed by table name."""
    return {
        "payment_messages": payment_topic(data_dir).read(spark),
        "live_messages": live_topic(data_dir).read(spark),
    }


def read_combined_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the payment and live topics."""
    return payment_topic(data_dir).read(spark).union(live_topic(data_dir).read(spark))


def history(spark: SparkSession, data_dir: str, row_ids: bool = False) -> DataFrame:
    """Read the previously loaded payments from the history table."""
    return read_payments(spark, table_path(data_dir, "payment_history"), row_ids)


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered export files, one row per line."""
    path = table_path(data_dir, "payment_file_lines")
    return spark.read.schema(to_ddl(FILE_LINE_TYPES)).parquet(path)


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of consumer offset commits."""
    return spark.read.schema(to_ddl(COMMIT_TYPES)).parquet(
        table_path(data_dir, "offset_commits")
    )


def read_payments(spark: SparkSession, path: str, row_ids: bool = False) -> DataFrame:
    """Read a Parquet payments table. ``row_ids`` adds an ID column to distinguish duplicates."""
    payments = (
        spark.read.schema(to_ddl(PAYMENT_TYPES)).parquet(path).select(*PAYMENT_TYPES)
    )
    return with_file_row_ids(payments) if row_ids else payments


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive of export lines as a stream."""
    reader = create_file_stream_reader(spark, to_ddl(FILE_LINE_TYPES))
    return reader.option("maxBytesPerTrigger", _BACKLOG_BYTES_PER_BATCH).parquet(path)
