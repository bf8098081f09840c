"""Publish export files as they arrive, rate-limited so that consumers can keep up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saleslens.plans.publishing.batches import DEFAULT_BATCH_SIZE, BatchPublisher
from saleslens.sources.payment_files import FILE_POSITION_COLUMNS, stream_files
from saleslens.sources.topics import Topic
from saleslens.streaming.runs import StreamRun
from saleslens.workspace import pin


def start_publisher(
    spark: SparkSession,
    input_dir: str,
    topic: Topic,
    run: StreamRun,
    files_per_batch: int = 1,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> StreamingQuery:
    """Publish rows from new files with their batch timestamp, and print each batch's row count.

    Each trigger reads at most ``files_per_batch`` files. If they hold more than ``batch_size``
    rows, the rows are published in several batches, spaced by the trigger interval.
    """
    publisher = BatchPublisher(topic, batch_size, run.every_seconds or 0)

    def publish_batch(payments: DataFrame, token: str) -> None:
        publisher.publish(pin(payments), FILE_POSITION_COLUMNS, token)

    payment_stream = stream_files(
        spark, input_dir, files_per_batch, keep=FILE_POSITION_COLUMNS
    )
    return run.each_batch(payment_stream, "file_publisher", publish_batch)
