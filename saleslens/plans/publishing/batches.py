"""Publish payments in bounded batches so that a large file does not cause a traffic spike."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from saleslens.operators.joins import join_lookup
from saleslens.operators.ordered import with_row_number
from saleslens.operators.totals import aggregate_by_group
from saleslens.plans.publishing.publish import encode_with_current_timestamp
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import parse_archived_payments, is_data_line
from saleslens.sources.topics import LIVE_TOPIC, FolderTopic, Topic
from saleslens.workspace import new_folder, pin

DEFAULT_BATCH_SIZE = 1_000_000
DEFAULT_DELAY_SECONDS = 0.5


def print_progress(messages: int) -> None:
    """Print the number of messages published in a batch."""
    print(f"published {messages:,} messages", flush=True)


@dataclass(frozen=True)
class BatchPublisher:
    """Publishes at most ``batch_size`` messages per batch and calls ``report`` with each count."""

    topic: Topic
    batch_size: int = DEFAULT_BATCH_SIZE
    delay_seconds: float = DEFAULT_DELAY_SECONDS
    report: Callable[[int], object] = print_progress

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError("a batch must hold at least one message")

    def publish(
        self,
        payments: DataFrame,
        order_by: Sequence[str],
        idempotency_token: str | None = None,
    ) -> DataFrame:
        """Publish all rows with the current time as payment date and return them with ``batch_no``.

        Rows are numbered once on the executors and staged in an outbox partitioned by batch. Every
        batch but the last is full, and timestamps increase from batch to batch. Retrying with the
        same ``idempotency_token`` produces the same batches with the same per-batch tokens.
        """
        spark = payments.sparkSession
        path = new_folder(payments.sparkSession, "outbox")
        batch_no = expr(f"(row_no - 1) DIV {self.batch_size:d} + 1")
        numbered_df = with_row_number(payments, [], order_by).withColumn(
            "batch_no", batch_no
        )
        numbered_df.write.parquet(path, partitionBy="batch_no")
        reader = spark.read.schema(numbered_df.schema)
        outbox = reader.parquet(path)
        total_rows = outbox.count()
        # Empty input still writes one empty batch, so that a folder topic gets created.
        for batch_number, offset in enumerate(
            range(0, max(total_rows, 1), self.batch_size), 1
        ):
            if offset:
                time.sleep(self.delay_seconds)
            batch_df = (
                reader.parquet(f"{path}/batch_no={batch_number}")
                if total_rows
                else outbox
            )
            messages = encode_with_current_timestamp(batch_df.select(*PAYMENT_FIELDS))
            self.topic.write(
                messages, idempotency_token and f"{idempotency_token}-{offset}"
            )
            self.report(min(self.batch_size, total_rows - offset))
        return outbox

    def publish_lines(self, lines: DataFrame) -> DataFrame:
        """Publish archived lines ordered by their file's earliest arrival, file name and line number."""
        arrival_times = lines.groupBy("file_name").agg(
            F.min("landed_at").alias("arrived_at")
        )
        payments = parse_archived_payments(lines, keep=["file_name", "line_no"])
        order_by = ["arrived_at", "file_name", "line_no"]
        return self.publish(
            join_lookup(payments, arrival_times, ["file_name"]), order_by
        )


def build_batch_report(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Report each batch's last source line and message totals. Messages in a batch share a payment date."""
    last_position = max_by(struct("file_name", "line_no"), "row_no")
    batch_ends = outbox.groupBy("batch_no").agg(
        last_position.file_name.alias("last_file"),
        last_position.line_no.alias("last_line"),
    )
    totals = aggregate_by_group(
        decode_payments(messages, ["amount", "payment_date"]),
        [col("payment_date").alias("published_at")],
        count("*").alias("messages"),
    )
    batch_totals = with_row_number(pin(totals), [], ["published_at"], "batch_no")
    return batch_ends.join(batch_totals, "batch_no").select(
        *batch_ends.columns, "messages", "orders", "sales", "published_at"
    )


def publish_in_bounded_batches(
    spark: SparkSession, data_dir: str, batches: int = 8
) -> DataFrame:
    """Publish the export lines in equal batches (eight by default) and report the totals received."""
    lines = datasets.read_file_lines(spark, data_dir)
    batch_size = max(1, math.ceil(lines.filter(is_data_line()).count() / batches))
    topic = FolderTopic.inside(new_folder(spark, "publish"), LIVE_TOPIC)
    outbox = BatchPublisher(topic, batch_size).publish_lines(lines)
    return build_batch_report(outbox, topic.read(spark))
