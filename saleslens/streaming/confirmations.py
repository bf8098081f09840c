"""Match payment messages with the export lines that confirm them, as both feeds arrive.

A stream-stream join would produce every message-line pair with the same id, and could not report
pending messages. Instead, the streaming state counts lines per id and landing time. The result
puts those counts and the messages on one timeline per payment id, where the number of lines in a
message's time range is the difference of two running counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from saleslens.functions.calendar import HOUR_MICROS
from saleslens.functions.columns import all_not_null
from saleslens.operators.ordered import Running, with_running_aggregates
from saleslens.schemas import POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import parse_archived_payments
from saleslens.streaming.jobs import RunningAggregate
from saleslens.streaming.replay import run_to_end
from saleslens.workspace import new_folder, pin

# On timestamp ties a line sorts between the range start and end, making both bounds inclusive.
_RANGE_START, _LINE, _RANGE_END = 0, 1, 2


class FileConfirmations(RunningAggregate):
    """Track the count and earliest landing time of matching lines in each message's time range.

    ``lines`` is the stream of archived export lines. Either side may arrive first, with any delay.
    Each batch stores its messages and the updated line counts without reading the table.
    """

    name = "file_confirmations"
    keys = ("payment_id", "time", *POSITION_COLUMNS)

    def __init__(
        self, spark: SparkSession, path: str, lines: DataFrame, within_hours: int = 48
    ):
        super().__init__(spark, path)
        self.lines = lines
        self.reach = within_hours * HOUR_MICROS

    def aggregate(self, messages: DataFrame) -> DataFrame:
        def to_events(payments: DataFrame, timestamp_col: str) -> DataFrame:
            events = payments.withColumn("time", unix_micros(timestamp_col)).drop(
                timestamp_col
            )
            return events.filter(all_not_null("payment_id", "time"))

        decoded = decode_payments(
            messages, ["payment_id"], keep=[*POSITION_COLUMNS, "msg_timestamp"]
        )
        line_events = to_events(
            parse_archived_payments(self.lines, keep=["landed_at"]), "landed_at"
        )
        counts = line_events.groupBy("payment_id", "time").agg(
            count("*").alias("lines")
        )
        return to_events(decoded, "msg_timestamp").unionByName(
            counts, allowMissingColumns=True
        )

    def result(self) -> DataFrame:
        return count_nearby_lines(pin(self.table.current()), self.reach)


def count_nearby_lines(events: DataFrame, tolerance_micros: int) -> DataFrame:
    """Count the lines with the same payment id within ``tolerance_micros`` of each message."""
    is_line = col("kind") == _LINE
    running_counts = with_running_aggregates(
        _build_timeline(events, tolerance_micros),
        ["payment_id"],
        ["point", "kind", *POSITION_COLUMNS],
        lines_ahead=Running(F.sum, zeroifnull("lines"), backward=True),
        next_line=Running(F.min, when(is_line, col("point")), backward=True),
    )
    # Each message has two rows, one for each bound of its range.
    confirmations = F.max("lines_ahead") - F.min("lines_ahead")
    confirmed_at = when(confirmations > 0, timestamp_micros(F.min("next_line")))
    return (
        running_counts.filter(~is_line)
        .groupBy(*POSITION_COLUMNS, "payment_id")
        .agg(confirmations.alias("confirmations"), confirmed_at.alias("confirmed_at"))
    )


def _build_timeline(events: DataFrame, tolerance_micros: int) -> DataFrame:
    """Explode events into one ``point`` per line count and one per bound of a message's range."""

    def make_point(offset: int, kind: int) -> Column:
        return struct((col("time") + offset).alias("point"), lit(kind).alias("kind"))

    bounds = array(
        make_point(-tolerance_micros, _RANGE_START),
        make_point(tolerance_micros, _RANGE_END),
    )
    points = when(all_not_null("lines"), array(make_point(0, _LINE))).otherwise(bounds)
    return events.select("*", inline(points))


def stream_file_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the payment topic and the export lines, and confirm messages within 48 hours."""
    lines = datasets.stream_lines(
        spark, datasets.table_path(data_dir, "payment_file_lines")
    )
    job = FileConfirmations(spark, new_folder(spark, "confirmations"), lines)
    return run_to_end(spark, job, datasets.payment_topic(data_dir))
