"""Replay a time range of a topic by seeking to offsets, as a consumer would.

Messages are not ordered by timestamp, so this differs from a timestamp filter. It reads the
contiguous offset range per partition that a consumer gets by resolving both times on the broker.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from saleslens.operators.joins import LookupTable
from saleslens.operators.totals import aggregate_by_group
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.workspace import pin

DEFAULT_FROM = datetime(2024, 7, 15, tzinfo=UTC)
DEFAULT_UNTIL = datetime(2024, 8, 1, tzinfo=UTC)

_MAX_OFFSET = 2**63 - 1


def find_offsets_for_times(
    messages: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return each partition's first offset at or after each timestamp, or null if none exists."""

    def first_offset_since(timestamp: datetime) -> Column:
        return F.min(when(col("msg_timestamp") >= timestamp, col("msg_offset")))

    return messages.groupBy("msg_partition").agg(
        first_offset_since(since).alias("start_offset"),
        first_offset_since(until).alias("end_offset"),
    )


def filter_by_offset_range(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Filter each partition to ``[start_offset, end_offset)``. A null end offset is unbounded."""
    offset = col("msg_offset")
    first_offset = col("start_offset")
    last_offset = coalesce(col("end_offset") - 1, lit(_MAX_OFFSET))
    # Global bounds are pushed down to the scan, which skips most out-of-range messages.
    min_offset, max_offset = (
        offsets.filter(first_offset <= last_offset)
        .agg(F.min(first_offset), F.max(last_offset))
        .first()
    )
    return (
        LookupTable(offsets, ["msg_partition"])
        .join(
            messages.filter(offset.between(lit(min_offset), lit(max_offset))), "inner"
        )
        .filter(offset.between(first_offset, last_offset))
        .select(*messages.columns)
    )


def compute_replay_totals(
    messages: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return each partition's offset range for the period and the totals within that range."""
    offsets = pin(find_offsets_for_times(messages, since, until))
    payments = decode_payments(
        filter_by_offset_range(messages, offsets), ["amount"], ["msg_partition"]
    )
    totals = aggregate_by_group(
        payments, ["msg_partition"], count("*").alias("messages")
    )
    return (
        offsets.join(totals, "msg_partition", "left")
        .fillna(0, ["messages", "orders"])
        .select(*offsets.columns, "messages", "orders", "sales")
    )


def replay_time_range(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_FROM,
    until: datetime = DEFAULT_UNTIL,
) -> DataFrame:
    """Resolve a time range to payment topic offsets and aggregate the messages between them."""
    return compute_replay_totals(
        datasets.payment_topic(data_dir).read(spark), since, until
    )
