"""Capacity planning for brokers and consumers: peak throughput and log compaction savings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    max_by,
    min_by,
    negative,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from saleslens.functions.calendar import MINUTE_SECONDS, period_start
from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.schemas import TOPIC_PARTITION
from saleslens.sources import datasets


def compute_peak_rates(messages: DataFrame) -> DataFrame:
    """Return each partition's peak minutes by message count and by bytes (earliest on ties)."""
    minute_totals = (
        messages.filter(all_not_null("msg_timestamp"))
        .groupBy(
            *TOPIC_PARTITION,
            period_start("msg_timestamp", MINUTE_SECONDS).alias("minute"),
        )
        .agg(count("*").alias("messages"), F.sum(_message_bytes()).alias("bytes"))
    )
    return minute_totals.groupBy(*TOPIC_PARTITION).agg(
        min_by("minute", struct(negative("messages"), "minute")).alias("peak_minute"),
        F.max("messages").alias("peak_messages"),
        avg("messages").alias("mean_messages"),
        min_by("minute", struct(negative("bytes"), "minute")).alias(
            "peak_bytes_minute"
        ),
        F.max("bytes").alias("peak_bytes"),
        count("*").alias("active_minutes"),
    )


def simulate_compaction(messages: DataFrame) -> DataFrame:
    """Compute the messages and bytes each partition would retain after log compaction.

    A compacted topic rejects ``unkeyed`` messages and removes tombstoned keys (``deleted_keys``). It
    keeps each key's highest offset, so for ``stale_keys`` a late message would replace a newer one.
    """
    last_is_latest = max_by("msg_timestamp", "msg_offset").eqNullSafe(
        F.max("msg_timestamp")
    )
    key_stats = messages.groupBy(*TOPIC_PARTITION, "msg_key").agg(
        count("*").alias("messages"),
        F.sum(_message_bytes()).alias("bytes"),
        max_by(_message_bytes(), "msg_offset").alias("last_bytes"),
        max_by(isnull("msg_value"), "msg_offset").alias("deleted"),
        (~last_is_latest).alias("stale"),
    )
    has_key = all_not_null("msg_key")
    is_retained = has_key & ~col("deleted")
    return key_stats.groupBy(*TOPIC_PARTITION).agg(
        *sum_columns("messages", "bytes"),
        count_if(is_retained).alias("kept_messages"),
        F.sum(when(is_retained, col("last_bytes")).otherwise(0)).alias("kept_bytes"),
        F.sum(when(~has_key, col("messages")).otherwise(0)).alias("unkeyed"),
        count_if(has_key & col("deleted")).alias("deleted_keys"),
        count_if(has_key & col("stale")).alias("stale_keys"),
    )


def _message_bytes() -> Column:
    return zeroifnull(octet_length("msg_key")) + zeroifnull(octet_length("msg_value"))


def topic_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak minute for each partition of both topics, to size consumers and batches."""
    return compute_peak_rates(datasets.read_combined_topics(spark, data_dir))


def topic_compaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the savings from compacting the live topic and how many keys would keep a stale value."""
    return simulate_compaction(datasets.live_topic(data_dir).read(spark))
