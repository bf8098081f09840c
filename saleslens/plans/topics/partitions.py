"""Audit topic partitions for skew, missing offsets and null keys or values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    shiftright,
    split,
    trim,
    zeroifnull,
)

from saleslens.functions.columns import sum_columns
from saleslens.operators.labelling import union_labelled
from saleslens.operators.ordered import Running, with_running_aggregates
from saleslens.sources import datasets
from saleslens.workspace import pin

_PARTITION_KEYS = ["source_name", "msg_partition"]


def audit_partitions(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of metrics per partition of each topic, without decoding payloads.

    Finding the largest gap would normally require sorting every offset. Instead, offsets are
    packed into 64-bit bitmaps before the shuffle, and only one row per bitmap is sorted.
    """
    bucket_stats = pin(_aggregate_offset_bitmaps(union_labelled("source_name", topics)))
    previous_end = Running(F.max, "last_offset", exclusive=True)
    gap_before = col("first_offset") - col("previous_end") - 1
    offset_span = F.max("last_offset") - F.min("first_offset") + 1
    return (
        with_running_aggregates(
            bucket_stats, _PARTITION_KEYS, ["first_offset"], previous_end=previous_end
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            *sum_columns("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (offset_span - F.sum("messages")).alias("missing_offsets"),
            F.max(greatest("gap_inside", gap_before)).alias("largest_gap"),
            *sum_columns("null_keys", "null_values", "value_bytes"),
        )
    )


def _aggregate_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Compute counts and the largest internal offset gap for each bucket of 64 offsets."""
    offset_bit = expr("shiftleft(1L, int(msg_offset & 63))")
    trimmed_bitmap = trim(F.bin(bit_or(offset_bit)), lit("0"))
    return messages.groupBy(
        *_PARTITION_KEYS, shiftright("msg_offset", 6).alias("word")
    ).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        length(array_max(split(trimmed_bitmap, "1+"))).alias("gap_inside"),
        count_if(isnull("msg_key")).alias("null_keys"),
        count_if(isnull("msg_value")).alias("null_values"),
        F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the partitions of the payment and live topics before relying on their totals."""
    return audit_partitions(datasets.read_topics_by_table(spark, data_dir))
