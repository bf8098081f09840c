"""Measure out-of-order lateness within partitions and the delay from payment to message."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from saleslens.functions.calendar import (
    LATENESS_MINUTES,
    MINUTE_MICROS,
    SECOND_MICROS,
    micros_between,
    utc_day,
)
from saleslens.operators.ordered import (
    Running,
    with_running_across_slices,
    compute_slice_offsets,
)
from saleslens.operators.quantiles import exact_quantiles, value_counts
from saleslens.operators.slicing import SLICE_COLUMN, RangeSlicer
from saleslens.schemas import POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments

CANDIDATE_LIMITS = (1, 5, LATENESS_MINUTES, 30, 60, 240)


def with_lateness(messages: DataFrame) -> DataFrame:
    """Decode amount and country, and add lateness against the partition's prior max timestamp.

    ``behind_us`` is negative if the message sets a new maximum, and null if either time is missing.
    """
    slicer = RangeSlicer(messages, ["msg_partition"], ["msg_offset"])
    running_max = Running(F.max, "msg_timestamp", exclusive=True)
    sliced = slicer.assign(messages)
    slice_offsets = compute_slice_offsets(
        slicer, sliced, ["msg_partition"], newest_before=running_max
    )
    # Only the main pass needs the payload, and decoding it first keeps the shuffled rows narrow.
    payments = decode_payments(
        sliced,
        ["amount", "country"],
        [*POSITION_COLUMNS, "msg_timestamp", SLICE_COLUMN],
    )
    return (
        with_running_across_slices(
            slicer, payments, slice_offsets, newest_before=running_max
        )
        .withColumn("behind_us", micros_between("msg_timestamp", "newest_before"))
        .drop(SLICE_COLUMN)
    )


def find_late_messages(
    messages: DataFrame, limit_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Return messages over the lateness limit, which a watermark with that delay may drop."""
    late_seconds = floor(col("behind_us") / SECOND_MICROS).alias("late_seconds")
    return (
        with_lateness(messages)
        .filter(col("behind_us") > limit_minutes * MINUTE_MICROS)
        .select(
            *POSITION_COLUMNS,
            "msg_timestamp",
            "newest_before",
            late_seconds,
            "amount",
            "country"
        )
    )


def evaluate_lateness_limits(
    messages: DataFrame, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Return the count, share and total sales of late messages for each limit in minutes."""

    def build_limit_metrics(minutes: int) -> Column:
        is_late = col("behind_us") > minutes * MINUTE_MICROS
        return struct(
            lit(minutes).alias("limit_minutes"),
            count_if(is_late).alias("late_messages"),
            try_divide(count_if(is_late), count("msg_timestamp")).alias("late_share"),
            F.sum(when(is_late, col("amount"))).alias("late_sales"),
        )

    return with_lateness(messages).select(
        inline(array(*map(build_limit_metrics, limits)))
    )


def compute_daily_delays(
    messages: DataFrame, limit_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Compute counts and exact quantiles of payment-to-message delay per UTC message day."""

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    delays = decode_payments(messages, ["payment_date"], keep=["msg_timestamp"]).select(
        utc_day("msg_timestamp").alias("message_day"),
        micros_between("payment_date", "msg_timestamp").alias("delay"),
    )
    daily_stats = exact_quantiles(
        value_counts(delays, ["message_day"], "delay"),
        ["message_day"],
        "delay",
        {"median_delay_us": Fraction(1, 2), "p99_delay_us": Fraction(99, 100)},
        F.max("delay").alias("max_delay_us"),
        F.sum("copies").alias("messages"),
        count_messages_if(col("delay") < 0).alias("early"),
        count_messages_if(col("delay") > limit_minutes * MINUTE_MICROS).alias(
            "over_limit"
        ),
    )
    count_columns = ["messages", "early", "over_limit"]
    return daily_stats.select(
        "message_day", *count_columns, "median_delay_us", "p99_delay_us", "max_delay_us"
    )


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live topic messages that exceed the ten-minute lateness limit."""
    return find_late_messages(datasets.live_topic(data_dir).read(spark))


def lateness_limit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential data loss on the live topic for each candidate lateness limit."""
    return evaluate_lateness_limits(datasets.live_topic(data_dir).read(spark))


def payment_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily publish delay to assess message time as a proxy for payment time."""
    return compute_daily_delays(datasets.payment_topic(data_dir).read(spark))
