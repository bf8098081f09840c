"""Cumulative and rolling 24-hour customer spend as of each payment.

A sliding window frame would re-sum the last 24 hours for every row, and subtracting running sums
would be corrupted by a single huge or infinite amount. Instead, each payment produces two events:
the payment itself and an expiry exactly one day later. The 24-hour spend is then today's payments
up to now plus today's expiries after now, which are two ordinary running sums.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    when,
)

from saleslens.functions.calendar import DAY_MICROS, DAY_SECONDS, period_index
from saleslens.functions.columns import all_not_null, sum_of, sum_columns
from saleslens.operators.ordered import Running, compute_slice_offsets
from saleslens.operators.row_ids import ROW_ID, select_with_row_ids
from saleslens.operators.slicing import SLICE_COLUMN, RangeSlicer
from saleslens.sources import datasets
from saleslens.workspace import pin

_PAYMENT_COLUMNS = ("payment_id", "customer_id", "payment_date", "amount")


def compute_running_spend(payments: DataFrame) -> DataFrame:
    """Add customer running totals to each payment, including payments with the same timestamp."""
    events = _with_window_expiry_rows(
        payments.filter(all_not_null("customer_id", "payment_date"))
    )
    slicer = RangeSlicer(
        events, ["customer_id"], ["day", "time", "is_payment"], 2 * payments.count()
    )
    events = slicer.assign(events)
    totals = _totals_within_slices(slicer.spread(events), slicer.piece)
    if slicer.has_cuts:
        totals = _add_cross_slice_totals(totals, slicer, events)
    return totals.select(
        *_PAYMENT_COLUMNS, "spend_to_date", "orders_to_date", "spend_24h"
    )


def _with_window_expiry_rows(payments: DataFrame) -> DataFrame:
    """Emit payment and expiry events by ``day`` and ``time`` of day; expiry amounts go in ``echo``."""
    is_payment = col("is_payment")
    day = period_index("payment_date", DAY_SECONDS) + when(is_payment, 0).otherwise(1)
    detail_columns = [name for name in _PAYMENT_COLUMNS if name != "customer_id"]
    return (
        select_with_row_ids(payments, *_PAYMENT_COLUMNS)
        .withColumn("is_payment", explode(lit([True, False])))
        .select(
            ROW_ID,
            "customer_id",
            "is_payment",
            day.alias("day"),
            pmod(unix_micros("payment_date"), DAY_MICROS).alias("time"),
            when(~is_payment, col("amount")).alias("echo"),
            *(when(is_payment, col(name)).alias(name) for name in detail_columns),
        )
    )


def _totals_within_slices(events: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Return the payment events with partial totals computed within their own slice."""
    pending_expiries = Running(F.sum, "echo", backward=True)
    daily_window = Window.partitionBy(*partition_columns, "day").orderBy("time")
    cumulative_window = Window.partitionBy(*partition_columns).orderBy("day", "time")
    return (
        events.withColumn(
            "yesterday",
            pending_expiries.over([*partition_columns, "day"], ["time", "is_payment"]),
        )
        .filter("is_payment")
        .withColumn("today", F.sum("amount").over(daily_window))
        .withColumn("spend_24h", sum_of("yesterday", "today"))
        .withColumn("spend_to_date", F.sum("amount").over(cumulative_window))
        .withColumn("orders_to_date", count("amount").over(cumulative_window))
    )


def _add_cross_slice_totals(
    totals: DataFrame, slicer: RangeSlicer, events: DataFrame
) -> DataFrame:
    """Add offsets from other slices where a boundary splits a skewed customer, day or timestamp."""
    events = events.withColumn("orders", isnotnull("amount").cast("int"))
    customer_keys, day_keys, time_keys = (
        ["customer_id", "day", "time"][:n] for n in (1, 2, 3)
    )
    skewed_events = events.filter(slicer.is_cut(customer_keys))
    daily_slice_totals = pin(
        skewed_events.groupBy(*day_keys, SLICE_COLUMN).agg(
            *sum_columns("amount", "orders", "echo")
        )
    )

    running_spend = Running(F.sum, "amount")
    running_orders = Running(F.sum, "orders")
    backward_sums = {
        name: Running(F.sum, name, backward=True)
        for name in ("amount", "orders", "echo")
    }
    for offsets in (
        compute_slice_offsets(
            slicer,
            daily_slice_totals,
            customer_keys,
            past_spend=running_spend,
            past_orders=running_orders,
        ),
        compute_slice_offsets(
            slicer,
            daily_slice_totals,
            day_keys,
            earlier_today=running_spend,
            later_echoes=backward_sums["echo"],
        ),
        compute_slice_offsets(
            slicer,
            events,
            time_keys,
            tied=backward_sums["amount"],
            tied_orders=backward_sums["orders"],
        ),
    ):
        totals = offsets.join(totals)
    return totals.withColumns(
        {
            "spend_to_date": sum_of("past_spend", "spend_to_date", "tied"),
            "orders_to_date": sum_of("past_orders", "orders_to_date", "tied_orders"),
            "spend_24h": sum_of("earlier_today", "spend_24h", "tied", "later_echoes"),
        }
    )


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's cumulative and rolling 24-hour spend to each payment."""
    return compute_running_spend(datasets.history(spark, data_dir, row_ids=True))
