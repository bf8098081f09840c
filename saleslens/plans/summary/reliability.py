"""Measure how duplicates and late-arriving data affect the topic's totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.calendar import utc_day
from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.operators.joins import SelectiveKeyFilter, join_lookup
from saleslens.operators.picking import first_per_group, last_per_group
from saleslens.operators.totals import aggregate_by_group
from saleslens.schemas import VERSION_ORDER
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.workspace import pin


def compare_gross_and_net_totals(messages: DataFrame) -> DataFrame:
    """Compare each country's totals before and after deduplicating by payment ID.

    The summary counts every resend and correction. The ``net_`` totals use only the latest message
    per payment, plus all messages with a null ID. Both exclude messages without a finite amount.
    """
    decoded = decode_payments(
        messages, ["payment_id", "amount", "country"], keep=VERSION_ORDER
    )
    versions = pin(decoded.filter(is_finite_amount()))
    latest = last_per_group(
        versions.filter(all_not_null("payment_id")), ["payment_id"], VERSION_ORDER
    )
    net_totals = aggregate_by_group(
        latest.union(versions.filter(isnull("payment_id"))), ["country"]
    )
    return (
        aggregate_by_group(versions, ["country"])
        .unionByName(
            net_totals.toDF("country", "net_sales", "net_orders"),
            allowMissingColumns=True,
        )
        .groupBy("country")
        .agg(*sum_columns("sales", "orders", "net_sales", "net_orders"))
        .fillna(0, ["net_sales", "net_orders"])
        .withColumn("repeated_share", 1 - col("net_orders") / col("orders"))
    )


def compute_completeness_by_delay(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate orders by payment day and arrival delay in days, with the cumulative share received.

    The shares indicate how long to wait before reporting a day's totals as final. Each payment is
    counted once, at its first message with a timestamp, payment date and finite amount, and is
    excluded if its ID is already in the history. Messages with a null ID are not deduplicated.
    """
    decoded = decode_payments(
        messages, ["payment_id", "amount", "payment_date"], VERSION_ORDER
    )
    valid_payments = pin(
        decoded.filter(
            all_not_null("payment_date", "msg_timestamp") & is_finite_amount()
        )
    )
    earliest = pin(
        first_per_group(
            valid_payments.filter(all_not_null("payment_id")),
            ["payment_id"],
            VERSION_ORDER,
        )
    )
    existing_ids = SelectiveKeyFilter(earliest.select("payment_id")).matching(
        history.select("payment_id")
    )
    new_payments = join_lookup(
        earliest, existing_ids.distinct(), ["payment_id"], "anti"
    )

    payment_day = utc_day("payment_date")
    delay_days = datediff(utc_day("msg_timestamp"), payment_day)
    arrivals = aggregate_by_group(
        new_payments.union(valid_payments.filter(isnull("payment_id"))),
        [payment_day.alias("payment_day"), delay_days.alias("days_later")],
    )
    day_window = Window.partitionBy("payment_day")
    cumulative_orders = F.sum("orders").over(day_window.orderBy("days_later"))
    return arrivals.withColumn(
        "known_share", cumulative_orders / F.sum("orders").over(day_window)
    )


def summary_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much resends and corrections inflate each country's summary totals."""
    return compare_gross_and_net_totals(datasets.payment_topic(data_dir).read(spark))


def daily_sales_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all of a payment day's orders to reach the topic."""
    messages = datasets.payment_topic(data_dir).read(spark)
    return compute_completeness_by_delay(messages, datasets.history(spark, data_dir))
