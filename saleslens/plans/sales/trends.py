"""Sales over time, by sliding window and by day.

Payments are pre-aggregated, so window functions process one row per country and day regardless of
payment volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, unix_micros

from saleslens.functions.calendar import utc_day
from saleslens.functions.columns import all_not_null
from saleslens.operators.picking import last_per_group
from saleslens.operators.series import fill_missing_days
from saleslens.operators.totals import (
    TEN_MINUTE_WINDOWS,
    SlidingWindows,
    aggregate_by_group,
    aggregate_by_window,
)
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments


def aggregate_daily_sales(payments: DataFrame) -> DataFrame:
    """Aggregate ``sales`` and ``orders`` by country and ``payment_day``, for days with payments."""
    dated_payments = payments.filter(all_not_null("payment_date"))
    return aggregate_by_group(
        dated_payments, ["country", utc_day("payment_date").alias("payment_day")]
    )


def compute_daily_trend(payments: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per country with rolling seven-day and cumulative sales."""
    return fill_missing_days(
        aggregate_daily_sales(payments), ["country"], "payment_day"
    ).select(
        "country",
        "payment_day",
        "orders",
        "sales",
        F.sum("sales").over(_day_window(-6, 0)).alias("sales_7d"),
        F.sum("sales")
        .over(_day_window(Window.unboundedPreceding, 0))
        .alias("sales_to_date"),
    )


def compute_order_count_zscores(
    payments: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compute the z-score of each daily order count against the preceding ``baseline_days`` days.

    Days with no orders are also scored, so that feed outages are detected.
    """
    daily_orders = aggregate_daily_sales(
        payments.filter(all_not_null("amount", "country"))
    ).drop("sales")
    baseline_window = _day_window(-baseline_days, -1)
    return (
        fill_missing_days(daily_orders, ["country"], "payment_day")
        .select(
            "*",
            avg("orders").over(baseline_window).alias("usual_orders"),
            stddev_samp("orders").over(baseline_window).alias("spread"),
            count("*").over(baseline_window).alias("earlier_days"),
        )
        .filter(col("earlier_days") == baseline_days)
        .drop("earlier_days")
        .withColumn("score", try_divide(col("orders") - col("usual_orders"), "spread"))
    )


def _day_window(start: int, end: int) -> WindowSpec:
    """Return a per-country window frame in days from the current row. Requires a gap-filled series."""
    return Window.partitionBy("country").orderBy("payment_day").rowsBetween(start, end)


def find_peak_windows(
    payments: DataFrame, windows: SlidingWindows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Return each country's peak sales window (earliest on ties) and its active window count."""
    totals = aggregate_by_window(
        payments.filter(all_not_null("amount")), "payment_date", windows
    )
    return last_per_group(
        totals.select("country", "window_start", "window_end", "sales", "orders"),
        ["country"],
        ["sales", -unix_micros("window_start")],
        count("*").alias("active_windows"),
    )


def sliding_totals_by_payment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payment topic over sliding windows of payment time rather than message time."""
    messages = datasets.payment_topic(data_dir).read(spark)
    payments = decode_payments(messages, ["amount", "payment_date", "country"])
    return aggregate_by_window(payments, "payment_date")


def daily_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per country with rolling seven-day and running totals."""
    return compute_daily_trend(datasets.history(spark, data_dir))


def daily_order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's daily orders against the prior four weeks to detect spikes and outages."""
    return compute_order_count_zscores(datasets.history(spark, data_dir))


def peak_window_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's ten-minute window with the highest sales in the payment history."""
    return find_peak_windows(datasets.history(spark, data_dir))
