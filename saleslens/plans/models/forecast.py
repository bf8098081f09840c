"""Forecast daily sales per country and backtest the forecast against actual sales.

Each daily forecast is the product of the country's recent orders per day, its weekday seasonality
factor and its mean amount. Small countries have too few payments to estimate the last two, so both
are shrunk towards the global values. Fitting takes only a few aggregations over daily totals.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expm1,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    sequence,
    transform,
    when,
    zeroifnull,
)

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.operators.labelling import union_labelled
from saleslens.plans.sales.trends import aggregate_daily_sales
from saleslens.sources import datasets
from saleslens.sources.console import print_rows
from saleslens.workspace import pin

DEFAULT_CUTOFF = date(2024, 6, 3)
HORIZON_DAYS = 28
MIN_TRAINING_DAYS = 28

# Exponential decay factor per week, used when estimating the order volume.
_WEEKLY_DECAY = 0.8
# Weight of the global weekday and mean amount priors, as a pseudo-count of orders per country.
_PRIOR_ORDERS = 200


@dataclass(frozen=True)
class DailyOutlierCaps:
    """Caps on the influence of a single training day. Outlier days are capped, not dropped.

    A day's mean amount is capped at ``amount`` times the typical amount, so one typo cannot skew
    the fit. Its order count is capped at ``orders`` times the country's 90th percentile.
    """

    amount: float = 20
    orders: float = 2


def aggregate_daily_country_sales(payments: DataFrame) -> DataFrame:
    """Aggregate and checkpoint the daily totals per country used by the forecast."""
    return pin(
        aggregate_daily_sales(
            payments.filter(all_not_null("country") & is_finite_amount())
        )
    )


def fit(
    daily_sales: DataFrame, cutoff: date, caps: DailyOutlierCaps = DailyOutlierCaps()
) -> DataFrame:
    """Estimate sales ``by_weekday`` (Monday first) for countries with enough days before the cutoff."""
    training_df = _cap_order_spikes(
        daily_sales.filter(col("payment_day") < cutoff), caps
    )
    weekday_orders = [
        F.sum(when(F.weekday("payment_day") == day, col("orders")).otherwise(0))
        for day in range(7)
    ]
    prior_amount, *prior_shares = training_df.agg(
        zeroifnull(_geometric_mean_amount()),
        *(zeroifnull(orders / F.sum("orders")) for orders in weekday_orders),
    ).first()

    weekly_sales = 7 * _recent_orders_per_day(cutoff) * _mean_amount(prior_amount, caps)
    shares = array(*map(_smoothed_mean_per_order, weekday_orders, prior_shares))
    by_weekday = transform("shares", lambda share: share * col("weekly_sales"))
    return (
        training_df.groupBy("country")
        .agg(
            weekly_sales.alias("weekly_sales"),
            shares.alias("shares"),
            count("*").alias("days"),
        )
        .filter(col("days") >= MIN_TRAINING_DAYS)
        .select("country", by_weekday.alias("by_weekday"))
    )


def _cap_order_spikes(daily_sales: DataFrame, caps: DailyOutlierCaps) -> DataFrame:
    """Scale down days with order spikes, since promotions and duplicate loads are one-off events."""
    max_orders = caps.orders * percentile("orders", 0.9).over(
        Window.partitionBy("country")
    )
    weighted_df = daily_sales.withColumn(
        "weight", least(max_orders / col("orders"), lit(1))
    )
    return weighted_df.withColumns(
        {name: col(name) * col("weight") for name in ("orders", "sales")}
    )


def _geometric_mean_amount() -> Column:
    """Return an aggregate of the amount per order, averaged in log space to dampen outliers."""
    log_amount = log1p(F.abs("sales") / col("orders"))
    return expm1(F.sum(log_amount * col("orders")) / F.sum("orders"))


def _recent_orders_per_day(cutoff: date) -> Column:
    """Return exponentially weighted mean daily orders. Weights decay weekly to avoid weekday bias."""
    age = datediff(lit(cutoff), "payment_day")
    weighted_orders = F.sum(col("orders") * _WEEKLY_DECAY ** floor((age - 1) / 7))
    weighted_days = 7 * (1 - _WEEKLY_DECAY ** (F.max(age) / 7)) / (1 - _WEEKLY_DECAY)
    return weighted_orders / weighted_days


def _mean_amount(prior_amount: float, caps: DailyOutlierCaps) -> Column:
    max_sales = col("orders") * (caps.amount * prior_amount)
    capped_sales = F.sum(greatest(-max_sales, least(max_sales, "sales")))
    return greatest(_smoothed_mean_per_order(capped_sales, prior_amount), lit(0))


def _smoothed_mean_per_order(total: Column, prior: float) -> Column:
    """Return a country's mean per order, shrunk towards ``prior``. Fewer orders mean more shrinkage."""
    return (total + _PRIOR_ORDERS * prior) / (F.sum("orders") + _PRIOR_ORDERS)


def forecast_sales(
    daily_sales: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    caps: DailyOutlierCaps = DailyOutlierCaps(),
) -> DataFrame:
    """Return forecast and actual daily sales per country for ``horizon_days`` starting at the cutoff."""
    forecast_dates = sequence(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1)))
    return (
        fit(daily_sales, cutoff, caps)
        .withColumn("payment_day", explode(forecast_dates))
        .join(daily_sales, ["country", "payment_day"], "left")
        .select(
            "country",
            "payment_day",
            zeroifnull("sales").alias("actual_sales"),
            get("by_weekday", F.weekday("payment_day")).alias("forecast_sales"),
        )
    )


def evaluate_forecast(
    forecasts: DataFrame, daily_sales: DataFrame, cutoff: date
) -> DataFrame:
    """Compare the total absolute error of the forecast and a naive baseline at two levels.

    Per country and day, the baseline repeats the last week before the cutoff. For the daily total
    across countries, it is the mean daily total before the cutoff.
    """
    training_df = daily_sales.filter(col("payment_day") < cutoff).join(
        forecasts, "country", "semi"
    )
    weekday = F.weekday("payment_day").alias("weekday")
    last_week = training_df.filter(
        col("payment_day") >= cutoff - timedelta(weeks=1)
    ).select("country", weekday, col("sales").alias("baseline_sales"))
    per_country = forecasts.select("*", weekday).join(
        last_week, ["country", "weekday"], "left"
    )

    mean_total = training_df.agg(
        F.sum("sales") / datediff(lit(cutoff), F.min("payment_day"))
    )
    per_day = (
        forecasts.groupBy("payment_day")
        .agg(*sum_columns("actual_sales", "forecast_sales"))
        .withColumn("baseline_sales", mean_total.scalar())
    )
    errors = {
        "country": _sum_absolute_errors(per_country, "last_week"),
        "total": _sum_absolute_errors(per_day, "past_mean"),
    }
    return union_labelled("level", errors)


def _sum_absolute_errors(forecasts: DataFrame, baseline_name: str) -> DataFrame:
    actual = col("actual_sales")
    return forecasts.agg(
        lit(baseline_name).alias("baseline"),
        F.sum(F.abs(actual - col("forecast_sales"))).alias("forecast_error"),
        F.sum(F.abs(actual - zeroifnull("baseline_sales"))).alias("baseline_error"),
    )


def forecast_country_sales(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily sales per country, and print the errors against baselines."""
    daily_sales = aggregate_daily_country_sales(datasets.history(spark, data_dir))
    forecasts = pin(forecast_sales(daily_sales, cutoff))
    print_rows(evaluate_forecast(forecasts, daily_sales, cutoff), 2)
    return forecasts
