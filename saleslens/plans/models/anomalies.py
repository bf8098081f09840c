"""Score new payments against the history so that the most anomalous are reviewed first.

The anomaly score is the sum of three components. Each is a negative log-likelihood ratio that is
zero for a typical payment, and each is returned as a column to make high scores explainable:

* ``amount_surprise``: the amount is far above the customer's mean, on a log scale;
* ``place_surprise``: the customer pays from this city less often than customers overall;
* ``hour_surprise``: the country normally has low payment volume at this hour.

Estimates for customers and countries with little history are smoothed towards a global prior.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, ln, log1p, when

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.calendar import utc_hour_of_day
from saleslens.functions.columns import all_not_null, sum_of, sum_columns
from saleslens.operators.joins import LookupTable
from saleslens.schemas import POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.workspace import pin

_LOCATION_COLUMNS = ["country", "city"]

# Weight of the prior, as a pseudo-count of payments per customer or per country and hour.
_PRIOR_PAYMENTS = 5
_MIN_VARIANCE = 0.01
_MAX_FLOAT = 3.4e38


class PaymentAnomalyModel:
    """Scores payments against customer, location and hourly baselines fitted to the history."""

    def __init__(self, history: DataFrame):
        valid_df = history.filter(is_finite_amount())
        customer_location_stats = pin(
            valid_df.groupBy("customer_id", *_LOCATION_COLUMNS).agg(
                F.count("*").alias("payments"),
                F.sum(_log_amount()).alias("sizes"),
                F.sum(_log_amount() ** 2).alias("squares"),
            )
        )
        count, log_sum, log_sum_squares = customer_location_stats.agg(
            *sum_columns("payments", "sizes", "squares")
        ).first()
        self._all_payments = count or 0
        self._mean_size = log_sum / count if count else 0.0
        self._mean_square = log_sum_squares / count if count else 1.0
        self._lookups = [
            *_build_location_lookups(customer_location_stats),
            *_build_hour_lookups(valid_df),
        ]

    def score(self, payments: DataFrame) -> DataFrame:
        """Add the component scores and their sum, ``score``. A component with a null input is zero."""
        enriched_df = input_df = payments.withColumn(
            "hour", utc_hour_of_day("payment_date")
        )
        for lookup in self._lookups:
            enriched_df = lookup.join(enriched_df, like=input_df)
        component_scores = {
            "amount_surprise": _score_if_present(["amount"], self._amount_surprise()),
            "place_surprise": _score_if_present(
                _LOCATION_COLUMNS, self._place_surprise()
            ),
            "hour_surprise": _score_if_present(["hour"], _hour_anomaly_score()),
        }
        return (
            enriched_df.fillna(
                0,
                [name for name in enriched_df.columns if name not in input_df.columns],
            )
            .withColumns(component_scores)
            .select(
                *payments.columns,
                *component_scores,
                sum_of(*component_scores).alias("score")
            )
        )

    def _amount_surprise(self) -> Column:
        mean = _smoothed_customer_mean("sizes", self._mean_size)
        variance = _smoothed_customer_mean("squares", self._mean_square) - mean**2
        excess = greatest(_log_amount() - mean, lit(0))
        return excess**2 / (2 * greatest(variance, lit(_MIN_VARIANCE)))

    def _place_surprise(self) -> Column:
        global_share = (col("all_at_place") + 1) / (self._all_payments + 1)
        return ln(global_share / _smoothed_customer_mean("own_at_place", global_share))


def _hour_anomaly_score() -> Column:
    mean_hourly_count = col("at_all_hours") / 24
    return ln(
        (mean_hourly_count + _PRIOR_PAYMENTS) / (col("at_hour") + _PRIOR_PAYMENTS)
    )


def _log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, capping infinite amounts at ``_MAX_FLOAT``."""
    return log1p(least(F.abs("amount"), lit(_MAX_FLOAT)))


def _smoothed_customer_mean(total_column: str, prior: Column | float) -> Column:
    """Return a customer's mean per payment, shrunk towards ``prior`` when they have few payments."""
    return (col(total_column) + _PRIOR_PAYMENTS * prior) / (
        col("payments") + _PRIOR_PAYMENTS
    )


def _score_if_present(required_columns: list[str], score: Column) -> Column:
    return when(all_not_null(*required_columns), greatest(score, lit(0))).otherwise(0)


def _build_location_lookups(customer_location_stats: DataFrame) -> list[LookupTable]:
    """Build lookups of payment statistics by customer, by customer and location, and by location."""
    identified_df = customer_location_stats.filter(all_not_null("customer_id"))
    customer_stats = identified_df.groupBy("customer_id").agg(
        *sum_columns("payments", "sizes", "squares")
    )
    customer_location_counts = identified_df.select(
        "customer_id", *_LOCATION_COLUMNS, col("payments").alias("own_at_place")
    )
    location_counts = customer_location_stats.groupBy(*_LOCATION_COLUMNS).agg(
        F.sum("payments").alias("all_at_place")
    )
    return [
        LookupTable(pin(customer_stats), ["customer_id"]),
        LookupTable(customer_location_counts, ["customer_id", *_LOCATION_COLUMNS]),
        LookupTable(pin(location_counts), _LOCATION_COLUMNS),
    ]


def _build_hour_lookups(payments: DataFrame) -> list[LookupTable]:
    """Build lookups of payment counts by country and hour of day, and by country."""
    hourly_counts = pin(
        payments.filter(all_not_null("payment_date"))
        .groupBy("country", utc_hour_of_day("payment_date").alias("hour"))
        .agg(F.count("*").alias("at_hour"))
    )
    country_counts = hourly_counts.groupBy("country").agg(
        F.sum("at_hour").alias("at_all_hours")
    )
    return [
        LookupTable(hourly_counts, ["country", "hour"]),
        LookupTable(country_counts, ["country"]),
    ]


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every live message with a non-null amount using a model fitted to the history."""
    live_df = decode_payments(
        datasets.live_topic(data_dir).read(spark), keep=POSITION_COLUMNS
    )
    payments = live_df.filter(all_not_null("amount")).drop("district")
    return PaymentAnomalyModel(datasets.history(spark, data_dir)).score(payments)
