"""Exact percentiles of payment amounts."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.operators.quantiles import exact_quantiles, value_counts
from saleslens.sources import datasets

PERCENTILES = (50, 90, 99)


def compute_amount_percentiles(
    payments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the min, max and percentiles of each country's amounts, without interpolation."""
    quantiles = {
        f"p{percentile}": Fraction(percentile, 100) for percentile in percentiles
    }
    return exact_quantiles(
        value_counts(payments, ["country"], "amount"),
        ["country"],
        "amount",
        quantiles,
        F.sum("copies").alias("orders"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ).select("country", "orders", "min_amount", *quantiles, "max_amount")


def amount_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of historical payment amounts per country."""
    return compute_amount_percentiles(datasets.history(spark, data_dir))
