"""Sketch-based customer counts that avoid shuffling one row per customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from saleslens.functions.calendar import utc_day
from saleslens.functions.columns import all_not_null
from saleslens.functions.sketches import customer_sketch, estimated_customers
from saleslens.operators.totals import aggregate_by_group
from saleslens.sources import datasets
from saleslens.sources.tables import StoredTable
from saleslens.workspace import new_folder


def estimate_customers_per_country(payments: DataFrame) -> DataFrame:
    """Return exact country totals with an approximate distinct customer count."""
    totals = aggregate_by_group(payments, ["country"], estimated_customers())
    return totals.select("country", "orders", "sales", "customers")


def build_daily_sketches(payments: DataFrame) -> DataFrame:
    """Build daily HLL sketches that can be merged to estimate customers over any date range."""
    return (
        payments.filter(all_not_null("customer_id", "payment_date"))
        .groupBy(utc_day("payment_date").alias("payment_day"))
        .agg(count("*").alias("records"), customer_sketch().alias("sketch"))
    )


def estimate_rolling_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers in the windows ending on each day of ``build_daily_sketches``."""
    age = col("age")

    def estimate_for_window(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("payment_day", age).alias("payment_day"))
        .agg(
            F.sum(when(age == 0, col("records"))).alias("records"),
            *map(estimate_for_window, window_days),
        )
        .filter(all_not_null("records"))
    )


def find_heavy_hitters(payments: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the customers who account for at least ``1 / inverse_support`` of all payments.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. A second scan counts only those candidates to remove false positives.
    """
    customer_ids = payments.filter(all_not_null("customer_id")).select("customer_id")
    sketch = customer_ids.freqItems(["customer_id"], support=0.5 / inverse_support)
    candidates = sketch.select(explode("customer_id_freqItems").alias("customer_id"))
    return (
        customer_ids.join(broadcast(candidates), "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("estimated_records"))
        .withColumn("total_records", customer_ids.agg(count("*")).scalar())
        .filter(col("estimated_records") * inverse_support >= col("total_records"))
    )


def approx_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an estimate of distinct paying customers to the history's country totals."""
    return estimate_customers_per_country(datasets.history(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate rolling 1-, 7- and 28-day customer counts."""
    table = StoredTable(spark, new_folder(spark, "customer-sketches"))
    return estimate_rolling_customers(
        table.append(build_daily_sketches(datasets.history(spark, data_dir)))
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers who account for at least 0.5 percent of all payments."""
    return find_heavy_hitters(datasets.history(spark, data_dir))
