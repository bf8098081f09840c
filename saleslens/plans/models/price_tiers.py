"""Cluster payments into price tiers using k-means on log amounts.

Payments are scanned once and aggregated to value counts. Each iteration is a single aggregation
over those counts and returns one row per tier.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    transform,
    zeroifnull,
)

from saleslens.functions.amounts import is_positive_amount
from saleslens.operators.quantiles import exact_quantiles, value_counts
from saleslens.sources import datasets


def compute_price_tiers(
    payments: DataFrame, num_tiers: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Return one row per non-empty tier. Centroids are initialised at evenly spaced quantiles."""
    counts = value_counts(payments.filter(is_positive_amount()), [], "amount")
    probabilities = {
        f"start_{n}": Fraction(2 * n + 1, 2 * num_tiers) for n in range(num_tiers)
    }
    quantiles = exact_quantiles(counts, [], "amount", probabilities)
    centroids = list(
        quantiles.select(*(zeroifnull(ln(name)) for name in probabilities)).first()
    )

    assignment = None
    for _ in range(max_iterations):
        tier_stats = _aggregate_tiers(counts, centroids)
        tier_rows = tier_stats.collect()
        # Each tier is an interval of amounts, so its min and max determine its membership.
        previous = assignment
        assignment = {(t.tier, t.min_amount, t.max_amount) for t in tier_rows}
        if assignment == previous:
            break
        for row in tier_rows:
            centroids[row.tier - 1] = row.centre
    typical_amount = exp("centre").alias("typical_amount")
    return tier_stats.select(
        "tier", typical_amount, "min_amount", "max_amount", "orders", "sales"
    )


def _aggregate_tiers(counts: DataFrame, centroids: list[float]) -> DataFrame:
    """Assign each amount to its nearest centroid and aggregate by tier. Ties go to the first centroid."""
    log_amount = ln("amount")
    frequency = col("copies")
    distances = transform(lit(centroids), lambda centroid: F.abs(log_amount - centroid))
    nearest_tier = array_position("distances", array_min("distances")).cast("int")
    # Clamp to [min, max] so the mean of identical values is exact despite floating-point error.
    mean = greatest(
        F.min(log_amount),
        least(F.max(log_amount), F.sum(log_amount * frequency) / F.sum(frequency)),
    )
    return (
        counts.withColumn("distances", distances)
        .groupBy(nearest_tier.alias("tier"))
        .agg(
            mean.alias("centre"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.sum(frequency).alias("orders"),
            F.sum(col("amount").cast("double") * frequency).alias("sales"),
        )
    )


def amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the history into four price tiers and aggregate sales by tier."""
    return compute_price_tiers(datasets.history(spark, data_dir))
