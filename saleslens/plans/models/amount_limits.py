"""Compute each country's normal amount range by iterative sigma clipping.

Payments are scanned once and aggregated to value counts. The inliers always form an interval, so
the state is one row per country and each iteration needs one join and one aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide, when

from saleslens.functions.amounts import is_positive_amount
from saleslens.operators.joins import LookupTable, fits_broadcast
from saleslens.operators.quantiles import value_counts
from saleslens.sources import datasets
from saleslens.workspace import pin

_PROGRESS_COLUMNS = ("country", "orders", "kept", "rounds")


def compute_sigma_clipped_ranges(
    payments: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Return inlier statistics per country, clipping at ``num_stddevs`` until convergence or ``max_iterations``."""
    counts = value_counts(payments.filter(is_positive_amount()), ["country"], "amount")
    state = counts.groupBy("country").agg(
        F.sum("copies").alias("orders"),
        F.sum("copies").alias("kept"),
        lit(0).alias("rounds"),
        F.min("amount").cast("double").alias("low"),
        F.max("amount").cast("double").alias("high"),
    )
    # Every iteration has the same countries and columns, so check the broadcast size only once.
    can_broadcast = fits_broadcast(state)
    has_outliers = (col("min_amount") < col("low")) | (col("max_amount") > col("high"))
    # The first iteration only computes statistics. Later ones filter by the previous bounds.
    for _ in range(max_iterations + 1):
        bounds = LookupTable(
            state.select(*_PROGRESS_COLUMNS, "low", "high"), ["country"], can_broadcast
        )
        state = pin(
            _with_clipping_bounds(
                _compute_inlier_stats(bounds.join(counts, "inner")), num_stddevs
            )
        )
        if state.filter(has_outliers).isEmpty():
            break
    return state.select(*_PROGRESS_COLUMNS, "mean_amount", "min_amount", "max_amount")


def _compute_inlier_stats(amounts: DataFrame) -> DataFrame:
    """Compute the count, mean, variance, min and max of the amounts within each country's bounds."""
    low = col("low")
    frequency = col("copies")
    inlier_count = F.sum("copies")
    # Shift by the lower bound to keep the variance numerically stable for tightly clustered amounts.
    shifted = col("amount") - low
    total = F.sum(shifted * frequency)
    sum_squares = F.sum(shifted * shifted * frequency)
    return (
        amounts.filter(col("amount").between(low, col("high")))
        .groupBy("country", "orders", "low")
        .agg(
            inlier_count.alias("kept"),
            (F.max("rounds") + (inlier_count < F.max("kept")).cast("int")).alias(
                "rounds"
            ),
            (low + total / inlier_count).alias("mean_amount"),
            try_divide(
                sum_squares - total * total / inlier_count, inlier_count - 1
            ).alias("variance"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def _with_clipping_bounds(inlier_stats: DataFrame, num_stddevs: float) -> DataFrame:
    """Set the ``low`` and ``high`` bounds around the mean. If all amounts are equal, none is clipped."""
    mean = col("mean_amount")
    scaled_stddev = num_stddevs * sqrt(greatest("variance", lit(0)))
    margin = when(col("min_amount") < col("max_amount"), scaled_stddev).otherwise(mean)
    return inlier_stats.withColumns(
        {"low": greatest("min_amount", mean - margin), "high": mean + margin}
    )


def clipped_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's normal amount range from the history, excluding outliers."""
    return compute_sigma_clipped_ranges(datasets.history(spark, data_dir))
