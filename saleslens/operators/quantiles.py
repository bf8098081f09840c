"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task's memory. These
functions count values instead and locate the target ranks with a distributed cumulative count.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from saleslens.functions.columns import sum_of
from saleslens.operators.ordered import Running, compute_slice_offsets
from saleslens.operators.slicing import RangeSlicer
from saleslens.workspace import pin


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct non-null value per group as ``copies`` and checkpoint the result."""
    grouped = df.filter(isnotnull(value_col)).groupBy(*keys, value_col)
    return pin(grouped.agg(count("*").alias("copies")))


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    *aggregates: Column,
) -> DataFrame:
    """Compute per-group quantiles from ``value_counts``, with one column per probability ``p``.

    Uses rank ``ceil(p * n)`` without interpolation. Extra ``aggregates`` run over the same counts.
    """

    def quantile(probability: Fraction) -> Column:
        reaches_rank = (
            col("last_place") * probability.denominator
            >= col("places") * probability.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return (
        _with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys)
        .agg(*quantiles, *aggregates)
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's cumulative count (``last_place``) and its group's total (``places``)."""
    slicer = RangeSlicer(counts, keys, [value_col])
    sliced = slicer.assign(counts)
    forward_sum = Running(F.sum, "copies")
    backward_sum = Running(F.sum, "copies", backward=True)
    with_local_counts = slicer.spread(sliced).select(
        "*",
        forward_sum.over(slicer.piece, [value_col]).alias("so_far"),
        F.sum("copies").over(Window.partitionBy(*slicer.piece)).alias("own"),
    )
    return (
        compute_slice_offsets(
            slicer, sliced, keys, earlier=forward_sum, later=backward_sum
        )
        .join(with_local_counts)
        .withColumn("last_place", sum_of("earlier", "so_far"))
        .withColumn("places", sum_of("earlier", "own", "later"))
    )
