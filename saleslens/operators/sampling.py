"""Deterministic stratified sampling with a fixed sample size per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    isnull,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from saleslens.operators.joins import join_lookup
from saleslens.operators.picking import first_per_group
from saleslens.workspace import pin

# The probability that a group has too few candidates is below exp(-_SAFETY_MARGIN).
_SAFETY_MARGIN = 60


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per group (all rows if fewer), without replacement.

    Adds ``draw_no`` and ``weight``, the number of input rows that a sampled row represents. The
    sample depends only on the seed and row values, not on row order or file layout.

    Each row gets an exponential arrival time, and the earliest arrivals are selected. Among m
    duplicates the next arrival has m times the rate, so they are separate candidates without being
    enumerated. The group size sets an arrival time cutoff, so only candidates within it are sorted
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013). Only hashes and sampled
    rows are shuffled.
    """
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), name)]
    hashed = df.withColumn("_hash", xxhash64(lit(seed).cast("bigint"), *hash_inputs))
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_group_size"))
    hash_counts = hashed.groupBy(*keys, "_hash").agg(count("*").alias("_copies"))

    group_size = col("_group_size")
    expected_candidates = (
        sample_size
        + _SAFETY_MARGIN
        + math.sqrt(_SAFETY_MARGIN**2 + 2 * _SAFETY_MARGIN * sample_size)
    )
    duplicate_window = Window.partitionBy(*keys, "_hash").orderBy("_copy")
    draw_no = row_number().over(Window.partitionBy(*keys).orderBy("_time", "_hash"))
    draws = pin(
        join_lookup(hash_counts, group_sizes, keys)
        .filter(-expm1(-_next_arrival_gap(lit(0))) * group_size <= expected_candidates)
        .withColumn(
            "_copy", explode(sequence(lit(0), least("_copies", lit(sample_size)) - 1))
        )
        .withColumn(
            "_time", F.sum(_next_arrival_gap(col("_copy"))).over(duplicate_window)
        )
        .select("_hash", draw_no.cast("bigint").alias("draw_no"), group_size)
        .filter(col("draw_no") <= sample_size)
    )
    sampled_rows = join_lookup(
        hashed, draws.select("_hash").distinct(), ["_hash"], "semi"
    )
    weight = (group_size / least(group_size, lit(sample_size))).alias("weight")
    distinct_rows = first_per_group(sampled_rows, ["_hash"], df.columns)
    return distinct_rows.join(draws, "_hash").select(*df.columns, "draw_no", weight)


def _next_arrival_gap(n_arrived: Column) -> Column:
    """Return the inter-arrival time of a row's next duplicate after ``n_arrived`` arrivals."""
    random_bits = shiftrightunsigned(xxhash64("_hash", n_arrived.cast("bigint")), 11)
    return -log1p(-random_bits / 2.0**53) / (col("_copies") - n_arrived)
