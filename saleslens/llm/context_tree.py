"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight bits, each conditioned on the preceding bits. Every bit prefix has
a tree whose nodes are the contexts of the last 0, 1, ... ``depth`` bytes. A node predicts the next
bit from its counts with the Krichevsky-Trofimov (KT) estimator and mixes that with its children:

    P_weighted(node) = P_estimated(node) / 2 + product of P_weighted(children) / 2

This averages over all prunings of the tree, so the effective context depth adapts to the counts.
The probabilities depend only on counts, not on input order, so the tree is built level by level
with aggregations and joins, with a fan-out of at most 256 children per node. All counts are
kept; the model is neither pruned nor hashed to a fixed size.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    lit,
    log,
    log1p,
    log2,
    shiftright,
    struct,
    when,
)

from saleslens.functions.columns import sum_columns
from saleslens.llm.corpus import doc_id, materialize, text, text_tag
from saleslens.llm.texts import TextBlock, lengths_to_offsets, concat_ranges
from saleslens.llm.unit_totals import MAX_BROADCAST_UNITS, count_units, sum_unit_values
from saleslens.workspace import pin

DEFAULT_DEPTH = 4

# A context and its next byte must fit in a positive 64-bit key.
MAX_DEPTH = 6

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"


def compute_code_lengths(
    docs: DataFrame,
    train_filter: Column,
    depth: int = DEFAULT_DEPTH,
    lower_case: bool = False,
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Train on rows matching ``train_filter``, then return each row's code length under the model.

    ``bits`` covers the text's ``n_bytes`` plus the end-of-text marker, which ``bits_per_byte``
    counts as one byte. ``lower_case`` lowercases ASCII letters for both training and scoring.

    Null text is treated as empty. Duplicate rows each count in training, and both duplicates and
    null ids are preserved. Without training data, every byte costs eight bits. Empty input returns
    no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be between 0 and {MAX_DEPTH}")

    def extract_keys(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        return _encode_context_keys(texts.lowered() if lower_case else texts, depth)

    byte_costs = materialize(
        _compute_byte_costs(count_units(docs, extract_keys, train_filter), depth),
        "byte-costs",
    )
    totals = sum_unit_values(
        docs.select(doc_id(), text_tag(), text()),
        extract_keys,
        byte_costs,
        broadcast_units,
    )
    return totals.select(
        "doc_id",
        "text_tag",
        (col("n_units") - 1).alias("n_bytes"),
        "bits",
        (col("bits") / col("n_units")).alias("bits_per_byte"),
    )


def _encode_context_keys(texts: TextBlock, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte or end-of-text marker into a key, after its context (oldest byte first)."""
    padded = (
        _BOUNDARY_BYTE * depth
        + (_BOUNDARY_BYTE * (depth + 1)).join(texts)
        + _BOUNDARY_BYTE * 8
    )
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    lengths = np.diff(texts.offsets) + 1
    starts = texts.offsets[:-1] + np.arange(len(texts)) * (depth + 1)
    keys = (windows >> np.uint64(56 - 8 * depth)).view(np.int64)
    return keys[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def _compute_byte_costs(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the cost in ``bits`` of each key's byte given its context.

    Keys unseen in training are included with a count of zero. Their nodes do not affect other
    nodes' probabilities, and back off to shorter contexts just as missing nodes would.
    """
    decisions = counts.select(
        "*", inline(array([_bit_decision(bit_index) for bit_index in range(8)]))
    )
    train_count, bit = col("learned"), col("bit")
    leaves = decisions.groupBy("node").agg(
        F.sum(train_count * (1 - bit)).alias("zeros"),
        F.sum(train_count * bit).alias("ones"),
    )
    probability = when(bit == 1, col("p_one")).otherwise(col("p_zero"))
    predictions = decisions.join(
        _predict_bit_probabilities(_build_weighted_levels(leaves, depth)), "node"
    )
    return predictions.groupBy("key", "occurrences").agg(
        F.sum(-log2(probability)).alias("bits")
    )


def _bit_decision(bit_index: int) -> Column:
    """Return one bit of a key's byte and its leaf id: the context, a sentinel 1, the bit prefix."""
    byte = col("key").bitwiseAND(255)
    node = col("key") - byte + shiftright(byte + 256, 8 - bit_index)
    return struct(
        node.alias("node"), shiftright(byte, 7 - bit_index).bitwiseAND(1).alias("bit")
    )


def _parent_node(depth: int) -> Column:
    """Return the parent of a node at ``depth`` by dropping its oldest context byte."""
    return col("node").bitwiseAND(256**depth - 1)


def _build_weighted_levels(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Build the tree levels, roots first, with the weight of each node's KT estimate as ``own``."""
    zeros, ones = col("zeros"), col("ones")
    kt_log_prob = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    kt_log_prob = when(zeros + ones > 0, kt_log_prob).otherwise(0.0)
    log_node = col("estimated")
    log_children = col("children")
    log_sum_exp = greatest(log_node, log_children) + log1p(
        exp(-F.abs(log_node - log_children))
    )

    levels = [pin(leaves).withColumns({"weighted": kt_log_prob, "own": lit(1.0)})]
    for child_depth in range(depth, 0, -1):
        parents = (
            levels[0]
            .groupBy(_parent_node(child_depth).alias("node"))
            .agg(*sum_columns("zeros", "ones"), F.sum("weighted").alias("children"))
            .withColumn("estimated", kt_log_prob)
        )
        weights = {
            "weighted": log_sum_exp - math.log(2),
            "own": 1 / (1 + exp(log_children - log_node)),
        }
        levels.insert(0, pin(parents).withColumns(weights))
    return levels


def _predict_bit_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Return each leaf's probabilities of 0 and 1, mixed over its root-to-leaf path."""
    scale = col("unspent") * col("own") / (col("zeros") + col("ones") + 1)
    mixture_cols = [
        (col("p_zero") + scale * (col("zeros") + 0.5)).alias("p_zero"),
        (col("p_one") + scale * (col("ones") + 0.5)).alias("p_one"),
        (col("unspent") * (1 - col("own"))).alias("unspent"),
    ]
    initial_cols = {"p_zero": lit(0.0), "p_one": lit(0.0), "unspent": lit(1.0)}
    paths = levels[0].withColumns(initial_cols).select("node", *mixture_cols)
    for depth, level in enumerate(levels[1:], 1):
        parent_paths = paths.withColumnRenamed("node", "parent")
        paths = level.withColumn("parent", _parent_node(depth)).join(
            parent_paths, "parent"
        )
        paths = paths.select("node", *mixture_cols)
    return paths


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma, which Spark lacks, with Stirling's series.

    Shifting the argument up by eight keeps the error below 1e-9.
    """
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    rising_factorial = math.prod((x + step for step in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
