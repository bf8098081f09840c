"""Null-safe and skew-resistant joins."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    equal_null,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from saleslens import settings
from saleslens.workspace import pin

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Fraction of rows sampled to detect hot keys. This affects load balancing only, never results.
_HOT_KEY_SAMPLE_FRACTION = 0.02
_SALT_COLUMN = "_salt"

# Limit on hot keys per task. Any key past the limit holds under 1/8 of an average task's rows.
_HOT_KEYS_PER_TASK = 8

# Maximum Bloom filter size in longs (16 MiB). Rejects most non-matching rows at 30 million keys.
_MAX_BLOOM_WORDS = 2**21
_BLOOM_WORDS_PER_ROW = 32

# Each key sets one bit in its Bloom filter word for each of these offsets into its hash.
_BIT_SHIFTS = (46, 52, 58)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether its estimated size is within the broadcast threshold."""
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns))
    variable_bytes = [
        length for length in map(_variable_bytes, rows.schema) if length is not None
    ]
    total_bytes = (
        rows.agg(F.sum(sum(map(zeroifnull, variable_bytes), fixed_bytes))).first()[0]
        or 0
    )
    return total_bytes <= settings.get_broadcast_bytes(rows.sparkSession)


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return octet_length(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        # An element takes eight bytes in memory and at least two characters as JSON.
        return 4 * octet_length(to_json(field.name))
    return None


class LookupTable:
    """A table with one row per join key, to be joined to a much larger fact table.

    If it fits the broadcast threshold, it is broadcast to avoid shuffling the fact table. Otherwise
    both sides are shuffled, and hot keys are salted to spread them across tasks. ``rows`` is read
    more than once, so it should be stored or checkpointed. Pass ``small`` to reuse a size check.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], small: bool | None = None):
        self.rows = rows
        self.keys = list(keys)
        self.small = fits_broadcast(rows) if small is None else small

    def join(
        self, facts: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join with ``facts`` as the left side.

        Hot key detection requires an extra scan of ``facts``. Pass ``like`` to scan a cheaper
        DataFrame with the same keys instead.
        """
        if self.small:
            return null_safe_join(facts, broadcast(self.rows), self.keys, how)
        # Force a sort-merge join: Spark can badly underestimate checkpointed data and broadcast it.
        lookup = self.rows.hint("merge")
        hot_hashes = self._hot_key_hashes(facts if like is None else like)
        if not hot_hashes:
            return null_safe_join(facts, lookup, self.keys, how)

        is_hot = xxhash64(*self.keys).isin(hot_hashes)
        n_salts = when(
            is_hot, settings.get_shuffle_partitions(facts.sparkSession)
        ).otherwise(1)
        # Salting by input partition ID also spreads exact duplicates and is stable across retries.
        salted_facts = facts.withColumn(_SALT_COLUMN, spark_partition_id() % n_salts)
        salted_lookup = lookup.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
        )
        return null_safe_join(
            salted_facts, salted_lookup, [*self.keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)

    def _hot_key_hashes(self, facts: DataFrame) -> list[int]:
        threshold = (
            settings.get_slice_rows(facts.sparkSession) * _HOT_KEY_SAMPLE_FRACTION
        )
        sample = facts.select(xxhash64(*self.keys).alias("key")).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=1
        )
        hot_keys = sample.groupBy("key").count().filter(col("count") > threshold)
        max_hot_keys = _HOT_KEYS_PER_TASK * settings.get_shuffle_partitions(
            facts.sparkSession
        )
        return [row.key for row in hot_keys.orderBy(desc("count")).take(max_hot_keys)]


class SelectiveKeyFilter:
    """Filters a large table by distinct keys that match few of its rows, such as corrected IDs.

    If the key set is too large to broadcast, a bounded-size Bloom filter selects the candidate rows
    to shuffle for the exact join. Hot keys are detected on the unfiltered table to avoid another
    broadcast of the Bloom filter. ``keys`` and the table should be stored or checkpointed.
    """

    def __init__(self, keys: DataFrame):
        self._exact = LookupTable(keys, keys.columns)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys (semi join)."""
        if self._exact.small:
            return self._exact.join(facts, "semi")
        bloom_filter = _BloomFilter(self._exact.rows, facts.count())
        return self._exact.join(bloom_filter.sift(facts, "semi"), "semi", like=facts)

    def others(self, facts: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys (anti join)."""
        if self._exact.small:
            return self._exact.join(facts, "anti")
        bloom_filter = _BloomFilter(self._exact.rows, facts.count())
        false_positives = self._exact.join(
            bloom_filter.sift(facts, "semi"), "anti", like=facts
        )
        return bloom_filter.sift(facts, "anti").union(false_positives)


class _BloomFilter:
    """A blocked Bloom filter over ``keys``, sized for a table of ``n_fact_rows`` rows.

    The keys are shuffled anyway, so about one false positive for every two keys is acceptable.
    """

    def __init__(self, keys: DataFrame, n_fact_rows: int):
        n_keys = max(keys.count(), 1)
        n_probes = len(_BIT_SHIFTS)
        false_positive_rate = n_keys / (2 * max(n_fact_rows, n_keys))
        n_bits = (
            -n_probes * n_keys / math.log1p(-(false_positive_rate ** (1 / n_probes)))
        )
        n_rows = math.ceil(min(n_bits / 64, _MAX_BLOOM_WORDS) / _BLOOM_WORDS_PER_ROW)

        key_hash = xxhash64(*keys.columns)
        row_index = (
            shiftrightunsigned(key_hash, _BLOOM_WORDS_PER_ROW.bit_length()) % n_rows
        )
        word_index = pmod(key_hash, _BLOOM_WORDS_PER_ROW).cast("int")
        bit_positions = [
            shiftrightunsigned(key_hash, shift).cast("int") for shift in _BIT_SHIFTS
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("bigint"), pos % 64)
            for pos in bit_positions
        ]
        mask = reduce(Column.bitwiseOR, bits)

        key_masks = keys.select(
            row_index.alias("_sieve_row"),
            word_index.alias("_word"),
            mask.alias("_bits"),
        )
        words = [
            bit_or(when(col("_word") == i, col("_bits")).otherwise(0))
            for i in range(_BLOOM_WORDS_PER_ROW)
        ]
        self._rows = pin(
            key_masks.groupBy("_sieve_row").agg(array(words).alias("_words"))
        )
        self._passes = [
            col("_sieve_row") == row_index,
            mask.bitwiseAND(get("_words", word_index)) == mask,
        ]

    def sift(self, facts: DataFrame, how: str) -> DataFrame:
        """Return possible matches (``semi``) or definite non-matches (``anti``)."""
        return facts.join(broadcast(self._rows), self._passes, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Checkpoint ``lookup`` and join it to ``facts`` as a ``LookupTable``."""
    return LookupTable(pin(lookup), keys).join(facts, how)
