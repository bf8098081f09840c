"""Standard corpus columns and helpers for storing intermediate results."""

import string
from functools import cached_property
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    struct,
    translate,
    xxhash64,
)

from saleslens.workspace import new_folder


def doc_id() -> Column:
    """Return the document id column, which may contain nulls or duplicates."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_tag() -> Column:
    """Return a hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text()).alias("text_tag")


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold`` by CRC-32 of its id string. Null ids never match."""
    return (crc32(doc_id().cast("string")) % n_folds).eqNullSafe(fold)


def pack_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``extra_cols`` without name collisions."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back to avoid recomputation."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Rebalance and materialize a narrow DataFrame to avoid writing one small file per task."""
    return materialize(df.hint("rebalance"), label)


class BroadcastValue:
    """A cloudpickle-based broadcast variable that, unlike Spark's, can hold this package's objects."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The value, deserialized once per task."""
        return cloudpickle.loads(self._broadcast.value)

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no result still depends on it."""
        self._broadcast.destroy()


def filter_most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Keep rows whose count reaches the lowest power of two that leaves at most ``limit`` rows.

    Counts must be positive. A 64-bin histogram finds the threshold, which avoids sorting the rows
    or moving them to a single partition.
    """
    log2_count = floor(log2(count_col))
    cumulative_rows = 0
    for bucket, n_rows in sorted(
        counts.groupBy(log2_count).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(log2_count > bucket)
    return counts
