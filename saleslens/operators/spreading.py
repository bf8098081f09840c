"""Balance rows across tasks for partitioned writes, where each task sorts all of its rows."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, spark_partition_id, xxhash64

from saleslens import settings
from saleslens.operators.joins import LookupTable
from saleslens.workspace import pin

# Several salt buckets can hash to the same task, so each holds only a fraction of a task's rows.
_PIECES_PER_TASK = 4

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column``, salting each value in proportion to its row count.

    A rare value gets one file and a hot key gets many. Adaptive query execution sizes partitions by
    compressed bytes and would leave a large number of similar rows in one task. The input is read
    twice, so it should be stored or pinned.
    """
    spark = df.sparkSession
    group_size = col("_size")
    group_sizes = pin(df.groupBy(column).agg(count("*").alias("_size")))
    row_count = group_sizes.agg(F.sum(group_size)).first()[0] or 0
    num_partitions = max(
        settings.get_shuffle_partitions(spark),
        math.ceil(row_count / settings.get_write_rows(spark)),
    )
    num_buckets = ceil(
        group_size
        / max(
            settings.get_slice_rows(spark),
            row_count / (_PIECES_PER_TASK * num_partitions),
        )
    )
    # The input partition id separates exact duplicates and is stable across retries.
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), 2**31).alias("_piece")
    salted_df = LookupTable(group_sizes, [column]).join(df.select("*", salt), like=df)
    return salted_df.repartition(
        num_partitions, column, col("_piece") % num_buckets
    ).select(df.columns)


def scan_parallelism(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sets enough scan partitions to rewrite ``df`` without a shuffle.

    Spark sizes scan partitions by compressed bytes, which take many times more memory when sorted.
    """
    spark = df.sparkSession
    current_partitions = int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    required_partitions = math.ceil(df.count() / settings.get_write_rows(spark))
    return settings.applied(
        spark,
        (
            {_MIN_PARTITIONS_CONF: str(required_partitions)}
            if required_partitions > current_partitions
            else {}
        ),
    )
