"""First, last and top-N row selection. Each task reduces its rows locally before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from saleslens.functions.columns import ColumnOrName


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by the ``order_by`` columns, with nulls sorted first."""
    return _select_one_per_group(df, keys, order_by, min_by, ())


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row of each group by ``order_by``, with the group's aggregates appended."""
    return _select_one_per_group(df, keys, order_by, max_by, aggregates)


def _select_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    selector: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        selector(value_struct, struct(*order_by)).alias("_row"), *aggregates
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])


def top_n_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, numbered in ``row_no``, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered in ``row_no``. Requires a total order.

    Spark applies limits of up to 1,000 within each task before the shuffle, so the final ranking
    receives at most ``limit`` rows per group from each task, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("row_no", row_number).filter(col("row_no") <= limit)
    return top_rows.withColumn("row_no", col("row_no").cast("bigint"))
