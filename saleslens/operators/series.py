"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add zero-filled rows for the days missing between each group's first and last date.

    ``daily_df`` must have one row per group and day, so the date range bounds each window's size.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    measures = [name for name in daily_df.columns if name not in (*keys, date_col)]
    is_original = col("_step") == 0
    return (
        daily_df.withColumn("_missing", zeroifnull(datediff(next_date, date_col) - 1))
        .withColumn("_step", explode(sequence(lit(0), "_missing")))
        .select(
            *keys,
            date_add(date_col, "_step").alias(date_col),
            *(
                zeroifnull(when(is_original, col(name))).alias(name)
                for name in measures
            ),
        )
    )
