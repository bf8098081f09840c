"""Combine multiple sources into one labelled table for reporting."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_labelled(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending each table's name. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )
