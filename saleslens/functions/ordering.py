"""Sort keys that encode any sort order as ``ASC NULLS FIRST``.

Spark compares struct fields in that order, so these keys can be combined into a composite key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, isnull, negative, struct

from saleslens.functions.columns import ColumnOrName


def desc_nulls_last_key(number: ColumnOrName) -> Column:
    """Build a sort key equivalent to ``number DESC NULLS LAST``, which puts NaN first."""
    return struct(isnull(number), ~isnan(number), negative(number))


def asc_nulls_last_key(value: ColumnOrName) -> Column:
    """Build a sort key equivalent to ``value ASC NULLS LAST``."""
    return struct(isnull(value), value)


def sales_ranking_order() -> list[Column]:
    """Return the country ranking sort keys: sales descending, then name ascending, nulls last."""
    return [desc_nulls_last_key("sales"), asc_nulls_last_key("country")]
