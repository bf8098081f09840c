"""General-purpose column expressions with no built-in Spark equivalent."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this accepts NaN."""
    return reduce(operator.and_, map(isnotnull, col_names))


def any_not_null(*col_names: str) -> Column:
    """Check that at least one column is non-null."""
    return reduce(operator.or_, map(isnotnull, col_names))


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column, preserving its name, to merge partial aggregates."""
    return [F.sum(name).alias(name) for name in col_names]


def sum_of(*terms: ColumnOrName) -> Column:
    """Compute a row-wise sum. Like SQL ``sum``, skip nulls and return null if all are null."""
    zero = lit(0)
    total = reduce(operator.add, (coalesce(term, zero) for term in terms))
    return when(coalesce(*terms).isNotNull(), total)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    With ``struct_col.*``, predicate pushdown would re-parse the input for each downstream filter.
    The generator acts as a pushdown barrier.
    """
    return inline(array(struct_col))
