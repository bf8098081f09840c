"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan using the associative function ``merge``.

    The stride doubles on each pass. Appending to an array in a fold would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def merge_element(value: Column, index: Column) -> Column:
            previous = get(acc, index - stride)
            return when(index >= stride, merge(previous, value)).otherwise(value)

        return transform(acc, merge_element)

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), floor(log2(greatest(size(array), lit(1)))))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)
