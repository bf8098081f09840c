"""Sales and order totals by group and time window, for batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_diff, window

from saleslens.functions.amounts import orders, sum_sales
from saleslens.functions.columns import ColumnOrName
from saleslens.operators.joins import join_lookup


@dataclass(frozen=True)
class SlidingWindows:
    """Fixed-length ``[start, end)`` windows that start every ``slide``, aligned to the epoch."""

    length: str = "10 minutes"
    slide: str = "5 minutes"

    def of(self, time_column: str) -> Column:
        """Return the ``window`` column, which repeats a row per window and drops null timestamps."""
        return window(time_column, self.length, self.slide)

    def whole_slides(self, micros: int) -> Column:
        """Truncate ``micros`` to a multiple of the slide, so a shift by it keeps windows aligned."""
        origin = lit("2000-01-01").cast("timestamp_ntz")
        slide_micros = timestamp_diff(
            "MICROSECOND", origin, origin + lit(self.slide).cast("interval")
        )
        return micros - micros % slide_micros


TEN_MINUTE_WINDOWS = SlidingWindows()


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    return [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]


def aggregate_by_group(
    payments: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group with ``sales``, ``orders`` and any extra aggregates.

    Map-side partial aggregation means that even a hot key shuffles only one row per task.
    """
    return payments.groupBy(*keys).agg(sum_sales(), orders(), *extra_aggs)


def with_group_totals(
    payments: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Add group totals to each payment as ``<prefix>_sales`` and ``<prefix>_orders``."""
    renames = {"sales": f"{prefix}_sales", "orders": f"{prefix}_orders"}
    return join_lookup(
        payments, aggregate_by_group(payments, keys).withColumnsRenamed(renames), keys
    )


def aggregate_by_window(
    payments: DataFrame,
    time_column: str,
    windows: SlidingWindows = TEN_MINUTE_WINDOWS,
    keys: Sequence[str] = ("country",),
) -> DataFrame:
    """Return ``sales`` and ``orders`` for each non-empty window and group."""
    totals = aggregate_by_group(payments, [windows.of(time_column), *keys])
    return totals.select(*window_bounds(), *keys, "sales", "orders")
