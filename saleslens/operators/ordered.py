"""Skew-resistant row numbers and running aggregates over groups of any size.

A standard window sends each group to one task, which fails when one customer, country or partition
holds a third of the table. Here skewed groups are range-partitioned into slices (see
``operators.slicing``). The window runs within each slice and is combined with an offset from a
small table of per-slice subtotals. Rows are shuffled once, as for a standard window, and the result
is exact: sampling only determines slice boundaries. Without skew, only a standard window runs.

The input is scanned several times. Pass a plain table scan, and checkpoint with ``pin`` anything
that is more expensive or that can change between scans, such as a message broker topic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    rank,
    struct,
    zeroifnull,
)

from saleslens.functions.columns import ColumnOrName, sum_of
from saleslens.operators.joins import LookupTable
from saleslens.operators.row_ids import ROW_ID
from saleslens.operators.slicing import SLICE_COLUMN, RangeSlicer

# Maps each supported aggregate to the function that merges its partial results across slices.
_MERGE_FUNCTIONS = {F.sum: sum_of, F.min: least, F.max: greatest}


@dataclass(frozen=True, eq=False)
class Running:
    """A running ``F.sum``, ``F.min`` or ``F.max`` from the start of a group to the current row.

    ``backward`` runs from the end of the group instead; ``exclusive`` excludes the current row.
    """

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    backward: bool = False
    exclusive: bool = False

    def over(
        self, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> Column:
        """Return the aggregate as a standard window expression."""
        direction = desc if self.backward else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame_end = -1 if self.exclusive else Window.currentRow
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        return _MERGE_FUNCTIONS[self.aggregate](left, right)


def running_row_count() -> Running:
    """Return a measure for the 1-based row number within a group."""
    return Running(F.sum, lit(1))


def previous_row(*columns: str) -> Running:
    """Return a ``lag``-like struct measure. ``columns`` must start with the ordering columns."""
    return Running(F.max, struct(*columns), exclusive=True)


def with_running_aggregates(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Running,
) -> DataFrame:
    """Add one running aggregate column per measure, computed per group in the given order."""
    slicer = RangeSlicer(rows, partition_by, order_by)
    return with_running_across_slices(slicer, slicer.assign(rows), **measures).drop(
        SLICE_COLUMN
    )


def with_row_number(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number per group, or over the whole table if ``partition_by`` is empty."""
    return with_running_aggregates(
        rows, partition_by, order_by, **{output_col: running_row_count()}
    )


def with_rank(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based rank per group. Tied rows share the minimum rank, as in SQL ``RANK``."""
    rows = rows.drop(ROW_ID)
    slicer = RangeSlicer(rows, partition_by, order_by)
    sliced = slicer.assign(rows)
    offsets = compute_slice_offsets(
        slicer, sliced, partition_by, _earlier=running_row_count()
    )
    local_rank = rank().over(Window.partitionBy(*slicer.piece).orderBy(*order_by))
    ranked = offsets.join(slicer.spread(sliced).withColumn("_own", local_rank))
    return ranked.select(
        *rows.columns, (zeroifnull("_earlier") + col("_own")).alias(output_col)
    )


def with_running_across_slices(
    slicer: RangeSlicer,
    sliced: DataFrame,
    offsets: LookupTable | None = None,
    /,
    **measures: Running,
) -> DataFrame:
    """Add running aggregates to rows already assigned to slices, reusing ``offsets`` if given."""
    local_aggs = {
        name: measure.over(slicer.piece, slicer.order)
        for name, measure in measures.items()
    }
    if not slicer.has_cuts:
        return sliced.withColumns(local_aggs)
    offsets = offsets or compute_slice_offsets(slicer, sliced, slicer.group, **measures)
    with_local_aggs = slicer.spread(sliced).withColumns(
        {f"_own_{name}": local_aggs[name] for name in measures}
    )
    merged_aggs = [
        measure.merge(name, f"_own_{name}").alias(name)
        for name, measure in measures.items()
    ]
    return offsets.join(with_local_aggs).select(*sliced.columns, *merged_aggs)


def compute_slice_offsets(
    slicer: RangeSlicer,
    sliced: DataFrame,
    partition_by: Sequence[str],
    /,
    **measures: Running,
) -> LookupTable:
    """For each slice of a group, aggregate the preceding slices (following, if ``backward``).

    ``partition_by`` defines the groups and must be a prefix of the slicer's group and order columns.
    """
    subtotals = (
        sliced.filter(slicer.is_cut(partition_by))
        .groupBy(*partition_by, SLICE_COLUMN)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    offset_exprs = {
        name: replace(measure, value=name, exclusive=True).over(
            partition_by, [SLICE_COLUMN]
        )
        for name, measure in measures.items()
    }
    # Each boundary splits one group once, so there are fewer than 2 * MAX_SLICES rows to broadcast.
    return LookupTable(
        subtotals.withColumns(offset_exprs), [*partition_by, SLICE_COLUMN], small=True
    )
