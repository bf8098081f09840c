"""Split skewed groups into ordered slices that each fit in one task.

This is range partitioning with an explicit partition id. Spark's built-in range partitioning
resamples its boundaries on every execution, so two passes over a table could partition it
differently. Here the boundaries are computed once, so a row's slice depends only on its values.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    get,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from saleslens import settings
from saleslens.functions.calendar import EXACT_TIMESTAMP_FORMAT
from saleslens.functions.columns import ColumnOrName, as_column
from saleslens.operators.row_ids import ROW_ID

SLICE_COLUMN = "_slice"
MAX_SLICES = 16_384

# Repartitioning by a hash works for any key type. A window cannot reuse a float partitioning.
_SLICE_HASH_COLUMN = "_slice_hash"

# Below this many slices, sorting the table in a single task is faster than slicing it.
_MIN_SLICES = 10

# An unsplit group can span nearly two slices, so no window partition exceeds a quarter of a task.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32
_BOUNDARY_FORMAT_OPTIONS = {
    "timestampFormat": EXACT_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


class _SliceBoundary(NamedTuple):
    # The sort key at which a slice starts, as JSON because Spark has no struct literals.
    json: str
    # Element n is the hash of the first n fields of that key.
    hashes: list[int]


class RangeSlicer:
    """Range-partition the skewed groups of ``rows`` by the ``order_by`` expressions.

    A group is skewed if it fills at least one whole slice. Sorting is ascending with nulls first;
    see ``functions.ordering`` for other sort orders. Tied rows share a slice unless they have row
    ids (see ``operators.row_ids``). Pass an upper bound on the row count as ``size`` to skip a count.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[ColumnOrName],
        size: int | None = None,
    ):
        self.group = list(group_by)
        self.order = list(order_by)
        key_columns = [
            *group_by,
            *order_by,
            *([ROW_ID] if ROW_ID in rows.columns else []),
        ]
        boundaries = _compute_slice_boundaries(
            rows, key_columns, rows.count() if size is None else size
        )
        self._cuts = _filter_shared_prefix_boundaries(boundaries, len(group_by))
        # Trailing key columns are only needed to split large runs of ties.
        while len(key_columns) > len(group_by) and not _filter_shared_prefix_boundaries(
            self._cuts, len(key_columns) - 1
        ):
            key_columns.pop()
        self._parts = key_columns

    @property
    def has_cuts(self) -> bool:
        """Whether any group is split. If not, each fits in a task and a plain window is enough."""
        return bool(self._cuts)

    @property
    def piece(self) -> list[str]:
        """The window partition columns to use after calling ``spread``."""
        return (
            [_SLICE_HASH_COLUMN, *self.group, SLICE_COLUMN]
            if self.has_cuts
            else self.group
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, which increases in sort order in skewed groups and is 0 elsewhere."""
        rows = rows.withColumn(SLICE_COLUMN, lit(0))
        if not self.has_cuts:
            return rows
        # Cast the key to the exact type of the parsed boundaries to avoid a cast per comparison.
        key = _sort_key(self._parts)
        key_type = rows.select(key).schema[0].dataType.toNullable()
        rows = rows.withColumn(
            "_key", when(self.is_cut(self.group), key.cast(key_type))
        )

        # Binary search: the median boundary first, then a quartile boundary, and so on. Using one
        # projection per level stays within Spark's codegen, unlike a lambda over the boundaries.
        for level in reversed(range(len(self._cuts).bit_length())):
            step = 2**level
            boundaries_json = ",".join(
                boundary.json for boundary in self._cuts[step - 1 :: 2 * step]
            )
            boundaries = from_json(
                lit(f"[{boundaries_json}]"),
                ArrayType(key_type),
                _BOUNDARY_FORMAT_OPTIONS,
            )
            slice_bit = when(col("_key") >= get(boundaries, SLICE_COLUMN), 1).otherwise(
                0
            )
            rows = rows.withColumn(
                SLICE_COLUMN, shiftleft(SLICE_COLUMN, 1).bitwiseOR(slice_bit)
            )
        return rows.drop("_key")

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition the rows so that each window partition is in a single task.

        Duplicates compress to almost nothing, so Spark must not coalesce the partitions by size.
        """
        if not self.has_cuts:
            return sliced_df.repartition(*self.group) if self.group else sliced_df
        hashed_df = sliced_df.withColumn(
            _SLICE_HASH_COLUMN, xxhash64(*self.group, SLICE_COLUMN)
        )
        return hashed_df.repartition(
            settings.get_shuffle_partitions(sliced_df.sparkSession), _SLICE_HASH_COLUMN
        )

    def is_cut(self, prefix_columns: Sequence[str]) -> Column:
        """Return a predicate for rows whose key prefix may span a slice boundary."""
        if len(prefix_columns) >= len(self._parts):
            return lit(False)
        if not prefix_columns:
            return lit(True)
        return xxhash64(*prefix_columns).isin(
            sorted({boundary.hashes[len(prefix_columns)] for boundary in self._cuts})
        )


def _sort_key(key_columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(as_column(column).alias(f"k{n}") for n, column in enumerate(key_columns))
    )


def _compute_slice_boundaries(
    rows: DataFrame, key_columns: Sequence[ColumnOrName], row_count: int
) -> list[_SliceBoundary]:
    """Return fewer than ``MAX_SLICES`` ordered boundaries that split the sorted rows evenly."""
    spark = rows.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    num_slices = min(
        MAX_SLICES,
        _SLICES_PER_TASK * num_partitions,
        row_count // settings.get_slice_rows(spark),
    )
    if num_slices < _MIN_SLICES:
        return []
    # The sample is capped at about half a million keys, regardless of table size.
    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    sample = rows.select(_sort_key(key_columns).alias("key")).sample(
        num_slices * stride / row_count, seed=1
    )
    fields = [f"key.k{n}" for n in range(len(key_columns))]
    prefix_hashes = [lit(0), *(xxhash64(*fields[: n + 1]) for n in range(len(fields)))]
    boundaries = (
        sample.select(posexplode(sort_array(collect_list("key"))).alias("place", "key"))
        .filter(col("place").between(1, MAX_SLICES * stride - 1))
        .filter(col("place") % stride == 0)
        .select(to_json("key", _BOUNDARY_FORMAT_OPTIONS), array(prefix_hashes))
    )
    return [_SliceBoundary(*row) for row in boundaries.collect()]


def _filter_shared_prefix_boundaries(
    boundaries: list[_SliceBoundary], prefix_length: int
) -> list[_SliceBoundary]:
    """Return the boundaries that share their first ``prefix_length`` key fields with another."""
    prefix_counts = Counter(boundary.hashes[prefix_length] for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if prefix_counts[boundary.hashes[prefix_length]] > 1
    ]
