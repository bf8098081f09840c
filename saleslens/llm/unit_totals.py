"""Count corpus units, such as words or byte n-grams, and sum their values per text.

The unit table grows with the corpus, so it stays a DataFrame. A bounded number of its most frequent
rows are broadcast for map-side lookup, and all remaining occurrences are joined with the table, so
none are dropped. The remaining keys are rare by construction, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from saleslens.functions.columns import sum_columns
from saleslens.llm.corpus import filter_most_frequent, materialize, text
from saleslens.llm.texts import (
    TextBlock,
    to_list_array,
    to_struct_array,
    apply_block_udf,
    map_partition_blocks,
)

# Returns a 64-bit key per unit in a block, plus per-text offsets. Each text needs at least one unit.
UnitExtractor = Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_UNITS = 2**20

_COUNT_BATCH_SIZE = 2**20


def count_units(
    docs: DataFrame, extract_units: UnitExtractor, training_filter: Column
) -> DataFrame:
    """Count each ``key`` across all rows (``occurrences``) and training rows (``learned``)."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for block in blocks:
            keys, offsets = extract_units(TextBlock.of(block["text"]))
            training_mask = np.repeat(np.asarray(block["learn"]), np.diff(offsets))
            for is_training in (True, False):
                unique_keys, n = np.unique(
                    keys[training_mask == is_training], return_counts=True
                )
                buffered_counts.append(
                    pa.table(
                        {
                            "key": unique_keys,
                            "occurrences": n,
                            "learned": n * is_training,
                        }
                    )
                )
            if sum(map(len, buffered_counts)) >= _COUNT_BATCH_SIZE:
                yield _merge_counts(buffered_counts)
                buffered_counts = []
        if buffered_counts:
            yield _merge_counts(buffered_counts)

    rows = docs.select(text(), training_filter.eqNullSafe(True).alias("learn"))
    partial_counts = map_partition_blocks(
        rows, count_partition, "key long, occurrences long, learned long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(*sum_columns("occurrences", "learned")),
        "unit-counts",
    )


def sum_unit_values(
    docs: DataFrame,
    extract_units: UnitExtractor,
    unit_table: DataFrame,
    broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Replace each row's ``text`` with ``n_units`` and the sums of its units' values.

    ``unit_table`` must contain every ``key`` in these texts and its ``occurrences``. Its other
    columns are the values to sum. It is read several times, so it should be materialised.
    """
    value_cols = [
        name for name in unit_table.columns if name not in ("key", "occurrences")
    ]
    frequent_units = (
        filter_most_frequent(unit_table, "occurrences", broadcast_units)
        .drop("occurrences")
        .toArrow()
    )
    # Missing keys get index -1, which selects the appended zero.
    values = {
        name: np.append(frequent_units[name].to_numpy(), 0.0) for name in value_cols
    }
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_units["key"].to_numpy()), values)
    )

    def sum_frequent_units(texts: TextBlock) -> pa.StructArray:
        (index, columns), (keys, offsets) = broadcast_lookup.value, extract_units(texts)
        positions = index.get_indexer(keys)
        totals = {
            name: np.add.reduceat(columns[name][positions], offsets[:-1])
            for name in value_cols
        }
        rare_indices = np.flatnonzero(positions < 0)
        rare_keys = to_list_array(
            np.searchsorted(rare_indices, offsets), keys[rare_indices]
        )
        return to_struct_array(n_units=np.diff(offsets), rare_keys=rare_keys, **totals)

    schema = ", ".join(
        ["n_units long, rare_keys array<long>", *(f"{n} double" for n in value_cols)]
    )
    passthrough_cols = [name for name in docs.columns if name != "text"]
    lookup_results = docs.select(
        *passthrough_cols,
        apply_block_udf(sum_frequent_units, schema, text()).alias("found"),
    )
    with_row_ids = lookup_results.select(
        monotonically_increasing_id().alias("row_no"), *passthrough_cols, "found.*"
    )
    partial_totals = materialize(with_row_ids, "unit-totals")

    rare_units = partial_totals.select(
        "row_no", explode("rare_keys").alias("key")
    ).join(unit_table, "key")
    rare_totals = rare_units.groupBy("row_no").agg(
        struct(*sum_columns(*value_cols)).alias("rest")
    )
    totals = [
        (col(name) + zeroifnull(f"rest.{name}")).alias(name) for name in value_cols
    ]
    return partial_totals.join(rare_totals, "row_no", "left").select(
        *passthrough_cols, "n_units", *totals
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.RecordBatch:
    """Sum counts by key. Each input is already sorted, so the stable sort only has to merge them."""
    table = pa.concat_tables(partial_counts)
    keys = table["key"].to_numpy()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    count_cols = table.column_names[1:]
    totals = [
        np.add.reduceat(table[name].to_numpy()[order], group_starts)
        for name in count_cols
    ]
    return pa.record_batch([keys[group_starts], *totals], table.column_names)
