"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per distinct key, no matter how many batches apart its duplicates arrive.

    Unlike an aggregation, Spark's streaming ``dropDuplicates`` has no map-side reduction, so all
    duplicates of a hot key would go to one task. Each Arrow batch is therefore deduplicated first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_keys = pa.table(batch.select(keys)).flatten()
            indexed_keys = flat_keys.append_column("_row", [np.arange(len(batch))])
            groups = indexed_keys.group_by(flat_keys.column_names, use_threads=False)
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
