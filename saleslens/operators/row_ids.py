"""Row IDs that distinguish duplicate rows, so that a large group of duplicates can be split.

IDs must be deterministic when rows are recomputed, whether after executor loss or in a second
scan. That rules out ``rand()`` and an unmaterialized ``monotonically_increasing_id()``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from saleslens.workspace import pin

ROW_ID = "_row_id"


def with_file_row_ids(parquet_df: DataFrame) -> DataFrame:
    """Add row IDs cheaply to a direct Parquet scan by hashing the file name and row index."""
    return parquet_df.withColumn(
        ROW_ID, xxhash64("_metadata.file_name", "_metadata.row_index")
    )


def select_with_row_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the row ID. If IDs are missing, generate them and checkpoint."""
    if ROW_ID in df.columns:
        return df.select(*columns, ROW_ID)
    return pin(df.select(*columns, monotonically_increasing_id().alias(ROW_ID)))


def with_row_number_in_split(file_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number within each input split of a direct file scan.

    Only Parquet has a built-in row index, and streaming queries cannot use a window function or row
    counter. Rows are therefore counted across Arrow batches, which requires no shuffle.
    """

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split_id, last_row_number = 0, 0
        for batch in filter(len, batches):
            split_ids = batch[output_col].to_numpy()
            indices = np.arange(len(batch))
            split_starts = np.where(
                np.diff(split_ids, prepend=last_split_id) != 0,
                indices,
                -last_row_number,
            )
            row_numbers = indices - np.maximum.accumulate(split_starts) + 1
            last_split_id = split_ids[-1]
            last_row_number = row_numbers[-1]
            yield batch.drop_columns(output_col).append_column(
                output_col, pa.array(row_numbers)
            )

    with_split_ids = file_df.withColumn(
        output_col, xxhash64("_metadata.file_path", "_metadata.file_block_start")
    )
    return with_split_ids.mapInArrow(add_row_numbers, with_split_ids.schema)
