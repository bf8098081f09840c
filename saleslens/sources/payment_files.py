"""Read pipe-delimited payment exports from files or from an archive with one row per line.

Fields are mapped by position, regardless of the header. Missing, empty or invalid numeric values
become null without affecting the rest of the row. ``payment_date`` remains a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    trim,
    when,
)

from saleslens.functions.columns import expand_struct_once
from saleslens.functions.text import parse_strict_number
from saleslens.operators.ordered import with_row_number
from saleslens.operators.row_ids import with_row_number_in_split
from saleslens.schemas import (
    FILE_LINE_TYPES,
    NUMBER_FIELDS,
    PAYMENT_FIELDS,
    PAYMENT_TYPES,
    to_ddl,
)
from saleslens.sources.delimited import SEPARATOR
from saleslens.sources.folders import create_file_stream_reader
from saleslens.workspace import pin

HEADER = SEPARATOR.join(PAYMENT_FIELDS)

# Matches an optional byte-order mark followed by the header, ignoring ASCII case.
HEADER_PATTERN = rf"(?i)\A\x{{FEFF}}?\Q{HEADER}\E\z"

# Orders lines read directly from files. Spark splits large files at byte offsets.
FILE_POSITION_COLUMNS = ("file_path", "split_start", "line_in_split")

_RAW_SCHEMA = to_ddl(dict.fromkeys(PAYMENT_FIELDS, "string"))


def read_files(spark: SparkSession, path: str, check_header: bool = False) -> DataFrame:
    """Read payments from a file or directory, one row per data line.

    With ``check_header``, the job fails if a file's first line is not the expected header.
    """
    return _parse_file_payments(
        spark.read.text(path, recursiveFileLookup=True), (), check_header
    )


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Stream payments from a directory, reading up to ``files_per_batch`` files per micro-batch.

    ``keep`` may include columns from ``FILE_POSITION_COLUMNS``.
    """
    reader = create_file_stream_reader(spark, "value string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _parse_file_payments(reader.text(path), keep, check_header=False)


def _parse_file_payments(
    raw_lines: DataFrame, keep: Sequence[str], check_header: bool
) -> DataFrame:
    # Spark's CSV reader would skip tab-only lines and drop a payment after a blank first line.
    metadata_columns = {
        "file_path": "_metadata.file_path",
        "split_start": "_metadata.file_block_start",
    }
    lines_with_metadata = raw_lines.withColumns(
        {name: col(metadata_columns[name]) for name in metadata_columns if name in keep}
    )
    lines = with_row_number_in_split(
        lines_with_metadata.withColumn(
            "opens_file", col("_metadata.file_block_start") == 0
        ),
        "line_in_split",
    ).withColumnRenamed("value", "line_text")

    is_header = col("opens_file") & (col("line_in_split") == 1)
    line_filter = ~is_header & _has_content()
    if check_header:
        error_message = concat(
            lit("CSV header does not conform to the schema: "), "line_text"
        )
        is_invalid_header = is_header & ~col("line_text").rlike(HEADER_PATTERN)
        line_filter = when(is_invalid_header, raise_error(error_message)).otherwise(
            line_filter
        )
    return parse_lines(lines.filter(line_filter)).select(*keep, *PAYMENT_FIELDS)


def _has_content() -> Column:
    return trim("line_text") != ""


def is_data_line() -> Column:
    """Return a predicate for archived lines that excludes blanks and each file's first line."""
    return (col("line_no") != 1) & _has_content()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add parsed payment fields and a ``ragged`` flag for lines without exactly seven fields."""
    options = {"sep": SEPARATOR, "columnNameOfCorruptRecord": "ragged"}
    parsed = from_csv("line_text", f"{_RAW_SCHEMA}, ragged string", options)
    return _cast_numeric_fields(
        lines.select("*", expand_struct_once(parsed))
    ).withColumn("ragged", isnotnull("ragged"))


def parse_archived_payments(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse archived data lines, returning the ``keep`` columns followed by the payment fields."""
    return parse_lines(lines.filter(is_data_line())).select(*keep, *PAYMENT_FIELDS)


def _cast_numeric_fields(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: parse_strict_number(name, PAYMENT_TYPES[name]) for name in NUMBER_FIELDS}
    )


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Convert the files in a directory to archive rows. Large files are split across tasks."""
    lines = spark.read.text(path).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
        col("_metadata.file_modification_time").alias("landed_at"),
    )
    order_by = ["file_block_start", "position"]
    return with_row_number(pin(lines), ["file_name"], order_by, "line_no").select(
        *FILE_LINE_TYPES
    )
