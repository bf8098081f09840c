"""Write pipe-delimited files and read them back in write order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, zeroifnull

from saleslens.functions.calendar import EXACT_TIMESTAMP_FORMAT
from saleslens.operators.joins import join_lookup
from saleslens.operators.ordered import Running, with_running_aggregates
from saleslens.operators.row_ids import with_row_number_in_split
from saleslens.workspace import pin

# Formatted totals contain commas, so fields are pipe-delimited.
SEPARATOR = "|"

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "lineSep": "\n",
    "timestampFormat": EXACT_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def write_delimited(
    df: DataFrame, path: str, trim: bool = False, subfolders: Sequence[str] = ()
) -> None:
    """Write one file with a header per partition. Fails without writing if ``path`` exists.

    ``trim`` strips leading and trailing spaces and control characters from values. Columns in
    ``subfolders`` become partition directories and are omitted from the files.
    """
    df.write.partitionBy(*subfolders).options(**_CSV_OPTIONS).csv(
        path,
        mode="errorifexists",
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
    )


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read pipe-delimited files. Quoted fields may span lines; empty strings are read as null."""
    reader = spark.read.options(**_CSV_OPTIONS, recursiveFileLookup=True)
    return reader.csv(path, schema=schema, multiLine=True)


def read_with_row_numbers(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read pipe-delimited files and add ``row_no``, a global row number in file path order.

    Each file is read by a single task. The first pass counts the rows per file, and the second
    offsets each row's number within its file by the row count of all preceding files.
    """
    df = read_delimited(spark, path, schema)
    if len(df.inputFiles()) == 1:
        return df.select((monotonically_increasing_id() + 1).alias("row_no"), "*")

    rows_with_path = df.withColumn("_file", col("_metadata.file_path"))
    preceding_count = Running(F.sum, "count", exclusive=True)
    file_offsets = with_running_aggregates(
        pin(rows_with_path.groupBy("_file").count()),
        [],
        ["_file"],
        _earlier=preceding_count,
    )
    numbered_rows = join_lookup(
        with_row_number_in_split(rows_with_path, "_place"),
        file_offsets.drop("count"),
        ["_file"],
    )
    row_no = zeroifnull("_earlier") + col("_place")
    return numbered_rows.select(row_no.alias("row_no"), *df.columns)
