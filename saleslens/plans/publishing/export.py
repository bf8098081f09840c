"""Export payments to files that are globally sorted by amount when read in file name order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    floor,
    format_string,
    spark_partition_id,
)

from saleslens import settings
from saleslens.operators.row_ids import ROW_ID, select_with_row_ids
from saleslens.schemas import PAYMENT_FIELDS, PAYMENT_TYPES, to_ddl
from saleslens.sources import datasets
from saleslens.sources.delimited import read_with_row_numbers, write_delimited
from saleslens.workspace import new_folder

# Spark pads part file numbers to five digits, so only this many per folder sort correctly by name.
FILES_PER_FOLDER = 100_000


def export_sorted(
    payments: DataFrame, output_dir: str, files: int | None = None
) -> None:
    """Write the payments, sorted by descending amount, to ``files`` files of similar size.

    Defaults to one file per shuffle partition. Above ``FILES_PER_FOLDER``, files are split across
    numbered subfolders so that their paths still sort correctly. Fails if ``output_dir`` exists.
    """
    files = files or max(2, settings.get_shuffle_partitions(payments.sparkSession))
    tiebreakers = [asc_nulls_last(name) for name in PAYMENT_FIELDS if name != "amount"]
    order_by = [desc_nulls_last("amount"), *tiebreakers]
    partitioned_df = select_with_row_ids(payments, *PAYMENT_FIELDS).repartitionByRange(
        files, *order_by, ROW_ID
    )
    subfolder_id = format_string("%05d", floor(spark_partition_id() / FILES_PER_FOLDER))
    subfolders = {"range": subfolder_id} if files > FILES_PER_FOLDER else {}
    sorted_df = (
        partitioned_df.drop(ROW_ID)
        .withColumns(subfolders)
        .sortWithinPartitions(*subfolders, *order_by)
    )
    write_delimited(sorted_df, output_dir, subfolders=list(subfolders))


def export_payments_sorted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as sorted, pipe-delimited files and return their rows in file order."""
    output_dir = new_folder(spark, "export")
    export_sorted(datasets.history(spark, data_dir, row_ids=True), output_dir)
    return read_with_row_numbers(spark, output_dir, to_ddl(PAYMENT_TYPES))
