"""Archive a topic to a typed table partitioned by payment day before broker retention expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from saleslens.functions.calendar import utc_day
from saleslens.operators.spreading import rebalance_by
from saleslens.operators.totals import aggregate_by_group
from saleslens.schemas import POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.tables import StoredTable
from saleslens.workspace import new_folder, pin


def get_archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the archive table at ``path``."""
    return StoredTable(spark, path, partition_by="payment_day")


def archive_by_day(messages: DataFrame, table: StoredTable) -> None:
    """Overwrite the day partitions the messages belong to. Undated ones go to the null partition.

    Existing rows in those partitions are preserved if their messages are no longer in the topic.
    """
    payments = decode_payments(messages, keep=[*POSITION_COLUMNS, "msg_timestamp"])
    archive_df = pin(payments.withColumn("payment_day", utc_day("payment_date")))
    if table.exists():
        existing_df = table.read(table.partitions_of(archive_df))
        archive_df = archive_df.unionByName(
            pin(existing_df.join(archive_df, list(POSITION_COLUMNS), "anti"))
        )
    table.replace_partitions(rebalance_by(archive_df, "payment_day"))


def land_payments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the payment topic by day, rerun the load to simulate a retry and return daily totals."""
    table = get_archive_table(spark, new_folder(spark, "landed"))
    messages = datasets.payment_topic(data_dir).read(spark)
    archive_by_day(messages, table)
    archive_by_day(messages, table)
    totals = aggregate_by_group(
        table.read(), ["payment_day"], count("*").alias("messages")
    )
    return totals.select("payment_day", "messages", "orders", "sales")
