"""Upsert new and corrected payments into the history table.

The ``origin`` column tracks each row's lineage: ``kept`` (unchanged since the initial load),
``updated`` (a change to an initially loaded payment) or ``inserted`` (an id not in that load).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from saleslens.functions.calendar import utc_day
from saleslens.operators.joins import LookupTable, SelectiveKeyFilter, null_safe_join
from saleslens.operators.spreading import rebalance_by, scan_parallelism
from saleslens.plans.intake.records import get_latest_valid_versions
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources import datasets
from saleslens.sources.tables import StoredTable
from saleslens.workspace import new_folder, pin


def get_history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the history table at ``path``, partitioned by ``payment_day``."""
    return StoredTable(spark, path, partition_by="payment_day")


def load_history(payments: DataFrame, table: StoredTable) -> None:
    """Overwrite the table with an initial load of the payments."""
    history_df = with_payment_day(
        payments.select(*PAYMENT_FIELDS, lit("kept").alias("origin"))
    )
    table.replace(rebalance_by(history_df, "payment_day"))


def upsert_changes(changes: DataFrame, table: StoredTable) -> None:
    """Upsert changes (one per payment id), replacing all existing rows with a matching id.

    Only partitions containing a replaced row are rewritten, without shuffling their other rows.
    The changes are appended to their partitions in the same commit. ``changes`` is read several
    times, so callers should checkpoint it with ``pin``.
    """
    history_df = table.read()
    matched_df = find_correction_candidates(changes, history_df).matching(history_df)
    matched_ids_by_day = pin(
        matched_df.groupBy("payment_id", "payment_day").agg(
            bool_or(col("origin") != "inserted").alias("loaded")
        )
    )
    affected_partitions = table.partitions_of(matched_ids_by_day)
    matched_ids = pin(
        matched_ids_by_day.groupBy("payment_id").agg(bool_or("loaded").alias("loaded"))
    )

    origin = when(col("loaded"), "updated").otherwise("inserted").alias("origin")
    upserts_df = (
        LookupTable(matched_ids, ["payment_id"])
        .join(changes)
        .select(*changes.columns, origin)
    )
    affected_df = table.read(affected_partitions)
    unchanged_df = SelectiveKeyFilter(matched_ids.select("payment_id")).others(
        affected_df
    )
    rebalanced_upserts_df = rebalance_by(with_payment_day(upserts_df), "payment_day")
    with scan_parallelism(affected_df):
        table.exchange(
            affected_partitions, unchanged_df.unionByName(rebalanced_upserts_df)
        )


def filter_unapplied_changes(changes: DataFrame, table: StoredTable) -> DataFrame:
    """Drop changes that an earlier upsert already applied, to avoid needless partition rewrites."""
    applied_df = table.read().filter(col("origin") != "kept").select(*PAYMENT_FIELDS)
    matched_df = find_correction_candidates(changes, applied_df).matching(applied_df)
    return null_safe_join(changes, matched_df, PAYMENT_FIELDS, "anti")


def find_correction_candidates(
    changes: DataFrame, history: DataFrame
) -> SelectiveKeyFilter:
    """Build a key filter of changed ids up to the history's max id. Most changes are inserts above it."""
    max_id = history.agg(F.max("payment_id")).first()[0]
    return SelectiveKeyFilter(
        changes.select("payment_id").filter(col("payment_id") <= lit(max_id))
    )


def with_payment_day(payments: DataFrame) -> DataFrame:
    """Add the UTC ``payment_day``. An existing column is left as is to preserve partition pruning."""
    if "payment_day" in payments.columns:
        return payments
    return payments.withColumn("payment_day", utc_day("payment_date"))


def upsert_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the payment topic into a stored copy of the history and return the resulting table."""
    table = get_history_table(spark, new_folder(spark, "history"))
    load_history(datasets.history(spark, data_dir), table)
    upsert_changes(
        pin(get_latest_valid_versions(datasets.payment_topic(data_dir).read(spark))),
        table,
    )
    return table.read().select(*PAYMENT_FIELDS, "origin")
