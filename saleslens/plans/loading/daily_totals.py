"""Stored totals per day and country, updated incrementally for groups with changed payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from saleslens.operators.joins import null_safe_join
from saleslens.operators.totals import aggregate_by_group
from saleslens.plans.intake.records import get_latest_valid_versions
from saleslens.plans.loading.history import find_correction_candidates, with_payment_day
from saleslens.sources import datasets
from saleslens.sources.tables import KeyedTable
from saleslens.workspace import new_folder, pin

_GROUP_KEYS = ["payment_day", "country"]


class DailyTotals:
    """A table of sales and orders per UTC day and country. Nulls in either key form their own group."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _GROUP_KEYS)

    def read(self) -> DataFrame:
        """Return the current totals, excluding groups with no remaining records."""
        return self.table.current().filter(col("records") > 0).drop("records")

    def load(self, history: DataFrame) -> None:
        """Initialize the table from the full history if it does not exist yet."""
        if not self.table.exists():
            self.table.upsert(_aggregate_daily_totals(history))

    def restate(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply changes, one per payment id, and return the affected groups' old and new totals.

        Call this before merging the changes into the history, which must still hold each payment's
        previous group. Only affected groups are upserted. They are recomputed because subtraction
        cannot undo an infinite amount. ``changes`` is read several times, so it should be pinned.
        """
        old_totals = self.read().withColumnsRenamed(
            {"sales": "old_sales", "orders": "old_orders"}
        )
        new_totals = self.table.upsert(recompute_affected_groups(history, changes))
        return null_safe_join(new_totals, old_totals, _GROUP_KEYS).select(
            *_GROUP_KEYS,
            "old_sales",
            zeroifnull("old_orders").alias("old_orders"),
            col("sales").alias("new_sales"),
            col("orders").alias("new_orders"),
        )


def recompute_affected_groups(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the new totals and row count for every group that gains or loses a row.

    Only history rows that may match a changed id are shuffled. The rest are aggregated map-side,
    and only for the affected days.
    """
    columns = ["payment_id", *_GROUP_KEYS, "amount"]
    history, changes = (
        with_payment_day(df).select(columns) for df in (history, changes)
    )
    changed_keys = find_correction_candidates(changes, history)
    affected_groups = pin(
        changed_keys.matching(history).union(changes).select(_GROUP_KEYS).distinct()
    )

    day = col("payment_day").cast("string")
    affected_days = [
        day_str for (day_str,) in affected_groups.select(day).distinct().collect()
    ]
    affected_history = history.filter(
        day.isin(affected_days) | (day.isNull() & lit(None in affected_days))
    )
    totals = _aggregate_daily_totals(
        changed_keys.others(affected_history).union(changes)
    )
    return null_safe_join(affected_groups, totals, _GROUP_KEYS).fillna(
        0, ["orders", "records"]
    )


def _aggregate_daily_totals(payments: DataFrame) -> DataFrame:
    return aggregate_by_group(
        with_payment_day(payments), _GROUP_KEYS, count("*").alias("records")
    )


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the history's daily country totals from the topic and return the affected groups."""
    history = datasets.history(spark, data_dir)
    totals = DailyTotals(spark, new_folder(spark, "daily-totals"))
    totals.load(history)
    return totals.restate(
        history,
        pin(get_latest_valid_versions(datasets.payment_topic(data_dir).read(spark))),
    )
