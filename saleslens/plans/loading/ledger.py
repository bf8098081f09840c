"""Keep the payments and daily totals tables in sync with each other and with the topic."""

from pyspark.sql import DataFrame, SparkSession

from saleslens.plans.intake.records import get_latest_valid_versions
from saleslens.plans.loading.daily_totals import DailyTotals
from saleslens.plans.loading.history import (
    get_history_table,
    load_history,
    upsert_changes,
    filter_unapplied_changes,
)
from saleslens.sources.tables import StoredTable
from saleslens.workspace import pin


class PaymentLedger:
    """Manages the ``payments`` and ``daily_totals`` tables under one directory.

    The two tables cannot be updated atomically, so changes go to a write-ahead table first. Each
    run starts by replaying any changes left by a failed run. Applying changes is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.payments = get_history_table(spark, f"{path}/payments")
        self.totals = DailyTotals(spark, f"{path}/daily_totals")
        self._pending = StoredTable(spark, f"{path}/pending")

    def load(self, history: DataFrame) -> None:
        """Initialise the tables from historical payments, unless they are already loaded."""
        if not self.payments.exists():
            load_history(history, self.payments)
        self.totals.load(self.payments.read())

    def merge(self, messages: DataFrame) -> None:
        """Apply the latest valid message for each payment to both tables."""
        if self._pending.exists():
            self._apply_pending()
        self._pending.replace(
            filter_unapplied_changes(
                pin(get_latest_valid_versions(messages)), self.payments
            )
        )
        self._apply_pending()

    def _apply_pending(self) -> None:
        changes = self._pending.read()
        if not changes.isEmpty():
            self.totals.restate(self.payments.read(), changes)
            upsert_changes(changes, self.payments)
            self._pending.replace(changes.limit(0))
