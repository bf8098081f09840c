"""Detect customers who may have been charged twice for one purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleslens.functions.calendar import add_minutes
from saleslens.functions.columns import all_not_null
from saleslens.operators.ordered import previous_row, with_running_aggregates
from saleslens.operators.row_ids import select_with_row_ids
from saleslens.schemas import CHARGE_FIELDS
from saleslens.sources import datasets

_CHARGE_ORDER = ("payment_date", "payment_id")


def find_duplicate_charges(payments: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Return charges made shortly after one with the same customer and amount but a different ID.

    Each charge is compared only with the previous one, avoiding an all-pairs comparison. Duplicate
    rows need no separate deduplication: every copy after the first follows a row with the same ID.
    """
    valid_payments = payments.filter(all_not_null(*CHARGE_FIELDS) & (col("amount") > 0))
    charges = select_with_row_ids(valid_payments, *CHARGE_FIELDS)
    return (
        with_running_aggregates(
            charges,
            ["customer_id", "amount"],
            _CHARGE_ORDER,
            previous=previous_row(*_CHARGE_ORDER),
        )
        .filter(col("payment_id") != col("previous.payment_id"))
        .filter(
            col("payment_date") <= add_minutes("previous.payment_date", within_minutes)
        )
        .select(
            *CHARGE_FIELDS,
            col("previous.payment_id").alias("previous_payment_id"),
            col("previous.payment_date").alias("previous_payment_date"),
        )
    )


def double_charge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments that repeat the same customer and amount with a new ID within ten minutes."""
    return find_duplicate_charges(datasets.history(spark, data_dir, row_ids=True))
