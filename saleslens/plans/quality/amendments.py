"""Track payment amendments: corrections on the topic and refunds in the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, struct, when

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.columns import concat_matching_names, all_not_null
from saleslens.operators.joins import SelectiveKeyFilter
from saleslens.operators.labelling import union_labelled
from saleslens.operators.ordered import Running, previous_row, with_running_aggregates
from saleslens.operators.picking import last_per_group
from saleslens.operators.row_ids import select_with_row_ids
from saleslens.schemas import (
    CHARGE_FIELDS,
    PAYMENT_FIELDS,
    POSITION_COLUMNS,
    STORED_ORDER,
    VERSION_ORDER,
)
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.workspace import pin

_CORRECTABLE_FIELDS = [name for name in PAYMENT_FIELDS if name != "payment_id"]


def find_corrections(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return messages that differ from their payment's previous version, with ``changed_fields``.

    A history row is ordered before all messages with the same id, and ``corrects`` gives the source
    of the previous version (history or topic). History rows are deduplicated to the latest per id,
    breaking ties by the greatest amount, customer, city, district and country.
    """
    topic_df = pin(
        decode_payments(messages, keep=VERSION_ORDER).filter(all_not_null("payment_id"))
    )
    matched_history = SelectiveKeyFilter(
        pin(topic_df.select("payment_id").distinct())
    ).matching(history)
    latest_history = pin(
        last_per_group(
            matched_history.select(*PAYMENT_FIELDS), ["payment_id"], STORED_ORDER
        )
    )
    versions = union_labelled("feed", {"history": latest_history, "topic": topic_df})
    order_by = ["feed", *VERSION_ORDER]
    previous = previous_row(*order_by, *_CORRECTABLE_FIELDS)
    changed_fields = concat_matching_names(
        {name: ~equal_null(name, f"previous.{name}") for name in _CORRECTABLE_FIELDS}
    )
    return (
        with_running_aggregates(versions, ["payment_id"], order_by, previous=previous)
        .filter(all_not_null("previous") & (changed_fields != ""))
        .select(
            "payment_id",
            *POSITION_COLUMNS,
            "msg_timestamp",
            changed_fields.alias("changed_fields"),
            col("previous.amount").alias("old_amount"),
            col("amount").alias("new_amount"),
            col("previous.feed").alias("corrects"),
        )
    )


def match_refunds_to_charges(payments: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest charge of the same amount as of the refund time.

    Unmatched refunds (null charge columns) and refunds that share a charge should be reviewed.
    """
    valid_df = payments.filter(
        all_not_null("customer_id", "payment_date") & is_finite_amount()
    )
    transactions = select_with_row_ids(valid_df, *CHARGE_FIELDS).withColumns(
        {"size": F.abs("amount"), "is_refund": col("amount") < 0}
    )
    latest_charge = Running(
        F.max, when(~col("is_refund"), struct("payment_date", "payment_id"))
    )
    return (
        with_running_aggregates(
            transactions,
            ["customer_id", "size"],
            ["payment_date", "is_refund"],
            charge=latest_charge,
        )
        .filter("is_refund")
        .select(
            *CHARGE_FIELDS,
            col("charge.payment_id").alias("charge_id"),
            col("charge.payment_date").alias("charge_date"),
        )
    )


def payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic messages that correct a stored or published payment, with the changed fields."""
    messages = datasets.payment_topic(data_dir).read(spark)
    return find_corrections(messages, datasets.history(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund in the history to the charge it most likely reverses."""
    return match_refunds_to_charges(datasets.history(spark, data_dir, row_ids=True))
