"""Consolidate the history, export files and both topics into one ledger of current payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    when,
)

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.columns import (
    any_not_null,
    concat_matching_names,
    all_not_null,
)
from saleslens.functions.text import parse_iso_timestamp
from saleslens.operators.labelling import union_labelled
from saleslens.operators.picking import last_per_group
from saleslens.schemas import (
    FILE_LINE_TYPES,
    LINE_ORDER,
    MESSAGE_TYPES,
    PAYMENT_FIELDS,
    PAYMENT_TYPES,
    REQUIRED_FIELDS,
    STORED_ORDER,
    VERSION_ORDER,
)
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import parse_archived_payments
from saleslens.sources.routed import RoutedTables
from saleslens.workspace import new_folder

# Ordered from lowest to highest priority.
FEEDS = ("payment_history", "payment_file_lines", "payment_messages", "live_messages")

# A rejected record keeps its source columns and any payment fields that could be parsed.
CONSOLIDATED_TABLES = RoutedTables(
    {
        "ledger": {**PAYMENT_TYPES, "source_name": "string", "feeds": "int"},
        "quarantine": {
            "source_name": "string",
            "reason": "string",
            **MESSAGE_TYPES,
            **FILE_LINE_TYPES,
            **PAYMENT_TYPES,
        },
    }
)


def consolidate_feeds(
    history: DataFrame,
    lines: DataFrame,
    messages: DataFrame,
    live_messages: DataFrame,
    path: str,
) -> None:
    """Write the ``CONSOLIDATED_TABLES`` to a new directory. Each feed is read twice.

    Each payment resolves to the latest valid record or tombstone from its highest-priority feed. A
    tombstone is a live message with a null value; it deletes the payment whose id matches its key.
    ``feeds`` counts the feeds with a valid record of the payment. Invalid records are quarantined
    and never supersede valid ones.
    """
    records = _union_feeds(history, lines, messages, live_messages).withColumn(
        "reason", _rejection_reason()
    )
    feed_priority = (
        array_position(lit(list(FEEDS)), col("source_name")).cast("int").alias("trust")
    )
    order_by = ["trust", *VERSION_ORDER, *LINE_ORDER, *STORED_ORDER]
    valid_records = records.filter(isnull("reason")).select(
        "payment_id", "source_name", "deletes", feed_priority, *order_by[1:]
    )
    feed_count = bit_count(bit_or(when(~col("deletes"), expr("shiftleft(1, trust)"))))
    latest_records = last_per_group(
        valid_records, ["payment_id"], order_by, feed_count.alias("feeds")
    )
    rejected_records = records.filter(all_not_null("reason"))
    tables = {
        "ledger": latest_records.filter("NOT deletes"),
        "quarantine": rejected_records,
    }
    CONSOLIDATED_TABLES.write(union_labelled("destination", tables), path)


def _union_feeds(
    history: DataFrame, lines: DataFrame, messages: DataFrame, live_messages: DataFrame
) -> DataFrame:
    message_key = col("msg_key").cast("string")
    id_from_key = message_key.try_cast("bigint")
    is_tombstone = isnull("msg_value") & (id_from_key.cast("string") == message_key)
    exported_payments = parse_archived_payments(lines, keep=lines.columns)
    feed_dfs = (
        history.select(*PAYMENT_FIELDS),
        exported_payments.withColumn(
            "payment_date", parse_iso_timestamp("payment_date")
        ),
        decode_payments(messages, keep=messages.columns),
        decode_payments(live_messages, keep=live_messages.columns).withColumns(
            {
                "deletes": is_tombstone,
                "payment_id": coalesce(when(is_tombstone, id_from_key), "payment_id"),
            }
        ),
    )
    records = union_labelled("source_name", dict(zip(FEEDS, feed_dfs, strict=True)))
    return records.fillna({"deletes": False})


def _rejection_reason() -> Column:
    missing_fields = concat_matching_names(
        {name: isnull(name) for name in REQUIRED_FIELDS}
    )
    return (
        when(col("deletes"), None)
        .when(~any_not_null(*PAYMENT_FIELDS), "unreadable")
        .when(~all_not_null(*REQUIRED_FIELDS), concat(lit("missing "), missing_fields))
        .when(~is_finite_amount(), "amount not finite")
    )


def consolidate_payment_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of current payments from all four feeds and return the stored table."""
    path = new_folder(spark, "consolidated")
    topics = datasets.read_topics_by_table(spark, data_dir)
    history = datasets.history(spark, data_dir)
    lines = datasets.read_file_lines(spark, data_dir)
    consolidate_feeds(
        history, lines, topics["payment_messages"], topics["live_messages"], path
    )
    return CONSOLIDATED_TABLES.read(spark, path, "ledger")
