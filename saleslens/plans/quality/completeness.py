"""Completeness checks: detect missing payments and backfill null fields from the export files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, try_subtract

from saleslens.functions.columns import concat_matching_names, all_not_null
from saleslens.operators.joins import join_lookup
from saleslens.operators.ordered import Running, with_running_aggregates
from saleslens.operators.picking import last_per_group
from saleslens.schemas import LINE_ORDER, POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import parse_archived_payments
from saleslens.workspace import pin

# Required fields with the same format in both feeds. Dates are excluded: they are free text in the files.
_FILLABLE_FIELDS = ("customer_id", "amount", "country")


def find_id_gaps(feeds: Sequence[DataFrame]) -> DataFrame:
    """Return the payment ID ranges missing from all feeds, between the min and max observed IDs."""
    ids = reduce(DataFrame.union, (payments.select("payment_id") for payments in feeds))
    distinct_ids = pin(ids.filter(all_not_null("payment_id")).distinct())
    gap_start = col("previous_id") + 1
    gap_end = try_subtract("payment_id", lit(1))
    previous_id = Running(F.max, "payment_id", exclusive=True)
    return (
        with_running_aggregates(
            distinct_ids, [], ["payment_id"], previous_id=previous_id
        )
        .filter(gap_start <= gap_end)
        .select(
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            try_subtract(gap_end, "previous_id").alias("missing_ids"),
        )
    )


def fill_missing_from_files(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Backfill null message fields from each payment's latest export line; return the changed rows.

    Non-null values are never overwritten. ``filled_fields`` lists the backfilled fields.
    """
    fields = ["payment_id", *_FILLABLE_FIELDS]
    payments = decode_payments(messages, fields, keep=POSITION_COLUMNS)
    incomplete = pin(
        payments.filter(all_not_null("payment_id") & ~all_not_null(*_FILLABLE_FIELDS))
    )

    # Few messages are incomplete, so filter the export lines to their IDs before any shuffle.
    exported = parse_archived_payments(lines, keep=LINE_ORDER).select(
        *fields, *LINE_ORDER
    )
    matched = join_lookup(
        exported, incomplete.select("payment_id").distinct(), ["payment_id"], "semi"
    )
    latest = last_per_group(matched, ["payment_id"], LINE_ORDER)
    fill_lookup = latest.select("payment_id", struct(*_FILLABLE_FIELDS).alias("line"))

    filled = concat_matching_names(
        {name: isnull(name) & all_not_null(f"line.{name}") for name in _FILLABLE_FIELDS}
    )
    coalesced_cols = [
        coalesce(name, f"line.{name}").alias(name) for name in _FILLABLE_FIELDS
    ]
    return (
        join_lookup(incomplete, fill_lookup, ["payment_id"], "inner")
        .filter(filled != "")
        .select(
            *POSITION_COLUMNS,
            "payment_id",
            *coalesced_cols,
            filled.alias("filled_fields"),
        )
    )


def payment_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payment ID ranges missing from the history, topic and export files combined."""
    return find_id_gaps(
        [
            datasets.history(spark, data_dir),
            decode_payments(
                datasets.payment_topic(data_dir).read(spark), ["payment_id"]
            ),
            parse_archived_payments(datasets.read_file_lines(spark, data_dir)),
        ]
    )


def complete_messages_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each message's missing customer ID, amount or country from the export files."""
    messages = datasets.payment_topic(data_dir).read(spark)
    return fill_missing_from_files(messages, datasets.read_file_lines(spark, data_dir))
