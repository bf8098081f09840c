"""Decode payments from each feed, compute control counts and deduplicate to the latest version."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from saleslens.functions.amounts import orders, is_valid_payment
from saleslens.functions.columns import all_not_null
from saleslens.operators.labelling import union_labelled
from saleslens.operators.picking import last_per_group
from saleslens.schemas import PAYMENT_FIELDS, POSITION_COLUMNS, VERSION_ORDER
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import parse_archived_payments


def compute_control_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count all records, records with an amount and records without a country for each source."""
    count_aggs = (
        count("*").alias("records"),
        orders(),
        count_if(isnull("country")).alias("without_country"),
    )
    counts_by_source = {
        name: payments.agg(*count_aggs) for name, payments in sources.items()
    }
    return union_labelled("source_name", counts_by_source)


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest version of each payment, with its message count in ``messages``."""
    versions = decode_payments(messages, keep=VERSION_ORDER).filter(
        all_not_null("payment_id")
    )
    latest_versions = last_per_group(
        versions, ["payment_id"], VERSION_ORDER, count("*").alias("messages")
    )
    return latest_versions.select(*PAYMENT_FIELDS, "msg_timestamp", "messages")


def get_latest_valid_versions(messages: DataFrame) -> DataFrame:
    """Return the latest valid version of each payment, ignoring invalid corrections."""
    versions = decode_payments(messages, keep=VERSION_ORDER).filter(is_valid_payment())
    return last_per_group(versions, ["payment_id"], VERSION_ORDER).select(
        *PAYMENT_FIELDS
    )


def decode_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payment topic message into a typed row with its position and timestamp."""
    messages = datasets.payment_topic(data_dir).read(spark)
    return decode_payments(messages, keep=[*POSITION_COLUMNS, "msg_timestamp"])


def count_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in all four payment sources for reconciliation with downstream jobs."""
    topics = datasets.read_topics_by_table(spark, data_dir)
    return compute_control_counts(
        {
            **{
                name: decode_payments(topics[name], ["amount", "country"])
                for name in topics
            },
            "payment_file_lines": parse_archived_payments(
                datasets.read_file_lines(spark, data_dir)
            ),
            "payment_history": datasets.history(spark, data_dir),
        }
    )


def latest_payment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment topic's resends and corrections to the latest row per payment."""
    return get_latest_versions(datasets.payment_topic(data_dir).read(spark))
