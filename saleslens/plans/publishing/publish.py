"""Publish payments as JSON messages keyed by payment id, in a single distributed write."""

from pyspark.sql import DataFrame, SparkSession

from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources import datasets
from saleslens.sources.messages import (
    encode_payments,
    inspect_payments,
    with_current_payment_date,
)
from saleslens.sources.topics import LIVE_TOPIC, FolderTopic, Topic
from saleslens.workspace import new_folder


def encode_with_current_timestamp(payments: DataFrame) -> DataFrame:
    """Encode batch or streaming payments as messages, with the current time as payment date."""
    return encode_payments(with_current_payment_date(payments))


def publish_now(payments: DataFrame, topic: Topic) -> None:
    """Publish every row, overwriting its payment date with the current time."""
    topic.write(encode_with_current_timestamp(payments))


def backfill(payments: DataFrame, topic: Topic) -> None:
    """Publish stored payments with their original dates so that a new consumer can catch up."""
    topic.write(encode_payments(payments.select(*PAYMENT_FIELDS)))


def backfill_history_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment history with its original dates and return the messages read back."""
    topic = FolderTopic.inside(new_folder(spark, "backfill"), LIVE_TOPIC)
    backfill(datasets.history(spark, data_dir), topic)
    return inspect_payments(topic.read(spark)).drop("topic")
