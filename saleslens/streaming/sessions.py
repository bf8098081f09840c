"""Streaming sessionization and gap detection, updated as late messages arrive.

Spark's built-in session windows either drop late messages or emit every session after each batch.
These jobs use a plain streaming aggregation with one partial session per key and time slot, so a
batch updates only the affected slots. Adjacent partial sessions are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead

from saleslens.functions.amounts import orders, sum_sales
from saleslens.functions.calendar import add_minutes
from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.operators.sessions import build_partial_sessions, merge_partial_sessions
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.streaming.jobs import RunningAggregate
from saleslens.streaming.replay import run_to_end
from saleslens.workspace import new_folder


class CustomerSessions(RunningAggregate):
    """Maintain customer sessions, which end after more than ``gap_minutes`` of inactivity."""

    name = "customer_sessions"
    keys = ("customer_id", "slot")

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 10):
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = decode_payments(
            messages, ["customer_id", "amount"], keep=["msg_timestamp"]
        )
        valid_events = events.filter(all_not_null("customer_id"))
        aggs = count("*").alias("messages"), orders(), sum_sales()
        return build_partial_sessions(
            valid_events, ["customer_id"], "msg_timestamp", self.gap_minutes, *aggs
        )

    def result(self) -> DataFrame:
        aggs = sum_columns("messages", "orders", "sales")
        return merge_partial_sessions(self.table.current(), ["customer_id"], *aggs)


class CountryFeedGaps(RunningAggregate):
    """Track long gaps in each country's messages, which may indicate a feed outage.

    Gaps are the intervals between a country's sessions. A gap that is still open as of the latest
    message from any country has a null ``silent_until``.
    """

    name = "country_silences"
    keys = ("country", "slot")

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes

    def aggregate(self, messages: DataFrame) -> DataFrame:
        events = decode_payments(messages, ["country"], keep=["msg_timestamp"])
        return build_partial_sessions(
            events, ["country"], "msg_timestamp", self.gap_minutes
        )

    def result(self) -> DataFrame:
        gap_start = add_minutes("session_end", -self.gap_minutes)
        partial_sessions = self.table.current().withColumn("silent_from", gap_start)
        max_event_time = partial_sessions.agg(F.max("silent_from")).scalar()
        country_window = Window.partitionBy("country").orderBy("slot")
        return (
            partial_sessions.filter(all_not_null("country"))
            .withColumn("silent_until", lead("session_start").over(country_window))
            .filter(col("session_end") < coalesce("silent_until", max_event_time))
            .select("country", "silent_from", "silent_until")
        )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and group each customer's messages into shopping sessions."""
    job = CustomerSessions(spark, new_folder(spark, "sessions"))
    return run_to_end(spark, job, datasets.live_topic(data_dir))


def stream_country_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and report gaps of over 30 minutes in each country's messages."""
    job = CountryFeedGaps(spark, new_folder(spark, "silences"))
    return run_to_end(spark, job, datasets.live_topic(data_dir))
