"""Running totals that accept arbitrarily late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from saleslens.functions.calendar import HOUR_SECONDS, period_start
from saleslens.functions.columns import all_not_null
from saleslens.operators.labelling import union_labelled
from saleslens.operators.totals import aggregate_by_group
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.streaming.jobs import RunningAggregate
from saleslens.streaming.replay import run_in_batches, run_to_end
from saleslens.workspace import new_folder


class HourlyTotals(RunningAggregate):
    """Maintain totals per country and UTC payment hour, updating past hours for late payments."""

    name = "hourly_totals"
    keys = ("hour_start", "country")

    def aggregate(self, messages: DataFrame) -> DataFrame:
        payments = decode_payments(messages, ["amount", "payment_date", "country"])
        hour = period_start("payment_date", HOUR_SECONDS).alias("hour_start")
        return aggregate_by_group(
            payments.filter(all_not_null("payment_date")), [hour, "country"]
        )


class CombinedTotals(RunningAggregate):
    """Maintain country totals over the union of the input topic and a second ``live`` stream."""

    name = "combined_totals"
    keys = ("country",)

    def __init__(self, spark: SparkSession, path: str, live: DataFrame):
        super().__init__(spark, path)
        self.live = live

    def aggregate(self, messages: DataFrame) -> DataFrame:
        all_messages = union_labelled("feed", {"followed": messages, "live": self.live})
        return aggregate_by_group(
            decode_payments(
                all_messages, ["amount", "country"], keep=["feed", "msg_timestamp"]
            ),
            ["country"],
            count_if((col("feed") == "live") & all_not_null("amount")).alias(
                "live_orders"
            ),
            F.max("msg_timestamp").alias("last_message_at"),
        )


def stream_hourly_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment topic in three batches and upsert hourly country totals into a table."""
    job = HourlyTotals(spark, new_folder(spark, "hourly-totals"))
    return run_in_batches(spark, job, datasets.payment_topic(data_dir), legs=[3])


def stream_country_totals_two_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the payment and live topics together and maintain one running total per country."""
    live = datasets.live_topic(data_dir).stream(spark)
    job = CombinedTotals(spark, new_folder(spark, "combined-totals"), live)
    return run_to_end(spark, job, datasets.payment_topic(data_dir))
