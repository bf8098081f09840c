"""Alerts on live payments that are anomalous for their customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from saleslens.functions.columns import all_not_null
from saleslens.operators.joins import LookupTable, join_lookup
from saleslens.operators.totals import TEN_MINUTE_WINDOWS, window_bounds
from saleslens.schemas import NUMBER_FIELDS, POSITION_COLUMNS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.tables import StoredTable
from saleslens.streaming.jobs import RunningAggregate, StreamJob
from saleslens.streaming.replay import run_to_end
from saleslens.streaming.runs import StreamRun
from saleslens.workspace import new_folder, pin


class CustomerVelocityAlerts(RunningAggregate):
    """Flag customers who make several distinct payments within one sliding window.

    Streaming aggregations do not support distinct counts, and a set of ids per group would grow
    unbounded for the guest account. The state therefore has one row per window, customer and
    payment, and the stored rows are counted at read time.
    """

    name = "customer_velocity"
    keys = ("window_start", "customer_id", "payment_id")

    def __init__(self, spark: SparkSession, path: str, min_payments: int = 3):
        super().__init__(spark, path)
        self.min_payments = min_payments

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            decode_payments(messages, NUMBER_FIELDS, keep=["msg_timestamp"])
            .filter(all_not_null("payment_id", "customer_id") & (col("amount") > 0))
            .groupBy(
                TEN_MINUTE_WINDOWS.of("msg_timestamp"), "customer_id", "payment_id"
            )
            .agg(F.max("amount").alias("amount"))
            .select(*window_bounds(), *NUMBER_FIELDS)
        )

    def result(self) -> DataFrame:
        return (
            self.table.current()
            .groupBy("window_start", "window_end", "customer_id")
            .agg(count("*").alias("payments"), F.max("amount").alias("largest_amount"))
            .filter(col("payments") >= self.min_payments)
        )


class UnusualAmountAlerts(StreamJob):
    """Append an alert for each payment that exceeds its customer's maximum in ``history``.

    The history is aggregated once, when the job is created. Customers with fewer than
    ``min_orders`` past orders have no meaningful maximum and raise no alerts.
    """

    name = "unusual_amounts"

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame, min_orders: int = 5
    ):
        self.alerts = StoredTable(spark, f"{path}/alerts")
        baselines = (
            history.filter(all_not_null("customer_id"))
            .groupBy("customer_id")
            .agg(
                F.max("amount").alias("past_max"), count("amount").alias("past_orders")
            )
            .filter(col("past_orders") >= min_orders)
        )
        baseline_table = StoredTable(spark, f"{path}/records")
        baseline_table.replace(baselines)
        self.records = LookupTable(baseline_table.read(), ["customer_id"])

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        payments = decode_payments(messages, NUMBER_FIELDS, keep=POSITION_COLUMNS)
        return run.each_batch(payments, self.name, self._check)

    def _check(self, payments: DataFrame, token: str) -> None:
        if not self.alerts.has_applied(token):
            anomalies = self._with_records(payments).filter(
                col("amount") > col("past_max")
            )
            self.alerts.append(anomalies, token)

    def _with_records(self, payments: DataFrame) -> DataFrame:
        if self.records.small:
            return self.records.join(payments, "inner")
        # Filter to this batch's customers to avoid shuffling all baselines on every batch.
        payments = pin(payments)
        customers = payments.select("customer_id").distinct()
        batch_baselines = join_lookup(
            self.records.rows, customers, ["customer_id"], "semi"
        )
        return join_lookup(payments, batch_baselines, ["customer_id"], "inner")

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and flag customers with three or more payments in ten minutes."""
    job = CustomerVelocityAlerts(spark, new_folder(spark, "velocity"))
    return run_to_end(spark, job, datasets.live_topic(data_dir))


def stream_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and alert on payments above their customer's historical maximum."""
    job = UnusualAmountAlerts(
        spark, new_folder(spark, "alerts"), datasets.history(spark, data_dir)
    )
    return run_to_end(spark, job, datasets.live_topic(data_dir))
