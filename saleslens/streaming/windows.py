"""Streaming jobs that aggregate country totals over sliding windows of message time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, timestamp_micros, try_add, unix_micros
from pyspark.sql.streaming import StreamingQuery

from saleslens.functions.amounts import orders, format_totals
from saleslens.functions.calendar import DAY_MICROS, LATENESS_MINUTES
from saleslens.functions.columns import all_not_null
from saleslens.functions.ordering import sales_ranking_order
from saleslens.functions.sketches import estimated_customers
from saleslens.operators.joins import LookupTable
from saleslens.operators.ordered import with_row_number
from saleslens.operators.picking import top_n_per_group
from saleslens.operators.totals import (
    TEN_MINUTE_WINDOWS,
    SlidingWindows,
    window_bounds,
    aggregate_by_window,
)
from saleslens.sources import datasets
from saleslens.sources.console import print_rows
from saleslens.sources.messages import (
    ALLOW_NON_FINITE,
    decode_json,
    decode_payments,
    encode_json,
)
from saleslens.sources.tables import KeyedTable
from saleslens.sources.topics import SUMMARY_TOPIC, FolderTopic, Topic
from saleslens.streaming.jobs import RunningAggregate, StreamJob, with_watermark
from saleslens.streaming.replay import run_in_batches, run_to_end
from saleslens.streaming.runs import StreamRun
from saleslens.workspace import cached, new_folder

WINDOW_TOTAL_TYPES = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "country": "string",
    "sales": "double",
    "orders": "bigint",
}

# Spark's watermark starts at 1970, so earlier events count as late. Jobs that finalize windows
# shift event time forward by about 2,000 years, which also shifts their reported watermark.
_EVENT_TIME_SHIFT_MICROS = 730_485 * DAY_MICROS


def aggregate_by_message_window(
    messages: DataFrame, windows: SlidingWindows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute totals per window and country, using message time rather than payment time."""
    payments = decode_payments(messages, ["amount", "country"], keep=["msg_timestamp"])
    return aggregate_by_window(payments, "msg_timestamp", windows)


class SlidingSummary(StreamJob):
    """Print the latest window totals on every trigger, and upsert changes if ``path`` is set.

    Uses complete output mode, so late messages always count and the watermark never evicts state.
    This suits console output; use ``ClosedWindows`` for long-running jobs.
    """

    name = "sliding_summary"

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        windows: SlidingWindows = TEN_MINUTE_WINDOWS,
        printed_rows: int = 10,
    ):
        self.table = (
            KeyedTable(spark, path, ["window_start", "country"]) if path else None
        )
        self.windows = windows
        self.printed_rows = printed_rows

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        watermarked = with_watermark(messages, LATENESS_MINUTES)
        totals = aggregate_by_message_window(watermarked, self.windows)
        return run.each_batch(totals, self.name, self._emit, mode="complete")

    def _emit(self, totals: DataFrame, token: str) -> None:
        with cached(totals):
            if self.table:
                updates = (
                    totals.subtract(self.table.current())
                    if self.table.exists()
                    else totals
                )
                self.table.upsert(updates, token)
            print_rows(
                _format_window_totals(totals.orderBy(_newest_first())),
                self.printed_rows,
            )

    def result(self) -> DataFrame:
        if not self.table:
            raise ValueError(
                "the summary is only printed: no folder was given to store it in"
            )
        return _format_window_totals(
            with_row_number(self.table.current(), [], _newest_first()), "row_no"
        )


def _newest_first() -> list[Column]:
    return [-unix_micros("window_start"), *sales_ranking_order()]


def _format_window_totals(totals: DataFrame, *leading_cols: str) -> DataFrame:
    bounds = col("window_start").alias("start"), col("window_end").alias("end")
    return totals.select(*leading_cols, "country", *format_totals(), *bounds)


class SlidingTotals(RunningAggregate):
    """Maintain a table of country totals per window, upserting only the rows a batch changes."""

    name = "sliding_totals"
    keys = ("window_start", "country")

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return aggregate_by_message_window(messages)


class ClosedWindows(StreamJob):
    """Publish each window's country totals once, when the watermark passes the window's end.

    A closed window's state is evicted and late messages for it are dropped, so the job can run
    indefinitely.
    """

    name = "closed_windows"

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        windows: SlidingWindows = TEN_MINUTE_WINDOWS,
        lateness_minutes: int = LATENESS_MINUTES,
    ):
        self.spark = spark
        self.topic = topic
        self.windows = windows
        self.lateness_minutes = lateness_minutes

    def start(self, messages: DataFrame, run: StreamRun) -> StreamingQuery:
        shift_micros = self.windows.whole_slides(_EVENT_TIME_SHIFT_MICROS)
        shifted = _shift_timestamps(messages, shift_micros, "msg_timestamp")
        watermarked = with_watermark(shifted, self.lateness_minutes)
        totals = aggregate_by_message_window(watermarked, self.windows)
        closed_windows = _shift_timestamps(
            totals, -shift_micros, "window_start", "window_end"
        )
        return run.each_batch(encode_json(closed_windows), self.name, self.topic.write)

    def result(self) -> DataFrame:
        published = self.topic.read(self.spark)
        return decode_json(published, WINDOW_TOTAL_TYPES, options=ALLOW_NON_FINITE)


def _shift_timestamps(df: DataFrame, micros: Column, *time_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: timestamp_micros(try_add(unix_micros(name), micros))
            for name in time_cols
        }
    )


class WindowLeaderboard(RunningAggregate):
    """Maintain a leaderboard of the top countries by sales in each window.

    Totals are stored for all countries, since a late message or a refund can move any of them into
    the top N. After each batch, only the affected windows are re-ranked.
    """

    name = "window_leaders"
    keys = ("window_start", "country")

    def __init__(self, spark: SparkSession, path: str, places: int = 10):
        super().__init__(spark, f"{path}/totals")
        self.board = KeyedTable(spark, f"{path}/board", ["window_start", "row_no"])
        self.places = places

    def aggregate(self, messages: DataFrame) -> DataFrame:
        payments = decode_payments(
            messages, ["amount", "country"], keep=["msg_timestamp"]
        )
        return aggregate_by_window(
            payments.filter(all_not_null("amount", "country")), "msg_timestamp"
        )

    def store(self, updates: DataFrame, token: str) -> None:
        updated_windows = (
            self.table.upsert(updates, token).select("window_start").distinct()
        )
        totals = self.table.current(
            where=col("window_start")
            >= updated_windows.agg(F.min("window_start")).scalar(),
            matching=LookupTable(updated_windows, ["window_start"]),
        )
        order_by = [desc("sales"), asc("country")]
        self.board.upsert(
            top_n_per_group(totals, ["window_start"], order_by, self.places), token
        )

    def result(self) -> DataFrame:
        rankings = self.board.current()
        return rankings.select(
            "window_start", "window_end", "row_no", "country", "sales", "orders"
        )


class WindowCustomers(RunningAggregate):
    """Maintain orders and approximate distinct customers, with one small sketch per window."""

    name = "window_customers"
    keys = ("window_start",)

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            decode_payments(messages, ["customer_id", "amount"], keep=["msg_timestamp"])
            .groupBy(TEN_MINUTE_WINDOWS.of("msg_timestamp"))
            .agg(orders(), estimated_customers())
            .select(*window_bounds(), "orders", "customers")
        )


def sliding_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and print country sales over sliding windows, newest window first."""
    job = SlidingSummary(spark, new_folder(spark, "sliding-summary"))
    return run_to_end(spark, job, datasets.live_topic(data_dir))


def sliding_totals_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the sliding totals job halfway through the live topic and resume from its checkpoint."""
    job = SlidingTotals(spark, new_folder(spark, "sliding-totals"))
    return run_in_batches(spark, job, datasets.live_topic(data_dir), legs=[1, 1])


def stream_closed_windows_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live topic in six batches plus an empty one and return the published windows."""
    job = ClosedWindows(
        spark, FolderTopic.inside(new_folder(spark, "windows"), SUMMARY_TOPIC)
    )
    return run_in_batches(
        spark, job, datasets.live_topic(data_dir), legs=[7], empty_batches=1
    )


def stream_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and maintain the top ten countries by sales in each window."""
    job = WindowLeaderboard(spark, new_folder(spark, "window-leaders"))
    return run_to_end(spark, job, datasets.live_topic(data_dir))


def stream_approx_window_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the live topic and estimate the distinct customer count per window."""
    job = WindowCustomers(spark, new_folder(spark, "window-customers"))
    return run_to_end(spark, job, datasets.live_topic(data_dir))
