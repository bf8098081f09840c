"""CLI commands for streaming jobs, which run until stopped and resume from a checkpoint."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from saleslens.cli.options import (
    HISTORY_OPTION,
    OUTPUT_OPTION,
    THROTTLE_OPTIONS,
    Command,
    Option,
    broker,
    command,
    open_topic,
    option,
    read_topic,
    write_topic,
)
from saleslens.functions.calendar import LATENESS_MINUTES
from saleslens.operators.totals import TEN_MINUTE_WINDOWS, SlidingWindows
from saleslens.sources.datasets import read_payments, stream_lines
from saleslens.sources.topics import LIVE_TOPIC, PAYMENT_TOPIC, SUMMARY_TOPIC
from saleslens.streaming import (
    alerts,
    confirmations,
    landing,
    publisher,
    sessions,
    totals,
    windows,
)
from saleslens.streaming.jobs import StreamJob, with_watermark
from saleslens.streaming.net_totals import NetCountryTotals
from saleslens.streaming.runs import StreamRun, catch_up, running
from saleslens.workspace import new_folder

_CHECKPOINT_OPTION = option("--checkpoint", "folder in which progress is saved")
_DRAIN_OPTION = option(
    "--drain", "stop once all that has arrived is processed", action="store_true"
)
_STREAMING_OPTIONS = (
    broker,
    option("--every", "seconds between triggers", type=float, default=60.0),
    option(
        "--messages-per-batch",
        "most messages to take from a broker",
        type=int,
        default=None,
    ),
    _DRAIN_OPTION,
    option(
        "--export",
        "new folder for the result as plain Parquet, once drained",
        default=None,
    ),
)
_WATERMARK_OPTION = option(
    "--forget-after",
    "minutes of message time after which state is dropped and late messages are ignored",
    type=int,
    default=None,
)
_WINDOW_OPTIONS = (
    option("--window", "length of a window", default=TEN_MINUTE_WINDOWS.length),
    option(
        "--slide",
        "time from one window's start to the next",
        default=TEN_MINUTE_WINDOWS.slide,
    ),
)


def _run_streaming_job(spark: SparkSession, args: Namespace, job: StreamJob) -> None:
    checkpoint_dir = args.checkpoint or new_folder(spark, "progress")
    stream_run = StreamRun(checkpoint_dir, None if args.drain else args.every)
    messages_df = open_topic(args, args.read_topic).stream(spark)
    watermarked_df = with_watermark(messages_df, getattr(args, "forget_after", None))
    with running(job.start(watermarked_df, stream_run)) as query:
        query.awaitTermination()
    if args.export:
        job.result().write.parquet(args.export)


def _build_job_command(
    job_cls: type[StreamJob],
    default_topic: str,
    *options: Option,
    inputs: Callable[[SparkSession, Namespace], tuple] = lambda spark, args: (),
) -> Command:
    """Build a command for a job whose constructor takes an output path and extra ``inputs``."""

    def run(spark: SparkSession, args: Namespace) -> None:
        _run_streaming_job(
            spark, args, job_cls(spark, args.output, *inputs(spark, args))
        )

    options = (
        *_STREAMING_OPTIONS,
        read_topic(default_topic),
        OUTPUT_OPTION,
        _CHECKPOINT_OPTION,
        *options,
    )
    return Command(job_cls.name.replace("_", "-"), job_cls.__doc__, options, run)


@command(
    broker,
    write_topic(LIVE_TOPIC),
    option("--input", "folder in which export files arrive"),
    *THROTTLE_OPTIONS,
    option("--files-per-batch", "most files to publish at a time", type=int, default=1),
    _CHECKPOINT_OPTION,
    _DRAIN_OPTION,
)
def publish_stream(spark: SparkSession, args: Namespace) -> None:
    """Continuously publish export files as they arrive, with rate limiting."""
    stream_run = StreamRun(args.checkpoint, args.delay)
    topic = open_topic(args, args.write_topic)
    query = publisher.start_publisher(
        spark, args.input, topic, stream_run, args.files_per_batch, args.batch_size
    )
    # Keep the trigger interval when draining so the rate limit still applies.
    with running(query):
        if args.drain:
            catch_up(query)
        else:
            query.awaitTermination()


@command(
    *_STREAMING_OPTIONS,
    read_topic(LIVE_TOPIC),
    *_WINDOW_OPTIONS,
    option(
        "--output",
        "folder of a table that is kept equal to the whole result",
        default=None,
    ),
    option(
        "--checkpoint",
        "folder in which progress is saved; else a new one",
        default=None,
    ),
)
def sliding_summary(spark: SparkSession, args: Namespace) -> None:
    """Print country sales over sliding windows at every trigger, newest window first."""
    output_dir = args.output or (
        new_folder(spark, "sliding-summary") if args.export else None
    )
    job = windows.SlidingSummary(
        spark, output_dir, SlidingWindows(args.window, args.slide)
    )
    _run_streaming_job(spark, args, job)


@command(
    *_STREAMING_OPTIONS,
    read_topic(LIVE_TOPIC),
    write_topic(SUMMARY_TOPIC),
    *_WINDOW_OPTIONS,
    option(
        "--lateness", "minutes that a window waits", type=int, default=LATENESS_MINUTES
    ),
    _CHECKPOINT_OPTION,
)
def closed_windows(spark: SparkSession, args: Namespace) -> None:
    """Publish each window's country totals once, when the watermark passes the window end."""
    topic = open_topic(args, args.write_topic)
    sliding_windows = SlidingWindows(args.window, args.slide)
    _run_streaming_job(
        spark, args, windows.ClosedWindows(spark, topic, sliding_windows, args.lateness)
    )


COMMANDS = (
    publish_stream,
    sliding_summary,
    closed_windows,
    _build_job_command(windows.SlidingTotals, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(windows.WindowLeaderboard, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(windows.WindowCustomers, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(totals.HourlyTotals, PAYMENT_TOPIC),
    _build_job_command(
        totals.CombinedTotals,
        PAYMENT_TOPIC,
        option("--live-topic", "the second topic", default=LIVE_TOPIC),
        inputs=lambda spark, args: (open_topic(args, args.live_topic).stream(spark),),
    ),
    _build_job_command(NetCountryTotals, LIVE_TOPIC),
    _build_job_command(landing.ValidatedLanding, LIVE_TOPIC),
    _build_job_command(landing.MessageDeduplicator, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(landing.CurrentPayments, LIVE_TOPIC),
    _build_job_command(alerts.CustomerVelocityAlerts, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(
        alerts.UnusualAmountAlerts,
        LIVE_TOPIC,
        HISTORY_OPTION,
        inputs=lambda spark, args: (read_payments(spark, args.history),),
    ),
    _build_job_command(sessions.CustomerSessions, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(sessions.CountryFeedGaps, LIVE_TOPIC, _WATERMARK_OPTION),
    _build_job_command(
        confirmations.FileConfirmations,
        PAYMENT_TOPIC,
        option("--lines", "Parquet folder in which archived export lines arrive"),
        inputs=lambda spark, args: (stream_lines(spark, args.lines),),
    ),
)
