"""CLI commands for batch jobs."""

from argparse import Namespace
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from saleslens.cli.options import (
    HISTORY_OPTION,
    OUTPUT_OPTION,
    THROTTLE_OPTIONS,
    broker,
    command,
    open_topic,
    option,
    read_topic,
    write_topic,
)
from saleslens.plans.intake import validation
from saleslens.plans.loading import archive, consolidation, ledger, warehouse
from saleslens.plans.publishing import batches, export, publish
from saleslens.plans.summary import country_summary
from saleslens.plans.topics.backup import TopicBackup
from saleslens.plans.topics.positions import IncrementalSummary
from saleslens.sources.console import print_rows
from saleslens.sources.datasets import read_payments
from saleslens.sources.payment_files import archive_files, read_files
from saleslens.sources.tables import StoredTable
from saleslens.sources.topics import (
    LIVE_TOPIC,
    PAYMENT_TOPIC,
    SUMMARY_TOPIC,
    FolderTopic,
)
from saleslens.streaming import broker_check
from saleslens.workspace import pin

_PAYMENT_TOPIC_OPTIONS = (broker, read_topic(PAYMENT_TOPIC))
_STORAGE_OPTION = option("--storage", "a folder or bucket, such as s3a://my-bucket")
_INPUT_OPTION = option("--input", "folder of export files")
_BACKUP_OPTION = option("--backup", "folder of the topic's backup")
_UNREADABLE_OPTION = option(
    "--unreadable",
    "what to do about messages that cannot be decoded",
    choices=get_args(country_summary.UnreadablePolicy),
    default="keep",
)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args, args.read_topic).read(spark)


def _build_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    return country_summary.summarize(_read_messages(spark, args), args.unreadable)


@command(*_PAYMENT_TOPIC_OPTIONS, _UNREADABLE_OPTION)
def summary_console(spark: SparkSession, args: Namespace) -> None:
    """Print sales and order counts for the top 25 countries by sales."""
    country_summary.print_summary(_build_summary(spark, args))


@command(*_PAYMENT_TOPIC_OPTIONS, _UNREADABLE_OPTION, _STORAGE_OPTION)
def summary_csv(spark: SparkSession, args: Namespace) -> None:
    """Write the country summary as one pipe-delimited file under output/ in the storage path."""
    country_summary.write_summary(_build_summary(spark, args), args.storage)


@command(*_PAYMENT_TOPIC_OPTIONS, _UNREADABLE_OPTION, write_topic(SUMMARY_TOPIC))
def summary_topic(spark: SparkSession, args: Namespace) -> None:
    """Publish the country summary to an output topic."""
    country_summary.publish_summary(
        _build_summary(spark, args), open_topic(args, args.write_topic)
    )


@command(
    *_PAYMENT_TOPIC_OPTIONS,
    _UNREADABLE_OPTION,
    _STORAGE_OPTION,
    write_topic(SUMMARY_TOPIC),
)
def summary_all(spark: SparkSession, args: Namespace) -> None:
    """Write the same country summary to the console, a file and a topic."""
    topic = open_topic(args, args.write_topic)
    country_summary.write_to_all_sinks(_build_summary(spark, args), args.storage, topic)


@command(
    *_PAYMENT_TOPIC_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--partitions",
        "partition count, if some were never read",
        type=int,
        default=None,
    ),
)
def summary_unread(spark: SparkSession, args: Namespace) -> None:
    """Write country totals for the messages received since the last run."""
    summary_df = IncrementalSummary(spark, args.output).run(
        open_topic(args, args.read_topic)
    )
    country_summary.print_summary(summary_df)


@command(
    broker,
    write_topic(LIVE_TOPIC),
    _STORAGE_OPTION,
    option(
        "--file", "a file, folder or glob pattern inside the storage", default="*.csv"
    ),
    option(
        "--check-header",
        "fail on a header that names other columns",
        action="store_true",
    ),
    option(
        "--preview", "print this many messages and publish none", type=int, default=0
    ),
)
def publish_files(spark: SparkSession, args: Namespace) -> None:
    """Publish rows from export files as keyed messages with the current timestamp."""
    payments_df = read_files(
        spark, f"{args.storage.rstrip('/')}/{args.file}", args.check_header
    )
    if args.preview:
        print_rows(publish.encode_with_current_timestamp(payments_df), args.preview)
    else:
        publish.publish_now(payments_df, open_topic(args, args.write_topic))
        batches.print_progress(payments_df.count())


@command(broker, write_topic(LIVE_TOPIC), _INPUT_OPTION, *THROTTLE_OPTIONS)
def publish_batches(spark: SparkSession, args: Namespace) -> None:
    """Publish a directory of export files in arrival order, in size-limited batches."""
    topic = open_topic(args, args.write_topic)
    publisher = batches.BatchPublisher(topic, args.batch_size, args.delay)
    publisher.publish_lines(pin(archive_files(spark, args.input)))


@command(broker, write_topic(LIVE_TOPIC), HISTORY_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish historical payments as keyed messages timestamped with their payment dates."""
    publish.backfill(
        read_payments(spark, args.history), open_topic(args, args.write_topic)
    )


@command(
    HISTORY_OPTION,
    OUTPUT_OPTION,
    option("--files", "how many files to write", type=int, default=None),
)
def export_sorted(spark: SparkSession, args: Namespace) -> None:
    """Export historical payments as pipe-delimited files, sorted by amount descending."""
    export.export_sorted(
        read_payments(spark, args.history, row_ids=True), args.output, args.files
    )


@command(*_PAYMENT_TOPIC_OPTIONS, OUTPUT_OPTION)
def validate_messages(spark: SparkSession, args: Namespace) -> None:
    """Load valid payments from a topic and quarantine invalid messages."""
    validation.validate_and_route_messages(_read_messages(spark, args), args.output)


@command(_INPUT_OPTION, OUTPUT_OPTION)
def validate_files(spark: SparkSession, args: Namespace) -> None:
    """Load valid export files, quarantine invalid ones, and save all validation results.

    The first 100 rejected files are also printed.
    """
    results_df = validation.validate_and_route_files(
        pin(archive_files(spark, args.input)), args.output
    )
    print_rows(results_df.filter("NOT accepted").orderBy("file_name"), 100)


@command(*_PAYMENT_TOPIC_OPTIONS, OUTPUT_OPTION)
def land(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic as a typed table partitioned by payment day."""
    archive.archive_by_day(
        _read_messages(spark, args), archive.get_archive_table(spark, args.output)
    )


@command(*_PAYMENT_TOPIC_OPTIONS, HISTORY_OPTION, OUTPUT_OPTION)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic's new and corrected payments into the payment table and update daily totals.

    Both tables are stored in the output directory and initialized from history on the first run.
    """
    payment_ledger = ledger.PaymentLedger(spark, args.output)
    payment_ledger.load(read_payments(spark, args.history))
    payment_ledger.merge(_read_messages(spark, args))


@command(
    *_PAYMENT_TOPIC_OPTIONS,
    option("--live-topic", "the keyed topic", default=LIVE_TOPIC),
    HISTORY_OPTION,
    _INPUT_OPTION,
    OUTPUT_OPTION,
)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Build one ledger of current payments from the history, export files and both topics."""
    history_df = read_payments(spark, args.history)
    lines_df = pin(archive_files(spark, args.input))
    live_df = pin(open_topic(args, args.live_topic).read(spark))
    consolidation.consolidate_feeds(
        history_df, lines_df, pin(_read_messages(spark, args)), live_df, args.output
    )


@command(
    HISTORY_OPTION,
    OUTPUT_OPTION,
    option("--load", "number of this load; repeat it to retry", type=int),
)
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load payments into a star schema with a fact table and customer and location dimensions."""
    warehouse.Warehouse(spark, args.output).load(
        read_payments(spark, args.history), args.load
    )


@command(*_PAYMENT_TOPIC_OPTIONS, _BACKUP_OPTION)
def backup_topic(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's new messages, unchanged, to its backup."""
    backup = TopicBackup(spark, args.backup, args.read_topic)
    backup.add(open_topic(args, args.read_topic).read(spark, backup.next_offsets()))


@command(
    _BACKUP_OPTION,
    option("--topic", "the topic that was backed up", default=PAYMENT_TOPIC),
    option("--commits", "Parquet log of the readers' positions", default=None),
    OUTPUT_OPTION,
)
def restore_topic(spark: SparkSession, args: Namespace) -> None:
    """Restore a backup as a folder topic, with translated consumer offsets under positions/."""
    backup = TopicBackup(spark, args.backup, args.topic)
    backup.restore(FolderTopic.inside(args.output, args.topic))
    if args.commits:
        offsets_df = backup.carried_positions(spark.read.parquet(args.commits))
        offsets_df.write.parquet(f"{args.output}/positions")


@command(option("--table", "folder of a stored table"))
def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a stored table no longer needs, without deleting them."""
    for folder in StoredTable(spark, args.table).unused_folders():
        print(folder)


@command(
    *_PAYMENT_TOPIC_OPTIONS,
    option(
        "--spare-topics",
        "two unused topics",
        nargs=2,
        default=broker_check.SCRATCH_TOPICS,
    ),
)
def check_broker(spark: SparkSession, args: Namespace) -> None:
    """Test the connection with a batch and streaming round trip through two scratch topics."""
    scratch_topics = [open_topic(args, name) for name in args.spare_topics]
    results_df = pin(
        broker_check.check_round_trip(pin(_read_messages(spark, args)), *scratch_topics)
    )
    print_rows(results_df, 2)
    if not results_df.filter("NOT intact").isEmpty():
        raise SystemExit("messages were lost, added or changed on the way")


COMMANDS = (
    summary_console,
    summary_csv,
    summary_topic,
    summary_all,
    summary_unread,
    publish_files,
    publish_batches,
    backfill,
    export_sorted,
    validate_messages,
    validate_files,
    land,
    merge,
    consolidate,
    load_warehouse,
    backup_topic,
    restore_topic,
    unused_folders,
    check_broker,
)
