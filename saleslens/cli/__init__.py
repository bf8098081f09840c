"""Command-line interface with one subcommand per job."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from saleslens.cli import batch, continuous, queries


def build_parser() -> ArgumentParser:
    """Build the argument parser and register all subcommands."""
    parser = ArgumentParser(
        prog="saleslens", description="Analytics for sales payments on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *continuous.COMMANDS, *queries.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The master, shared directory and other settings come from the Spark config."""
    args = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"saleslens {args.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", args.spark_ui)
        .getOrCreate()
    )
    if args.log_level:
        spark.sparkContext.setLogLevel(args.log_level)
    args.run(spark, args)
