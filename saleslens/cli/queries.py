"""CLI commands for listing named queries and running them on a data directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from saleslens.catalog import QUERIES
from saleslens.cli.options import command, option
from saleslens.sources.console import print_rows


def _add_name_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see list-queries"
    )


@command()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query_func in QUERIES.items():
        print(f"{name}: {query_func.__doc__.splitlines()[0]}")


@command(
    _add_name_argument,
    option("--data-dir", "folder that holds the Parquet tables"),
    option(
        "--output",
        "new Parquet folder for the result; else it is printed",
        default=None,
    ),
    option("--rows", "how many rows to print", type=int, default=25),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        print_rows(result_df, args.rows)


COMMANDS = (list_queries, query)
