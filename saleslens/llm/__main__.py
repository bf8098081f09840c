"""Run a corpus operator on the tables in a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from saleslens.llm import queries

_QUERIES = (
    queries.repetition_quality,
    queries.document_languages,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.sentence_token_counts,
    queries.language_model_scores,
    queries.source_mix,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m saleslens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in _QUERIES:
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with the documents, benchmark or pages"
        )
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
