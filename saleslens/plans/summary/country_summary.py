"""Aggregate a topic by country and write the result to the console, a file or another topic.

Messages are not deduplicated, so resends are counted. Malformed messages are grouped under a null
country so that they appear in the summary instead of being silently dropped.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from saleslens.functions.amounts import parse_formatted_number, format_totals
from saleslens.functions.ordering import sales_ranking_order
from saleslens.operators.labelling import union_labelled
from saleslens.operators.ordered import with_row_number
from saleslens.operators.totals import aggregate_by_group
from saleslens.schemas import to_ddl
from saleslens.sources import datasets
from saleslens.sources.console import print_rows
from saleslens.sources.delimited import (
    read_delimited,
    read_with_row_numbers,
    write_delimited,
)
from saleslens.sources.messages import (
    FAIL_ON_MALFORMED,
    as_text,
    decode_json,
    decode_payments,
    encode_json,
)
from saleslens.sources.topics import SUMMARY_TOPIC, FolderTopic, Topic
from saleslens.workspace import new_folder, pin

UnreadablePolicy = Literal["keep", "drop", "fail"]

MAX_PRINTED_COUNTRIES = 25
SUMMARY_TYPES = {"country": "string", "sales": "string", "orders": "string"}


def summarize(
    messages: DataFrame, on_malformed: UnreadablePolicy = "keep"
) -> DataFrame:
    """Return numeric ``sales`` and ``orders`` totals per country.

    ``on_malformed="drop"`` filters out messages whose amount and country both decode to null.
    ``"fail"`` fails the job on a message that is not a JSON object or has a non-numeric amount.
    """
    options = FAIL_ON_MALFORMED if on_malformed == "fail" else None
    payments = decode_payments(messages, ["amount", "country"], options=options)
    if on_malformed == "drop":
        payments = payments.filter(isnotnull("amount") | isnotnull("country"))
    return aggregate_by_group(payments, ["country"])


def format_ranked_summary(summary: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort countries by descending sales and format the totals, keeping the top ``limit`` if set."""
    sorted_summary = summary.orderBy(sales_ranking_order())
    top_countries = sorted_summary if limit is None else sorted_summary.limit(limit)
    return top_countries.select("country", *format_totals())


def print_summary(summary: DataFrame, limit: int = MAX_PRINTED_COUNTRIES) -> None:
    """Print the top countries by sales."""
    print_rows(format_ranked_summary(summary, limit), limit)


def write_summary(summary: DataFrame, base_dir: str) -> str:
    """Write one sorted file to a new ``output`` directory in ``base_dir`` and return that directory."""
    output_dir = f"{base_dir.rstrip('/')}/output"
    # Repartition only the final totals: coalesce would also run the aggregation in a single task.
    sorted_summary = summary.repartition(1).sortWithinPartitions(sales_ranking_order())
    write_delimited(
        sorted_summary.select("country", *format_totals()), output_dir, trim=True
    )
    return output_dir


def publish_summary(summary: DataFrame, topic: Topic) -> None:
    """Publish one unkeyed message per country, in descending order of sales."""
    topic.write(encode_json(format_ranked_summary(summary)))


def write_to_all_sinks(
    summary: DataFrame, base_dir: str, topic: Topic
) -> tuple[DataFrame, str]:
    """Write, publish and print the summary; return the materialized summary and output directory.

    The summary is computed once, so all three sinks are consistent even while new messages arrive.
    The file is written first, so nothing is published if its directory already exists.
    """
    summary = pin(summary)
    output_dir = write_summary(summary, base_dir)
    publish_summary(summary, topic)
    print_summary(summary)
    return summary, output_dir


def restore_ranking(summary_messages: DataFrame) -> DataFrame:
    """Parse published summaries into numeric totals and re-rank them, as topic order is not guaranteed."""
    totals = decode_json(summary_messages, SUMMARY_TYPES).select(
        "country",
        parse_formatted_number("sales", "double"),
        parse_formatted_number("orders", "bigint"),
    )
    return with_row_number(pin(totals), [], sales_ranking_order()).select(
        "row_no", *SUMMARY_TYPES
    )


def country_summary_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the payment topic's top 25 countries by sales and return the full ranking."""
    summary = pin(_summarize_archive(spark, data_dir))
    print_summary(summary)
    ranking = with_row_number(summary, [], sales_ranking_order())
    return ranking.select("row_no", "country", *format_totals())


def country_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country summary as one sorted, pipe-delimited file and return its contents."""
    output_dir = write_summary(
        _summarize_archive(spark, data_dir), new_folder(spark, "summary")
    )
    return read_with_row_numbers(spark, output_dir, to_ddl(SUMMARY_TYPES))


def country_summary_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country summary as JSON messages and read them back from the topic."""
    topic = FolderTopic.inside(new_folder(spark, "summary"), SUMMARY_TOPIC)
    publish_summary(_summarize_archive(spark, data_dir), topic)
    return as_text(topic.read(spark))


def summary_topic_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country summary, then rebuild its totals and ranking from the messages alone."""
    return restore_ranking(country_summary_topic(spark, data_dir))


def country_summary_all_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one country summary to the console, file and topic sinks and return each sink's output."""
    base_dir = new_folder(spark, "summary")
    topic = FolderTopic.inside(base_dir, SUMMARY_TOPIC)
    summary, output_dir = write_to_all_sinks(
        _summarize_archive(spark, data_dir), base_dir, topic
    )
    sink_outputs = {
        "console": format_ranked_summary(summary, MAX_PRINTED_COUNTRIES),
        "file": read_delimited(spark, output_dir, to_ddl(SUMMARY_TYPES)),
        "topic": decode_json(topic.read(spark), SUMMARY_TYPES),
    }
    return union_labelled("sink", sink_outputs)


def _summarize_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(datasets.payment_topic(data_dir).read(spark))
