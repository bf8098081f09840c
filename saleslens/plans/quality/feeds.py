"""Reconcile the export files with the topic and detect duplicate files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    when,
    xxhash64,
)

from saleslens.functions.columns import all_not_null
from saleslens.operators.joins import join_lookup
from saleslens.operators.picking import last_per_group
from saleslens.schemas import LINE_ORDER, VERSION_ORDER
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import parse_archived_payments, is_data_line
from saleslens.workspace import pin

_COMPARED_FIELDS = ("payment_id", "amount", "country")


def reconcile_feeds(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return payments missing from one feed or whose latest versions differ in amount or country."""
    file_latest = _get_latest_versions(
        parse_archived_payments(lines, keep=LINE_ORDER), LINE_ORDER, "file"
    )
    topic_latest = _get_latest_versions(
        decode_payments(messages, _COMPARED_FIELDS, VERSION_ORDER),
        VERSION_ORDER,
        "topic",
    )
    status = (
        when(isnull("topic"), "file_only")
        .when(isnull("file"), "topic_only")
        .when(~equal_null("file.amount", "topic.amount"), "amount_differs")
        .when(~equal_null("file.country", "topic.country"), "country_differs")
    )
    value_cols = [
        col(f"{feed}.{field}").alias(f"{feed}_{field}")
        for field in ("amount", "country")
        for feed in ("file", "topic")
    ]
    return (
        file_latest.join(topic_latest, "payment_id", "full")
        .select("payment_id", status.alias("status"), *value_cols)
        .filter(all_not_null("status"))
    )


def _get_latest_versions(
    versions: DataFrame, order_by: Sequence[str], feed_name: str
) -> DataFrame:
    """Return each payment's latest amount and country as a struct named after the feed."""
    projected = versions.filter(all_not_null("payment_id")).select(
        *_COMPARED_FIELDS, *order_by
    )
    latest = last_per_group(projected, ["payment_id"], order_by)
    return latest.select("payment_id", struct("amount", "country").alias(feed_name))


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Return the data line count, arrival time and content ``fingerprint`` of each file with data.

    The fingerprint contains exact sums of two 64-bit hashes derived from each line's SHA-256.
    Summing is independent of line order, is sensitive to duplicate lines, and allows partial
    aggregation within each task.
    """
    hashes = [xxhash64(lit(salt), "digest").cast("decimal(28, 0)") for salt in range(2)]
    hash_sums = [F.sum(when(all_not_null("digest"), line_hash)) for line_hash in hashes]
    return (
        lines.withColumn("digest", when(is_data_line(), sha2("line_text", 256)))
        .groupBy("file_name")
        .agg(
            count("digest").alias("data_lines"),
            F.min("landed_at").alias("landed_at"),
            concat_ws(":", count("digest"), *hash_sums).alias("fingerprint"),
        )
        .filter(col("data_lines") > 0)
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files with the same data lines as an earlier file, along with the original's name."""
    fingerprints = pin(compute_file_fingerprints(lines))
    earliest_file = min_by("file_name", struct("landed_at", "file_name"))
    originals = fingerprints.groupBy("fingerprint").agg(
        earliest_file.alias("original_file")
    )
    return (
        join_lookup(fingerprints, originals, ["fingerprint"])
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "original_file", "data_lines")
    )


def reconcile_files_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payment mismatches between the export files and the payment topic."""
    messages = datasets.payment_topic(data_dir).read(spark)
    return reconcile_feeds(datasets.read_file_lines(spark, data_dir), messages)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files redelivered under a new name, to avoid publishing them twice."""
    return find_duplicate_files(datasets.read_file_lines(spark, data_dir))
