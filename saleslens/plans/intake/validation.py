"""Validate feeds against the payment schema: store valid records, quarantine the rest unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from saleslens.functions.amounts import is_finite_amount
from saleslens.functions.columns import (
    any_not_null,
    concat_matching_names,
    all_not_null,
)
from saleslens.operators.joins import LookupTable
from saleslens.schemas import (
    EXPORTED_PAYMENT_TYPES,
    FILE_LINE_TYPES,
    MESSAGE_TYPES,
    PAYMENT_FIELDS,
    POSITION_COLUMNS,
    RECEIVED_PAYMENT_TYPES,
    REQUIRED_FIELDS,
)
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments
from saleslens.sources.payment_files import HEADER_PATTERN, is_data_line, parse_lines
from saleslens.sources.routed import RoutedTables
from saleslens.workspace import new_folder, pin

MESSAGE_TABLES = RoutedTables(
    {
        "payments": RECEIVED_PAYMENT_TYPES,
        "quarantine": {
            **MESSAGE_TYPES,
            "verdict": "string",
            "missing_fields": "string",
        },
    }
)
FILE_TABLES = RoutedTables(
    {
        "payments": {
            "file_name": "string",
            "line_no": "bigint",
            **EXPORTED_PAYMENT_TYPES,
        },
        "quarantine": FILE_LINE_TYPES,
        "verdicts": {
            "file_name": "string",
            "header_ok": "boolean",
            "data_lines": "bigint",
            "bad_lines": "bigint",
            "first_bad_line": "bigint",
            "accepted": "boolean",
        },
    }
)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add a ``verdict`` column, plus ``missing_fields`` for incomplete ones."""
    verdict = (
        when(zeroifnull(octet_length("msg_value")) == 0, "empty")
        .when(~any_not_null(*PAYMENT_FIELDS), "unreadable")
        .when(~all_not_null(*REQUIRED_FIELDS), "incomplete")
        .when(~is_finite_amount(), "not_finite")
        .otherwise("accepted")
    )
    missing_fields = concat_matching_names(
        {name: isnull(name) for name in REQUIRED_FIELDS}
    )
    return (
        decode_payments(messages, keep=messages.columns)
        .withColumn("verdict", verdict)
        .withColumn(
            "missing_fields", when(col("verdict") == "incomplete", missing_fields)
        )
    )


def validate_and_route_messages(messages: DataFrame, path: str) -> None:
    """Validate each message and write it to one of the ``MESSAGE_TABLES`` in a new directory."""
    destination = when(col("verdict") == "accepted", "payments").otherwise("quarantine")
    MESSAGE_TABLES.write(
        validate_messages(messages).withColumn("destination", destination), path
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's header check, invalid line count and acceptance status.

    The header is checked because fields are parsed by position: swapped columns would load silently.
    """
    is_valid_header = (col("line_no") == 1) & col("line_text").rlike(HEADER_PATTERN)
    is_invalid_line = is_data_line() & (col("ragged") | ~all_not_null(*REQUIRED_FIELDS))
    return (
        parse_lines(lines)
        .withColumn("bad_line_no", when(is_invalid_line, col("line_no")))
        .groupBy("file_name")
        .agg(
            bool_or(is_valid_header).alias("header_ok"),
            count_if(is_data_line()).alias("data_lines"),
            count("bad_line_no").alias("bad_lines"),
            F.min("bad_line_no").alias("first_bad_line"),
        )
        .withColumn("accepted", col("header_ok") & (col("bad_lines") == 0))
    )


def validate_and_route_files(lines: DataFrame, path: str) -> DataFrame:
    """Write files and validation results to ``FILE_TABLES`` in a new directory; return the results.

    An accepted file yields one payment per data line. Every line of a rejected file is quarantined.
    """
    validation_results = pin(validate_files(lines))
    is_accepted = col("accepted")
    routed_lines = (
        LookupTable(validation_results.select("file_name", "accepted"), ["file_name"])
        .join(lines)
        .filter(is_data_line() | ~is_accepted)
        .withColumn(
            "destination", when(is_accepted, "payments").otherwise("quarantine")
        )
    )
    routed_results = validation_results.withColumn("destination", lit("verdicts"))
    FILE_TABLES.write(
        parse_lines(routed_lines).unionByName(routed_results, allowMissingColumns=True),
        path,
    )
    return validation_results


def validate_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic's valid payments, quarantine the rest and return each validation result."""
    path = new_folder(spark, "screened-messages")
    validate_and_route_messages(datasets.payment_topic(data_dir).read(spark), path)
    accepted_df = MESSAGE_TABLES.read(spark, path, "payments")
    rejected_df = MESSAGE_TABLES.read(spark, path, "quarantine")
    return rejected_df.select(
        *POSITION_COLUMNS, "verdict", "missing_fields"
    ).unionByName(
        accepted_df.select(*POSITION_COLUMNS, lit("accepted").alias("verdict")),
        allowMissingColumns=True,
    )


def validate_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fully valid export files, quarantine the rest and return each validation result."""
    return validate_and_route_files(
        datasets.read_file_lines(spark, data_dir), new_folder(spark, "screened-files")
    )
