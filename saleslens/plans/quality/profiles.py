"""Profile the data to detect drift from the declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    char_length,
    col,
    count,
    element_at,
    explode,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from saleslens.functions.columns import sum_columns
from saleslens.operators.labelling import union_labelled
from saleslens.schemas import PAYMENT_FIELDS, PAYMENT_TYPES, REQUIRED_FIELDS
from saleslens.sources import datasets
from saleslens.sources.messages import parse_json

# Matches a JSON string literal and captures its content in group 1.
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def count_json_fields(messages: DataFrame) -> DataFrame:
    """Count messages by top-level ``field_name`` and the ``json_type`` of its value.

    The number 5 and the string "5" are indistinguishable when parsed as text, so every string is
    first prefixed with ``s``. A value's first character then identifies its type. For duplicate
    keys, the last value is used.
    """
    prefixed_json = regexp_replace(
        col("msg_value").cast("string"), _JSON_STRING, '"s$1"'
    )
    first_chars = transform(map_values("fields"), lambda value: substring(value, 1, 1))
    # Producers send few distinct payload shapes, so aggregate by shape before exploding.
    shape_counts = (
        messages.select(
            parse_json(prefixed_json, "map<string, string>").alias("fields")
        )
        .groupBy(map_keys("fields").alias("names"), first_chars.alias("initials"))
        .agg(count("*").alias("messages"))
    )
    index_from_end = array_position(reverse("names"), col("name")).cast("int")
    json_type = _json_type(element_at("initials", -index_from_end))
    return (
        shape_counts.withColumn("name", explode(array_distinct("names")))
        .groupBy(
            substr("name", lit(2)).alias("field_name"), json_type.alias("json_type")
        )
        .agg(*sum_columns("messages"))
    )


def _json_type(first_char: Column) -> Column:
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return ``count_json_fields`` with an ``in_schema`` flag for fields in the payment schema."""
    in_schema = col("field_name").isin(*PAYMENT_FIELDS)
    return count_json_fields(messages).withColumn("in_schema", in_schema)


def profile_columns(payments: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and string lengths for each payment column.

    Each column is scanned once, separately, which shuffles far narrower rows than seven distinct
    counts in a single aggregation would.
    """
    profiles = {
        col_name: _profile_column(payments, col_name) for col_name in PAYMENT_FIELDS
    }
    return union_labelled("column_name", profiles)


def _profile_column(payments: DataFrame, col_name: str) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    metrics = [
        lit(col_name in REQUIRED_FIELDS).alias("required"),
        zeroifnull(F.sum("count")).alias("records"),
        count_rows_where(isnull(col_name)).alias("null_values"),
        count(col_name).alias("distinct_values"),
    ]
    if PAYMENT_TYPES[col_name] == "string":
        metrics.append(count_rows_where(col(col_name) == "").alias("empty_values"))
        metrics.append(F.max(char_length(col_name)).cast("bigint").alias("max_length"))
    return payments.groupBy(col_name).count().agg(*metrics)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys and value types on the payment topic to detect producer schema drift."""
    return profile_fields(datasets.payment_topic(data_dir).read(spark))


def payment_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the payment history against the declared schema."""
    return profile_columns(datasets.history(spark, data_dir))
