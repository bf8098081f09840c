"""Decode JSON messages into typed rows and encode rows as JSON messages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    current_timestamp,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from saleslens.functions.calendar import SECOND_MICROS
from saleslens.functions.columns import expand_struct_once
from saleslens.functions.text import parse_iso_timestamp, decode_utf8
from saleslens.schemas import PAYMENT_FIELDS, PAYMENT_TYPES, to_ddl

# A timestamp in epoch microseconds must fit in a signed 64-bit integer.
_MAX_EPOCH_SECONDS = 2**63 // SECOND_MICROS

# Captures the contents of a JSON string, or a JSON number.
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'

# Captures a top-level string, nested string or nested number without its pipe marker.
_PIPE_MARKER_PATTERN = r'(?s)\A\|(.*+)|(")\|((?:[^"\\]++|\\.)*+")|"([^"|]++)\|"'

_CORRUPT_RECORD_COLUMN = "_flawed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Accepts "NaN" and "Infinity", which Spark writes for numbers that JSON cannot represent.
ALLOW_NON_FINITE = {"allowNonNumericNumbers": "true"}

# Fails the job on the first malformed message instead of reading it as nulls.
FAIL_ON_MALFORMED = {"mode": "FAILFAST"}


def parse_json(
    text: Column, schema: str, options: Mapping[str, str] | None = None
) -> Column:
    """Call ``from_json`` with Spark's non-standard JSON extensions disabled by default."""
    return from_json(text, schema, {**_STRICT_JSON_OPTIONS, **(options or {})})


def decode_json(
    messages: DataFrame,
    field_types: Mapping[str, str],
    keep: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode each message into the ``keep`` columns followed by the fields in ``field_types``.

    No message is dropped. A payload that is not a JSON object yields all nulls, while a missing
    value or type mismatch nulls only that field. For duplicate keys, the last value is used.
    """
    read_types = {
        name: "string" if dtype == "timestamp" else dtype
        for name, dtype in field_types.items()
    }
    parsed = parse_json(
        col("_json"), to_ddl({**read_types, _CORRUPT_RECORD_COLUMN: "string"}), options
    )
    payloads = messages.select(*keep, col("msg_value").cast("string").alias("_json"))
    df = _resolve_duplicate_keys(
        payloads.select("*", expand_struct_once(parsed)), read_types, options
    )
    parsers_by_type = {"timestamp": _parse_timestamp, "string": _parse_verbatim_text}
    fields = [
        parsers_by_type.get(dtype, col)(name).alias(name)
        for name, dtype in field_types.items()
    ]
    return df.select(*keep, expand_struct_once(struct(fields)))


def _parse_timestamp(name: str) -> Column:
    """Parse an ISO 8601 string or epoch seconds. Numbers are reparsed to reject quoted ones."""
    seconds = col(name).try_cast("bigint")
    is_number = parse_json(col("_json"), to_ddl({name: "bigint"}))[name] == seconds
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    epoch_timestamp = when(in_range, when(is_number, timestamp_seconds(seconds)))
    return coalesce(parse_iso_timestamp(name), epoch_timestamp)


def _parse_verbatim_text(name: str) -> Column:
    """Parse a string field, quoting and reparsing numbers so Spark does not reformat them."""

    def reparse_field(replacement: str, key: str) -> Column:
        quoted_json = regexp_replace("_json", _STRING_OR_NUMBER, replacement)
        return parse_json(quoted_json, f"`{key}` string")[key]

    # In objects and arrays, a leading pipe marks a string and a trailing pipe marks a number.
    nested_json = regexp_replace(
        reparse_field('"$2|$1"', f"|{name}"), _PIPE_MARKER_PATTERN, "$1$2$3$4"
    )
    value = col(name)
    # Digits, the minus sign and the quote around an overflowing number all sort before the colon.
    return (
        when(value.between('"', ":"), reparse_field('"$1$2"', name))
        .when(value.startswith("{") | value.startswith("["), nested_json)
        .otherwise(value)
    )


def _resolve_duplicate_keys(
    df: DataFrame, field_types: Mapping[str, str], options: Mapping[str, str] | None
) -> DataFrame:
    """Null a duplicated field whose last value has the wrong type; Spark keeps the earlier value.

    Only the few records that Spark flags as corrupt and that may have duplicate keys are reparsed.
    """
    non_string_types = {
        name: dtype for name, dtype in field_types.items() if dtype != "string"
    }
    if not non_string_types:
        return df
    # Match a repeated field name, or a Unicode-escaped letter that could mask a duplicate.
    duplicate_key_pattern = rf'(?s)"({"|".join(non_string_types)})".*"\1"|\\u00[4-7]'
    df = df.withColumn(
        _CORRUPT_RECORD_COLUMN,
        when(
            col(_CORRUPT_RECORD_COLUMN).rlike(duplicate_key_pattern),
            col(_CORRUPT_RECORD_COLUMN),
        ),
    )
    last_values = to_json(
        from_json(
            _CORRUPT_RECORD_COLUMN, to_ddl(dict.fromkeys(non_string_types, "variant"))
        )
    )
    skip_reparse = isnull(_CORRUPT_RECORD_COLUMN)
    return df.withColumn(
        "_last", parse_json(last_values, to_ddl(non_string_types), options)
    ).withColumns(
        {
            name: when(skip_reparse | isnotnull(f"_last.{name}"), col(name))
            for name in non_string_types
        }
    )


def decode_payments(
    messages: DataFrame,
    fields: Sequence[str] = PAYMENT_FIELDS,
    keep: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode messages with the payment schema, parsing only the requested fields."""
    return decode_json(
        messages, {name: PAYMENT_TYPES[name] for name in fields}, keep, options
    )


def encode_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Encode rows as JSON messages, omitting nulls. The ``key`` column becomes a string key."""
    msg_key = col(key) if key else lit(None)
    msg_value = to_json(struct("*"), {"timeZone": "UTC", "ignoreNullFields": "true"})
    return df.select(
        msg_key.cast("string").alias("msg_key"), msg_value.alias("msg_value")
    )


def encode_payments(payments: DataFrame) -> DataFrame:
    """Encode payments as JSON messages keyed by payment ID.

    An infinite amount is written as a number that overflows a 32-bit float, so strict parsers
    read it back as infinity.
    """
    value = col("msg_value")
    overflow_json = regexp_replace(
        value, '"amount":"(?<sign>-?)Infinity"', '"amount":${sign}1e39'
    )
    return encode_json(payments, key="payment_id").withColumn(
        "msg_value", when(value.contains("Infinity"), overflow_json).otherwise(value)
    )


def with_current_payment_date(payments: DataFrame) -> DataFrame:
    """Set ``payment_date`` to the current query or batch timestamp and make it the last column."""
    return payments.drop("payment_date").withColumn("payment_date", current_timestamp())


def as_text(messages: DataFrame) -> DataFrame:
    """Return each message's topic, key and value as text, as a console consumer shows them."""
    return messages.select("topic", decode_utf8("msg_key"), decode_utf8("msg_value"))


def inspect_payments(messages: DataFrame) -> DataFrame:
    """Return the raw text, JSON key order and decoded fields of published payment messages."""
    field_names = array_join(json_object_keys("msg_value"), ",")
    text_messages = as_text(messages).withColumn("field_names", field_names)
    return decode_payments(
        text_messages, keep=text_messages.columns, options=ALLOW_NON_FINITE
    )
