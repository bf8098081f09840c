"""Column expressions for decoding bytes, parsing numbers and timestamps, and normalizing names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    trim,
    udf,
    when,
)

from saleslens.functions.columns import ColumnOrName, as_column

# Accepted formats for each numeric type: integers, and decimals with an optional exponent.
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "float": r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z",
}

# Regex fragments for ISO 8601 timestamps.
_DATE = r"(?:[0-9]{4}|[+-][0-9]{4,6})-[0-9]{2}-[0-9]{2}"
_MINUTE = _DATE + r"[T ][0-9]{2}:[0-9]{2}"
_SECOND = _MINUTE + r":[0-9]{2}(?:[.][0-9]+)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, preserving its name. Invalid bytes become U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def parse_strict_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as a ``bigint`` or ``float``, returning null if it is invalid.

    A plain cast would also accept surrounding whitespace, "NaN" and suffixes such as "1.5f".
    """
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid. The zone defaults to UTC.

    A date may be followed by a "T" or a space, a time with optional seconds and fraction, and an
    optional zone. A plain cast would accept many more formats and default to the session time zone.
    """
    text = as_column(text)

    def full_match(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    normalized = (
        when(full_match(_SECOND + _ZONE), text)
        .when(full_match(_SECOND), concat(text, lit("Z")))
        .when(full_match(_MINUTE + _ZONE), regexp_replace(text, _MINUTE, "$0:00"))
        .when(full_match(_MINUTE), concat(text, lit(":00Z")))
        .when(full_match(_DATE), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming and collapsing spaces.

    Returns null for a null or blank name. Spark has no built-in Unicode normalization, so this uses
    a Python UDF: apply it to distinct names rather than to every payment.
    """

    @udf("string", useArrow=True)
    def to_nfc_lowercase(text: str | None) -> str | None:
        return unicodedata.normalize("NFC", text).lower() if text else None

    return to_nfc_lowercase(regexp_replace(trim(name), " +", " "))
