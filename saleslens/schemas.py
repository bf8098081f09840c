"""Explicit schemas for all job inputs. Schema inference is never used."""

from collections.abc import Mapping

PAYMENT_TYPES = {
    "payment_id": "bigint",
    "customer_id": "bigint",
    "amount": "float",
    "payment_date": "timestamp",
    "city": "string",
    "district": "string",
    "country": "string",
}
PAYMENT_FIELDS = tuple(PAYMENT_TYPES)
NUMBER_FIELDS = ("payment_id", "customer_id", "amount")

# Payment fields excluding the address.
CHARGE_FIELDS = (*NUMBER_FIELDS, "payment_date")

# Required by the producer contract, but only enforced by the validation jobs.
REQUIRED_FIELDS = ("payment_id", "customer_id", "amount", "payment_date", "country")

# Sort order for deduplicating stored rows by payment ID; the last row is kept.
STORED_ORDER = ("payment_date", "amount", "customer_id", "city", "district", "country")

MESSAGE_TYPES = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
    "timestamp_type": "int",
}

# Identifies a partition across topics.
TOPIC_PARTITION = ("topic", "msg_partition")

# Identifies a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Orders the versions of a payment from oldest to newest; null timestamps sort first.
VERSION_ORDER = ("msg_timestamp", *POSITION_COLUMNS)

# A decoded payment with its message's partition, offset and timestamp.
RECEIVED_PAYMENT_TYPES = {
    **{name: MESSAGE_TYPES[name] for name in (*POSITION_COLUMNS, "msg_timestamp")},
    **PAYMENT_TYPES,
}

# Export files use several date formats, so payment_date is read as a string.
EXPORTED_PAYMENT_TYPES = {**PAYMENT_TYPES, "payment_date": "string"}

FILE_LINE_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "landed_at": "timestamp",
}

# Orders the export lines of a payment from oldest to newest.
LINE_ORDER = ("landed_at", "file_name", "line_no")

COMMIT_TYPES = {
    "commit_id": "bigint",
    "reader_name": "string",
    "topic": "string",
    "msg_partition": "bigint",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
