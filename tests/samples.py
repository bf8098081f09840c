"""Test data builders. All payments, names and corrupted messages are synthetic."""

import json
import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from saleslens import settings
from saleslens.schemas import (
    COMMIT_TYPES,
    FILE_LINE_TYPES,
    MESSAGE_TYPES,
    PAYMENT_TYPES,
)
from saleslens.sources.payment_files import HEADER

START = datetime(2024, 9, 1, tzinfo=UTC)

# Force the large-table code paths on small inputs: many slices and no broadcast joins.
LARGE_SCALE_CONF = {
    settings.SLICE_ROWS: "1",
    settings.BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TABLE_TYPES = {
    "payment_messages": MESSAGE_TYPES,
    "live_messages": MESSAGE_TYPES,
    "payment_file_lines": FILE_LINE_TYPES,
    "payment_history": PAYMENT_TYPES,
    "offset_commits": COMMIT_TYPES,
}


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_payment(payment_id: int | None = 1, **overrides) -> dict:
    """Build a payment from valid defaults and the given field overrides."""
    defaults = {
        "customer_id": 7,
        "amount": 5.0,
        "payment_date": START,
        "city": "Ard",
        "district": "N",
    }
    return {"payment_id": payment_id, **defaults, "country": "Orvia", **overrides}


def message(
    value: dict | str | bytes | None,
    minutes: float | None = 0,
    key: str | None = None,
    partition: int = 0,
    offset: int | None = None,
) -> dict:
    """Build a message row. ``make_arrow_table`` fills in a missing offset from the row's index."""
    if isinstance(value, dict):
        value = json.dumps(value, default=datetime.isoformat).replace(
            "Infinity", "1e39"
        )
    return {
        "msg_key": None if key is None else key.encode(),
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": "topicA",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": None if minutes is None else timestamp_at(minutes),
        "timestamp_type": 0,
    }


def make_arrow_table(
    table: str, rows: Sequence[dict], start_offset: int = 0
) -> pa.Table:
    """Build an Arrow table from the rows using the named table's schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _TABLE_TYPES[table].items()}
    )
    rows_with_offsets = [
        {**row, "msg_offset": offset} if row.get("msg_offset", 0) is None else row
        for offset, row in enumerate(rows, start_offset)
    ]
    return pa.Table.from_pylist(rows_with_offsets, schema)


def make_payments_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("payment_history", rows))


def make_messages_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("payment_messages", rows))


def make_lines_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("payment_file_lines", rows))


def make_file_lines(
    name: str, lines: Sequence[str], minutes: float = 0, first: int = 1
) -> list[dict]:
    """Build the archive rows for one file, numbering its lines from ``first``."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "landed_at": timestamp_at(minutes),
        }
        for line_no, text in enumerate(lines, first)
    ]


def make_commit_log(*commits: tuple[str, int, int]) -> list[dict]:
    """Build payment topic commits from (consumer, partition, next offset) tuples, oldest first."""
    columns = ("reader_name", "msg_partition", "next_offset")
    return [
        {
            "commit_id": commit_id,
            "topic": "topicA",
            **dict(zip(columns, commit, strict=True)),
        }
        for commit_id, commit in enumerate(commits)
    ]


def write_messages(topic_dir: Path, rows: Sequence[dict]) -> None:
    """Atomically add one Parquet file of messages to a topic directory."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(topic_dir.glob("*.parquet")))
    pq.write_table(
        make_arrow_table("payment_messages", rows, 1000 * file_index),
        topic_dir / "_draft",
    )
    (topic_dir / "_draft").rename(topic_dir / f"{file_index}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a data directory with three Parquet files per table. Omitted tables are empty."""
    for name in _TABLE_TYPES:
        table = make_arrow_table(name, tables.get(name, []))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        rows_per_file = math.ceil(len(table) / 3)
        for part in range(3):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
    return str(data_dir)


_COUNTRIES = (
    *["Orvia"] * 8,
    *(
        "ORVIA",
        " Orvia",
        "Orvia\u00a0",
        "B\u00e9l  Mar",
        "Be\u0301l Mar",
        "ヴェズ",
        "\U0001f30d",
    ),
    *('Free "Zone"', "East|West", "a,b", "#1", "", " ", None),
)
_AMOUNTS = (*[4.5] * 6, 0.0, -4.5, 0.125, 19.99, 7.25, 1234.5, 99999.0, None)
_INVALID_PAYLOADS = (
    None,
    b"",
    b"null",
    b"[1]",
    b"not json",
    b'{"amount": 3, "coun',
    b"\xff\xfe{",
    b"{}",
)
_INVALID_JSON_FIELDS = (
    '"amount": "4.5"',
    '"payment_id": 1.5',
    '"customer_id": 99999999999999999999',
    '"payment_date": "yesterday"',
    '"payment_date": 1722470400',
    '"payment_date": "2024-07-20 23:30:00-05:00"',
    '"country": 7',
    '"Country": "Orvia"',
    '"card": {"amount": 1, "amount": 2}, "gift": true, "tags": []',
)
_BAD_LINES = (
    "",
    "  ",
    "end of export",
    HEADER,
    "P-1|2|n/a|x|||Orvia",
    "3|4",
    "3|4|1|d|c|d|Ur|x",
)


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write a data directory with ties, nulls, malformed records and boundary timestamps.

    The data is skewed: about a third of the rows are duplicates of a single record.
    """
    rng = random.Random(seed)
    week_minutes = 7 * 24 * 60
    history = [
        _make_edge_case_payment(rng, -30 * week_minutes, 240, 450) for _ in range(800)
    ]
    history += [
        make_payment(
            1,
            customer_id=90,
            amount=amount,
            country=country,
            payment_date=timestamp_at(-days * 1440),
        )
        for days, amount, country in [
            (9, math.inf, "Big"),
            (8, 1.0, "Big"),
            (2, math.nan, "Nan"),
        ]
    ]
    history += [
        make_payment(2, customer_id=1, payment_date=timestamp_at(-25 * week_minutes)),
        dict.fromkeys(make_payment()),
    ]
    history += [history[-2]] * 400
    rng.shuffle(history)
    commits = [
        {
            "commit_id": commit_id,
            "reader_name": rng.choice(["country_summary", "audit_copy", "Audit_Copy"]),
            "topic": rng.choice(["topicA", "topicA", "topicC", "gone"]),
            "msg_partition": rng.randrange(4),
            "next_offset": rng.randrange(3000),
            "committed_at": timestamp_at(-commit_id),
        }
        for commit_id in range(30)
    ]
    return write_tables(
        data_dir,
        payment_history=history,
        payment_messages=_make_edge_case_messages(
            rng, "topicA", -8 * week_minutes, 720, 60
        ),
        live_messages=_make_edge_case_messages(rng, "topicC", 0, 2.5, 120),
        payment_file_lines=_make_edge_case_lines(rng, -8 * week_minutes),
        offset_commits=commits,
    )


def _make_edge_case_payment(
    rng: random.Random, first: float, step: float, num_steps: int
) -> dict:
    timestamp = timestamp_at(
        first + step * rng.randrange(num_steps) + rng.choice([0, 0, 0, 10, 10.001])
    )
    return {
        "payment_id": rng.choice([None, 5, 2**40, *rng.sample(range(1, 300), 17)]),
        "customer_id": rng.choice([None, *[1] * 6, *range(2, 12)]),
        "amount": rng.choice(_AMOUNTS),
        "payment_date": rng.choice([None, *[timestamp] * 20]),
        "city": rng.choice([None, "", "Ard", "Ard", "Ard", "Ard", "Bree", "bree"]),
        "district": rng.choice([None, "", "N", "N", "two\nlines", "note " * 500]),
        "country": rng.choice(_COUNTRIES),
    }


def _make_edge_case_messages(
    rng: random.Random, topic: str, first: float, step: float, num_steps: int
) -> list[dict]:
    rows, offsets = [], [0, 500, 2**27 - 100]
    for index in range(900):
        lag_steps = rng.choice([0, 0, 0, 1, 4, 5, 50])
        minutes = first + step * (index * num_steps // 900 - lag_steps)
        fields = _make_edge_case_payment(rng, minutes - 10, step, 1)
        row = message(
            fields, rng.choice([None, *[minutes] * 30]), key=str(fields["payment_id"])
        )
        case_selector = rng.random()
        if case_selector < 0.33:
            row = message(make_payment(5, customer_id=1), first + 20 * step, key="5")
        elif case_selector < 0.4:
            row["msg_value"] = rng.choice(_INVALID_PAYLOADS)
        elif case_selector < 0.5:
            row["msg_value"] = (
                row["msg_value"][:-1]
                + f", {rng.choice(_INVALID_JSON_FIELDS)}}} end".encode()
            )
        elif case_selector < 0.53:
            amount = rng.choice([math.inf, -math.inf, 1e6])
            row = message(
                {**fields, "amount": amount, "country": rng.choice("ABCD")}, minutes
            )
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([*[1] * 12, 2, 7, 70])
        row.update(topic=topic, msg_partition=partition, msg_offset=offsets[partition])
        rows.append(row)
    rng.shuffle(rows)
    return rows


def _make_edge_case_lines(rng: random.Random, first: float) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"{}"'.format(text.replace('"', '\\"')) if {"|", '"'} & set(text) else text
        )

    def make_line() -> str:
        return "|".join(
            map(format_field, _make_edge_case_payment(rng, first, 720, 60).values())
        )

    valid_lines = [
        f"{payment_id}|1|4.5|today|Ard||Orvia" for payment_id in (1, 2, 2, 3)
    ]
    files = {
        "sound": [HEADER, *valid_lines],
        "reordered": ["\ufeff" + HEADER.upper(), "", *reversed(valid_lines)],
        "swapped": [HEADER.replace("city|district", "district|city"), *valid_lines],
        "other repeats": [HEADER, *valid_lines[:2], *[valid_lines[3]] * 2],
        "header only": [HEADER],
        "blank header": ["", *valid_lines[:1]],
        "copies": [HEADER, *["5|1|5.0|today|Ard|N|Orvia"] * 200],
    }
    for file_index in range(20):
        payment_lines = [make_line() for _ in range(18)]
        files[f"mixed {file_index}"] = [
            HEADER,
            *payment_lines,
            *rng.sample(_BAD_LINES, 2),
        ]
    rows = make_file_lines("headless", valid_lines, first, first=2)
    for name, lines in files.items():
        rows += make_file_lines(name, lines, first + 720 * rng.randrange(15, 45))
    rng.shuffle(rows)
    return rows
