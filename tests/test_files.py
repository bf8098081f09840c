"""Tests for reading and writing pipe-delimited files. All malformed lines are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from saleslens.plans.intake.validation import FILE_TABLES, validate_and_route_files
from saleslens.plans.publishing import export
from saleslens.plans.publishing.export import export_sorted
from saleslens.schemas import PAYMENT_TYPES, to_ddl
from saleslens.sources.delimited import (
    read_delimited,
    read_with_row_numbers,
    write_delimited,
)
from saleslens.sources.payment_files import (
    HEADER,
    archive_files,
    parse_archived_payments,
    read_files,
    stream_files,
)
from saleslens.streaming.runs import StreamRun
from tests.compare import assert_rows, collect_rows
from tests.samples import (
    START,
    make_file_lines,
    make_lines_df,
    make_payment,
    make_payments_df,
)

PARSE_CASES = {
    "1|2|3.5|any text|Ard|N|Ur": (1, 2, 3.5, "any text", "Ard", "N", "Ur"),
    'x|2.0|n/a|d|""|| Ur ': (None, None, None, "d", None, None, " Ur "),
    '"3"|-4|1e2|d|"a|b"|"say \\"hi\\""|a,b': (
        3,
        -4,
        100.0,
        "d",
        "a|b",
        'say "hi"',
        "a,b",
    ),
    "9223372036854775808| 5|4,99|d|c|d|Ur|extra": (
        None,
        None,
        None,
        "d",
        "c",
        "d",
        "Ur",
    ),
    "6|7|1.5f": (6, 7, None, None, None, None, None),
    "8|9|NaN": (8, 9, None, None, None, None, None),
    "# end of export": (None,) * 7,
    HEADER: (None, None, None, "payment_date", "city", "district", "country"),
}
SWAPPED_HEADER = HEADER.replace("city|district", "district|city")
LINES = [SWAPPED_HEADER, "", *PARSE_CASES, "   "]


def test_fields_are_parsed_by_position(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(LINES))
    assert_rows(read_files(spark, str(tmp_path)), PARSE_CASES.values())


def test_archived_lines_are_parsed_like_files(spark):
    assert_rows(
        parse_archived_payments(make_lines_df(spark, make_file_lines("a", LINES))),
        PARSE_CASES.values(),
    )


@pytest.mark.parametrize("split_bytes", [41, 10**6])
def test_only_first_line_of_each_file_is_skipped_as_header(
    spark, tmp_path, split_bytes
):
    files = {
        "blank-first.csv": "\n1|1\n\t\n2|1\n",
        "marked.csv": f"\ufeff{HEADER}\r\n3|1\r\n \r\n",
        "no-header.csv": "0|0\n4|1",
        "empty.csv": "",
        "long.csv": "\n".join([HEADER, *(f"{n}|1" for n in range(5, 60))]),
    }
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")

    expected = [(None,) * 7, *((n, 1, *[None] * 5) for n in range(1, 60))]
    assert_rows(read_files(session, str(input_dir)), expected)
    assert_rows(
        parse_archived_payments(archive_files(session, str(input_dir))), expected
    )
    streamed_rows = []
    run = StreamRun(str(tmp_path / "progress"))
    stream_df = stream_files(session, str(input_dir), files_per_batch=3)
    query = run.each_batch(
        stream_df,
        "files",
        lambda batch_df, token: streamed_rows.extend(collect_rows(batch_df)),
    )
    query.awaitTermination()
    assert_rows(streamed_rows, expected)


def test_header_check_raises_on_mismatch(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join(LINES))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_files(spark, str(tmp_path), check_header=True).collect()


def test_archiving_numbers_lines_across_input_splits(spark, tmp_path, at_scale):
    files = {"long.csv": [f"line {n}" for n in range(200)], "short.csv": ["", "last"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    assert_rows(
        archive_files(session, str(tmp_path)).drop("landed_at"),
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_one_invalid_line_quarantines_entire_file(spark, tmp_path):
    valid_line = "1|2|3.5|today|Ard|N|Ur"
    invalid_file_rows = make_file_lines("flawed", [HEADER, valid_line, "", "4|5"])
    lines_df = make_lines_df(
        spark,
        [
            *make_file_lines("sound", [HEADER, valid_line, " ", valid_line]),
            *invalid_file_rows,
        ],
    )
    path = str(tmp_path / "screened")
    validate_and_route_files(lines_df, path)
    assert_rows(
        FILE_TABLES.read(spark, path, "payments"),
        [
            ("sound", line_no, 1, 2, 3.5, "today", "Ard", "N", "Ur")
            for line_no in (2, 4)
        ],
    )
    assert_rows(
        FILE_TABLES.read(spark, path, "quarantine"),
        [[*row.values()] for row in invalid_file_rows],
    )
    assert_rows(
        FILE_TABLES.read(spark, path, "verdicts"),
        [("sound", True, 2, 0, None, True), ("flawed", True, 2, 1, 4, False)],
    )


def test_round_trip_preserves_special_characters_and_microseconds(spark, tmp_path):
    texts = [
        " padded ",
        "a|b",
        '"',
        'a\\"b',
        "ends in \\",
        "a|\\",
        "\\\\|",
        "one\ntwo",
        "a\r\nb",
    ]
    texts += [
        "lone\rreturn",
        "#",
        "\t",
        "\x00",
        "﻿mark",
        "\U0001f30d",
        "long " * 5000,
        '""',
    ]
    timestamp = START + timedelta(microseconds=1)
    rows = [
        make_payment(payment_date=timestamp, city=text, country=text) for text in texts
    ]
    payments_df = make_payments_df(spark, [*rows, dict.fromkeys(make_payment())])
    write_delimited(payments_df, str(tmp_path / "out"))
    assert_rows(
        read_delimited(spark, str(tmp_path / "out"), to_ddl(PAYMENT_TYPES)),
        collect_rows(payments_df),
    )


def test_export_is_globally_sorted_and_splits_duplicates_across_files(spark, tmp_path):
    rows = [make_payment(n, amount=float(n)) for n in range(100)] + [
        make_payment(5)
    ] * 300
    export_dir = tmp_path / "export"
    export_sorted(make_payments_df(spark, rows), str(export_dir), files=4)

    files = [
        path.read_text().splitlines() for path in sorted(export_dir.glob("part-*"))
    ]
    assert [lines[0] for lines in files] == [HEADER] * 4
    assert max(map(len, files)) < 150
    amounts = [float(line.split("|")[2]) for lines in files for line in lines[1:]]
    assert amounts == sorted((row["amount"] for row in rows), reverse=True)
    numbered_df = read_with_row_numbers(spark, str(export_dir), to_ddl(PAYMENT_TYPES))
    assert_rows(numbered_df.select("row_no", "amount"), enumerate(amounts, 1))


def test_export_uses_subdirectories_above_file_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "FILES_PER_FOLDER", 2)
    export_dir = tmp_path / "export"
    rows = [make_payment(n, amount=float(-n)) for n in range(100)]
    export_sorted(make_payments_df(spark, rows[::-1]), str(export_dir), files=5)
    assert [
        len(list(subdir.glob("part-*")))
        for subdir in sorted(export_dir.glob("range=*"))
    ] == [2, 2, 1]
    numbered_df = read_with_row_numbers(spark, str(export_dir), to_ddl(PAYMENT_TYPES))
    assert_rows(numbered_df.select("row_no", "payment_id"), enumerate(range(100), 1))


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        export_sorted(make_payments_df(spark, [make_payment()]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]
