"""Tests for the CLI. All broker addresses and credentials are fake."""

import pytest

from saleslens.catalog import QUERIES
from saleslens.cli import build_parser, continuous
from saleslens.cli.options import open_topic
from saleslens.plans.loading.daily_totals import DailyTotals
from saleslens.plans.loading.history import get_history_table
from saleslens.sources.payment_files import HEADER
from saleslens.sources.topics import FolderTopic, KafkaTopic
from tests.compare import assert_rows, printed_rows
from tests.samples import (
    START,
    make_file_lines,
    message,
    make_payment,
    write_messages,
    write_tables,
)

LINE = "1|7|2.5|today|Ard||Ur"
SUMMARY = [["country", "sales", "orders"], ["Orvia", "12.00", "2"]]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    history = [make_payment(1, amount=1.0), *[make_payment(9, amount=1.0)] * 4]
    write_tables(
        input_dir,
        payment_history=history,
        payment_file_lines=make_file_lines("a", [HEADER, LINE]),
    )
    (input_dir / "files").mkdir()
    (input_dir / "files" / "sound.csv").write_text(f"{HEADER}\n{LINE}\n")
    (input_dir / "files" / "short.csv").write_text(f"{HEADER}\n2|7\n")
    return input_dir


@pytest.fixture
def run(spark, inputs, tmp_path):
    """Return a command runner that expands the TOPICS, IN and OUT directory placeholders."""
    return lambda command: run_command(spark, command, inputs, tmp_path)


def run_command(spark, command, inputs, work_dir):
    if not (work_dir / "topics").exists():
        messages = [
            message(make_payment(1), key="1"),
            message(make_payment(2, amount=7.0), 60, key="2"),
        ]
        for name in ("topicA", "live"):
            write_messages(work_dir / "topics" / name, messages)
    placeholders = {
        "TOPICS": f"--topic-folder={work_dir}/topics",
        "IN": inputs,
        "OUT": work_dir / "out",
    }
    tokens = [token.partition("/") for token in command.split()]
    args = build_parser().parse_args(
        [f"{placeholders.get(head, head)}{sep}{tail}" for head, sep, tail in tokens]
    )
    args.run(spark, args)


def topic(spark, tmp_path, name):
    return FolderTopic.inside(str(tmp_path / "topics"), name).read(spark)


def test_defaults():
    def parse(command):
        return build_parser().parse_args(
            [*command.split(), "--bootstrap-servers", "broker.example"]
        )

    summary_args = parse("summary-topic")
    assert (summary_args.read_topic, summary_args.write_topic) == ("topicA", "topicB")
    sliding_args = parse("sliding-summary")
    assert (sliding_args.read_topic, sliding_args.every, sliding_args.drain) == (
        "topicC",
        60,
        False,
    )
    publish_args = parse("publish-stream --input in --checkpoint progress")
    assert (publish_args.write_topic, publish_args.delay) == ("topicC", 0.5)
    assert (
        parse("publish-stream --input in --checkpoint progress --delay 2").delay == 2.0
    )


def test_client_options_override_properties_file(tmp_path):
    config_file = tmp_path / "client.properties"
    config_file.write_text(
        '# sign-in\n\nacks = 1\nsasl.jaas.config=example.Login \\\nrole="reader";\n'
    )
    command = "summary-console --bootstrap-servers broker.example:9098 --client-option acks=all"
    args = build_parser().parse_args(
        [*command.split(), "--client-config", str(config_file)]
    )
    expected_options = {
        "acks": "all",
        "sasl.jaas.config": 'example.Login role="reader";',
    }
    assert open_topic(args, "news") == KafkaTopic(
        "broker.example:9098", "news", expected_options
    )


@pytest.mark.parametrize("line", ["summary-console", "summary-unread --output OUT"])
def test_summary_commands_print_to_console(line, run, capsys):
    run(f"{line} TOPICS")
    assert printed_rows(capsys.readouterr().out) == SUMMARY


@pytest.mark.parametrize(
    "lines",
    [["summary-csv --storage OUT", "summary-topic"], ["summary-all --storage OUT"]],
)
def test_summary_commands_write_to_csv_and_topic(lines, run, spark, tmp_path):
    for line in lines:
        run(f"{line} TOPICS")
    [part_file] = (tmp_path / "out" / "output").glob("part-*")
    assert [line.split("|") for line in part_file.read_text().splitlines()] == SUMMARY
    assert topic(spark, tmp_path, "topicB").count() == 1


@pytest.mark.parametrize(
    ("line", "keys"),
    [
        ("publish-files --storage IN/files", "12"),
        ("publish-files --storage IN --file files/sound.csv", "1"),
        ("publish-stream --input IN/files --checkpoint OUT --delay 0 --drain", "12"),
        ("publish-batches --input IN/files --batch-size 1 --delay 0", "12"),
        ("backfill --history IN/payment_history.parquet", "19999"),
    ],
)
def test_publish_commands_write_expected_message_keys(line, keys, run, spark, tmp_path):
    run(f"{line} TOPICS")
    assert_rows(
        topic(spark, tmp_path, "topicC").selectExpr("string(msg_key)"), zip(keys)
    )


def test_preview_does_not_publish(run, tmp_path, capsys):
    run("publish-files TOPICS --storage IN/files --file sound.csv --preview 1")
    assert '{"payment_id":1,' in capsys.readouterr().out
    assert not (tmp_path / "topics" / "topicC").exists()


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("export-sorted --history IN/payment_history.parquet --files 2", "part-*.csv"),
        ("validate-messages TOPICS", "destination=payments/part-*"),
        (
            "load-warehouse --history IN/payment_history.parquet --load 1",
            "facts/**/run=1/part-*",
        ),
        (
            "consolidate TOPICS --live-topic live --input IN/files"
            " --history IN/payment_history.parquet",
            "destination=ledger/part-*",
        ),
        ("land TOPICS", f"**/payment_day={START.date()}/part-*"),
    ],
)
def test_commands_write_output_files(line, written, run, tmp_path):
    run(f"{line} --output OUT")
    assert list((tmp_path / "out").glob(written))


def test_rejected_files_are_listed(run, capsys):
    run("validate-files --input IN/files --output OUT")
    _, *rejected = printed_rows(capsys.readouterr().out)
    assert rejected == [["short.csv", "true", "1", "1", "2", "false"]]


def test_repeated_merge_keeps_payments_and_totals_consistent(run, spark, tmp_path):
    for _ in range(2):
        run("merge TOPICS --history IN/payment_history.parquet --output OUT")
    assert get_history_table(spark, f"{tmp_path}/out/payments").read().count() == 6
    totals = DailyTotals(spark, f"{tmp_path}/out/daily_totals")
    assert_rows(totals.read(), [(START.date(), "Orvia", 16.0, 6)])


def test_broker_check_is_repeatable_and_fails_on_message_loss(run, monkeypatch):
    for _ in range(2):
        run("check-broker TOPICS")
    original_write = FolderTopic.write
    monkeypatch.setattr(
        FolderTopic, "write", lambda self, df, *args: original_write(self, df.limit(1))
    )
    with pytest.raises(SystemExit, match="lost, added or changed"):
        run("check-broker TOPICS")


def test_topic_backup_can_be_restored_and_read(run, spark, tmp_path):
    for _ in range(2):
        run("backup-topic TOPICS --backup OUT/backup")
    run(
        "restore-topic --backup OUT/backup --output OUT --commits IN/offset_commits.parquet"
    )
    assert FolderTopic.inside(str(tmp_path / "out"), "topicA").read(spark).count() == 2


EXTRA_OPTIONS = {
    "combined-totals": "--live-topic live",
    "unusual-amounts": "--history IN/payment_history.parquet",
    "file-confirmations": "--lines IN/payment_file_lines.parquet",
}
STREAM_CONSUMER_COMMANDS = [
    command.name for command in continuous.COMMANDS if command.name != "publish-stream"
]


@pytest.mark.parametrize("name", STREAM_CONSUMER_COMMANDS)
def test_every_streaming_job_writes_rows(name, inputs, tmp_path_factory, side_by_side):
    def run_and_read_output(spark, name):
        work_dir = tmp_path_factory.mktemp(name)
        command = f"{name} TOPICS --read-topic topicA --checkpoint OUT/progress --drain"
        if name == "closed-windows":
            run_command(spark, command, inputs, work_dir)
            return topic(spark, work_dir, "topicB")
        write_messages(work_dir / "topics" / "live", [])
        burst_messages = [
            message(make_payment(n), 60 * (n // 4), key="1") for n in range(1, 5)
        ]
        write_messages(work_dir / "topics" / "topicA", burst_messages)
        command = f"{command} --output OUT/table --export OUT/result {EXTRA_OPTIONS.get(name, '')}"
        run_command(spark, command, inputs, work_dir)
        return spark.read.parquet(str(work_dir / "out" / "result"))

    assert len(side_by_side(run_and_read_output)) > 0


def test_sliding_summary_runs_without_output_or_checkpoint_dirs(run, capsys):
    run("sliding-summary TOPICS --read-topic live --drain")
    _, *rows = printed_rows(capsys.readouterr().out)
    assert [row[1] for row in rows] == ["7.00", "7.00", "5.00", "5.00"]


def test_drained_job_exports_result(run, spark, tmp_path):
    path_options = "--output OUT/table --checkpoint OUT/progress --export OUT/plain"
    run(
        f"sliding-totals TOPICS --read-topic live --forget-after 30 --drain {path_options}"
    )
    exported_df = spark.read.parquet(str(tmp_path / "out" / "plain"))
    assert_rows(
        exported_df.select("country", "sales"), [("Orvia", 5.0), ("Orvia", 7.0)] * 2
    )


def test_named_queries_are_listed_printed_and_stored(run, spark, tmp_path, capsys):
    run("list-queries")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run("query country_totals --data-dir IN")
    assert printed_rows(capsys.readouterr().out)[1:] == [["Orvia", "5", "5", "5.0"]]
    run("query country_totals --data-dir IN --output OUT")
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [("Orvia", 5, 5, 5.0)])
