"""Tests for load idempotency, recovery from partial failures and incremental table updates."""

import math
import re

import pytest

from saleslens import settings
from saleslens.operators.joins import SelectiveKeyFilter
from saleslens.plans.intake.records import get_latest_valid_versions
from saleslens.plans.intake.validation import (
    MESSAGE_TABLES,
    validate_and_route_messages,
)
from saleslens.plans.loading.archive import archive_by_day, get_archive_table
from saleslens.plans.loading.daily_totals import DailyTotals, recompute_affected_groups
from saleslens.plans.loading.history import (
    get_history_table,
    load_history,
    upsert_changes,
)
from saleslens.plans.loading.ledger import PaymentLedger
from saleslens.plans.topics.positions import IncrementalSummary
from saleslens.sources.topics import FolderTopic
from tests.compare import assert_rows
from tests.samples import (
    timestamp_at,
    message,
    make_messages_df,
    make_payment,
    make_payments_df,
    write_messages,
)


def make_payment_on_day(days, payment_id, **overrides):
    return make_payment(payment_id, payment_date=timestamp_at(1440 * days), **overrides)


def date_at(days):
    return timestamp_at(1440 * days).date()


def die(*args):
    raise OSError("storage is away")


def test_quarantined_messages_preserve_raw_bytes(spark, tmp_path):
    # Synthetic payload that is not valid UTF-8.
    invalid_payload = b"\xff\xfe{"
    values = [
        make_payment(amount=-1.0, country=""),
        invalid_payload,
        make_payment(None, country=None),
    ]
    path = str(tmp_path / "screened")
    validate_and_route_messages(
        make_messages_df(spark, [message(value) for value in values]), path
    )
    assert_rows(
        MESSAGE_TABLES.read(spark, path, "payments"),
        [(0, 0, timestamp_at(0), *values[0].values())],
    )
    quarantine_df = MESSAGE_TABLES.read(spark, path, "quarantine")
    assert_rows(
        quarantine_df.select("msg_offset", "msg_value", "verdict", "missing_fields"),
        [
            (1, invalid_payload, "unreadable", None),
            (2, message(values[2])["msg_value"], "incomplete", "payment_id,country"),
        ],
    )


def test_archive_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    table = get_archive_table(spark, str(tmp_path))
    first_batch = [
        message(make_payment_on_day(0, 1)),
        message(make_payment_on_day(1, 2)),
        message({}),
    ]
    archive_by_day(make_messages_df(spark, first_batch), table)
    unaffected_files = table.read([None, date_at(0)]).inputFiles()
    second_batch = [
        message(make_payment_on_day(1, 3), offset=1),
        message(make_payment_on_day(2, 4), offset=3),
    ]
    archive_by_day(make_messages_df(spark, second_batch), table)
    assert_rows(
        table.read().select("payment_day", "payment_id"),
        [(None, None), (date_at(0), 1), (date_at(1), 3), (date_at(2), 4)],
    )
    assert table.read([None, date_at(0)]).inputFiles() == unaffected_files


def test_late_correction_preserves_expired_messages_in_archive_partition(
    spark, tmp_path
):
    table = get_archive_table(spark, str(tmp_path))
    archive_by_day(
        make_messages_df(
            spark, [message(make_payment_on_day(0, n)) for n in range(100)]
        ),
        table,
    )
    for _ in range(2):
        archive_by_day(
            make_messages_df(
                spark, [message(make_payment_on_day(0, 1, amount=9.0), offset=100)]
            ),
            table,
        )
        assert_rows(table.read().select("msg_offset"), zip(range(101)))


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = get_archive_table(spark, str(tmp_path))
    messages_df = make_messages_df(
        spark, [message(make_payment_on_day(n // 1990, 1)) for n in range(2000)]
    )
    overrides = {"spark.sql.adaptive.enabled": "false", settings.SLICE_ROWS: "100"}
    with settings.applied(spark, overrides):
        archive_by_day(messages_df.coalesce(1), table)
    assert len(table.read([date_at(0)]).inputFiles()) >= 3
    assert len(table.read([date_at(1)]).inputFiles()) == 1
    assert table.read().count() == 2000


def test_upsert_is_idempotent_and_rewrites_only_partitions_with_removed_rows(
    spark, tmp_path
):
    table = get_history_table(spark, str(tmp_path))
    history = [
        make_payment_on_day(0, 1),
        make_payment_on_day(0, 1, amount=6.0),
        make_payment_on_day(1, None),
        *[make_payment_on_day(2, 3)] * 2,
    ]
    load_history(make_payments_df(spark, history), table)
    unaffected_files = set(table.read([date_at(1), date_at(2)]).inputFiles())

    changes_df = make_payments_df(
        spark, [make_payment_on_day(1, 1, amount=9.0), make_payment_on_day(42, 8)]
    )
    upsert_changes(changes_df, table)
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    [superseded_dir] = table.unused_folders()
    assert superseded_dir.endswith(f"payment_day={date_at(0)}")
    for _ in range(2):
        assert_rows(
            table.read().select("payment_id", "amount", "origin"),
            [(1, 9.0, "updated"), (8, 5.0, "inserted"), (None, 5.0, "kept")]
            + [(3, 5.0, "kept")] * 2,
        )
        upsert_changes(changes_df, table)


def test_rows_per_write_task_stay_bounded_for_large_history(spark, tmp_path):
    table = get_history_table(spark, str(tmp_path))
    history_df = make_payments_df(
        spark, [make_payment_on_day(n % 96, n) for n in range(2400)]
    )
    changes_df = make_payments_df(
        spark, [make_payment_on_day(0, n, amount=9.0) for n in range(96)]
    )

    def get_max_rows_per_task():
        task_ids_df = table.read().selectExpr(
            "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
        )
        return max(
            row["count"] for row in task_ids_df.groupBy("task").count().collect()
        )

    overrides = {
        "spark.saleslens.writeRows": "100",
        "spark.sql.files.minPartitionNum": "4",
        settings.SLICE_ROWS: "25",
    }
    with settings.applied(spark, overrides):
        load_history(history_df, table)
        assert get_max_rows_per_task() <= 300
        upsert_changes(changes_df, table)
        assert get_max_rows_per_task() <= 300
    assert_rows(
        table.read().groupBy("origin").count(), [("kept", 2304), ("updated", 96)]
    )


def test_merging_same_messages_again_rewrites_no_files(spark, tmp_path):
    ledger = PaymentLedger(spark, str(tmp_path))
    ledger.load(make_payments_df(spark, [make_payment_on_day(0, 1)]))
    messages_df = make_messages_df(
        spark,
        [
            message(make_payment_on_day(0, 1, city=None)),
            message(make_payment_on_day(1, 2)),
        ],
    )
    ledger.merge(messages_df)
    files = ledger.payments.read().inputFiles()
    ledger.merge(messages_df)
    assert ledger.payments.read().inputFiles() == files


def test_history_is_prefiltered_before_shuffle_when_keys_cannot_be_broadcast(
    spark, capsys
):
    spark = spark.newSession()
    spark.conf.set(settings.BROADCAST_BYTES, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = spark.range(50_000).selectExpr("id AS payment_id", "id * 2 AS amount")
    key_filter = SelectiveKeyFilter(spark.range(0, 50_000, 100).toDF("payment_id"))
    assert (
        key_filter.matching(history_df).count(),
        key_filter.others(history_df).count(),
    ) == (500, 49_500)
    for df in (key_filter.matching(history_df), key_filter.others(history_df)):
        df.explain()
        plan = capsys.readouterr().out
        shuffle_inputs = re.findall(
            r"Exchange hash\w+\(coalesce\(payment_id.*\n\W*(\w+)", plan
        )
        assert shuffle_inputs == ["BroadcastHashJoin"]


def test_recomputing_affected_groups_prunes_other_partitions(spark, tmp_path):
    table = get_history_table(spark, str(tmp_path))
    load_history(
        make_payments_df(
            spark,
            [
                make_payment_on_day(0, 1),
                make_payment_on_day(0, 2),
                make_payment_on_day(1, 3),
            ],
        ),
        table,
    )
    totals_df = recompute_affected_groups(
        table.read(), make_payments_df(spark, [make_payment_on_day(0, 1, amount=1.0)])
    )
    # Corrupt the other partition's file so that the test fails if it is read.
    next(tmp_path.glob(f"**/payment_day={date_at(1)}/part-*")).write_bytes(b"")
    assert_rows(totals_df, [(date_at(0), "Orvia", 6.0, 2, 2)])


def test_date_in_epoch_millis_is_upserted_and_can_be_corrected(spark, tmp_path):
    table = get_history_table(spark, str(tmp_path))
    load_history(make_payments_df(spark, [make_payment_on_day(0, 1)]), table)
    for epoch_time, year in [(1_726_000_000_000, 56664), (1_726_000_000, 2024)]:
        changes_df = get_latest_valid_versions(
            make_messages_df(spark, [message(make_payment(1, payment_date=epoch_time))])
        )
        upsert_changes(changes_df, table)
        assert_rows(
            table.read().selectExpr("payment_id", "year(payment_day)"), [(1, year)]
        )


def test_restated_totals_match_full_recomputation(spark, tmp_path):
    rows = [
        make_payment_on_day(0, 1),
        make_payment_on_day(1, 2, amount=math.inf),
        make_payment_on_day(1, 3),
        make_payment_on_day(5, 5),
    ]
    history_df = make_payments_df(
        spark, [*rows, make_payment_on_day(1, 4, country=None)]
    )
    table = DailyTotals(spark, str(tmp_path))
    table.load(history_df)
    initial_files = set(table.read().inputFiles())

    changes_df = make_payments_df(
        spark, [make_payment_on_day(2, 1), make_payment_on_day(1, 2, amount=1.0)]
    )
    assert_rows(
        table.restate(history_df, changes_df),
        [
            (date_at(0), "Orvia", 5.0, 1, None, 0),
            (date_at(1), "Orvia", math.inf, 2, 6.0, 2),
            (date_at(2), "Orvia", None, 0, 5.0, 1),
        ],
    )
    assert_rows(
        table.read(),
        [
            (date_at(1), "Orvia", 6.0, 2),
            (date_at(1), None, 5.0, 1),
            (date_at(2), "Orvia", 5.0, 1),
            (date_at(5), "Orvia", 5.0, 1),
        ],
    )
    current_files = set(table.read().inputFiles())
    assert initial_files < current_files
    appended_df = spark.read.parquet(*(current_files - initial_files)).select(
        "payment_day", "country"
    )
    assert_rows(appended_df, [(date_at(days), "Orvia") for days in range(3)])


def test_totals_match_payments_after_partial_merge_failure(
    spark, tmp_path, monkeypatch
):
    failing_ledger = PaymentLedger(spark, str(tmp_path))
    failing_ledger.load(make_payments_df(spark, [make_payment_on_day(0, 1)]))
    monkeypatch.setattr(failing_ledger.payments, "exchange", die)
    with pytest.raises(OSError, match="storage is away"):
        failing_ledger.merge(
            make_messages_df(spark, [message(make_payment_on_day(1, 1))])
        )

    ledger = PaymentLedger(spark, str(tmp_path))
    ledger.merge(
        make_messages_df(
            spark,
            [message(make_payment_on_day(1, 1)), message(make_payment_on_day(2, 1))],
        )
    )
    assert_rows(
        ledger.payments.read().select("payment_date"), [(timestamp_at(2 * 1440),)]
    )
    assert_rows(ledger.totals.read(), [(date_at(2), "Orvia", 5.0, 1)])


def test_incremental_run_processes_only_new_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "topicA")

    def run():
        return IncrementalSummary(spark, str(tmp_path / "job")).run(topic)

    write_messages(tmp_path / "topic", [message(make_payment())] * 2)
    assert_rows(run(), [("Orvia", 2, 2, 10.0)])
    assert_rows(run(), [])
    write_messages(
        tmp_path / "topic",
        [message(None), message(make_payment(), partition=4, offset=0)],
    )
    assert_rows(run(), [("Orvia", 1, 1, 5.0), (None, 1, 0, None)])


def test_failure_before_offset_commit_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"), "topicA")
    write_messages(tmp_path / "topic", [message(make_payment())] * 2)
    failing_job = IncrementalSummary(spark, str(tmp_path / "job"))
    monkeypatch.setattr(failing_job.commits, "append", die)
    with pytest.raises(OSError, match="storage is away"):
        failing_job.run(topic)

    write_messages(tmp_path / "topic", [message(make_payment())])
    job = IncrementalSummary(spark, str(tmp_path / "job"))
    job.run(topic)
    assert_rows(job.summaries.read().select("messages"), [(3,)])
