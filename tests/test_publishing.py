"""Tests for publishing payments as messages in batch and streaming modes."""

import os
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from saleslens.plans.publishing.batches import publish_in_bounded_batches
from saleslens.plans.publishing.publish import backfill_history_to_topic, publish_now
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources.messages import inspect_payments
from saleslens.sources.payment_files import HEADER, read_files
from saleslens.sources.topics import FolderTopic
from saleslens.streaming.publisher import start_publisher
from saleslens.streaming.runs import StreamRun, catch_up, running
from saleslens.streaming.windows import SlidingTotals
from tests.compare import assert_rows, collect_rows, select


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_file(inbox, *payment_ids):
    temp_file = inbox / "_draft"
    temp_file.write_text(
        "\n".join(
            [
                HEADER,
                *(f"{payment_id}|7|2.5|long ago|Ard||Ur" for payment_id in payment_ids),
            ]
        )
    )
    temp_file.rename(inbox / f"{payment_ids[0]}.csv")


def test_backfill_round_trips_payment_history(spark, awkward_dir):
    received = backfill_history_to_topic(spark, awkward_dir)
    history = select(awkward_dir, "SELECT payment_id::VARCHAR, * FROM payment_history")
    non_null_fields = [
        ",".join(
            name
            for name, v in zip(PAYMENT_FIELDS, row[1:], strict=True)
            if v is not None
        )
        for row in history
    ]
    assert_rows(
        received.select("msg_key", *PAYMENT_FIELDS, "field_names"),
        [
            (*row, field_names)
            for row, field_names in zip(history, non_null_fields, strict=True)
        ],
    )


def test_every_line_is_published_with_current_timestamp(spark, inbox, tmp_path):
    write_inbox_file(inbox, 1, 1, "x")
    topic = FolderTopic.inside(str(tmp_path), "live")
    start_time = datetime.now(UTC).replace(microsecond=0)
    publish_now(read_files(spark, str(inbox)), topic)

    received = inspect_payments(topic.read(spark))
    non_key_fields = "customer_id,amount,city,country,payment_date"
    assert_rows(
        received.select("msg_key", "field_names", "amount"),
        [
            *[("1", f"payment_id,{non_key_fields}", 2.5)] * 2,
            (None, non_key_fields, 2.5),
        ],
    )
    for (timestamp,) in collect_rows(received.select("payment_date")):
        assert start_time <= timestamp <= datetime.now(UTC)


def test_publisher_respects_trigger_interval(spark, inbox, tmp_path):
    for payment_id in range(3):
        write_inbox_file(inbox, payment_id, payment_id + 10)
    topic = FolderTopic.inside(str(tmp_path), "live")
    run = StreamRun(str(tmp_path / "progress"), every_seconds=2)
    with running(
        start_publisher(spark, str(inbox), topic, run, files_per_batch=1)
    ) as query:
        query.processAllAvailable()
    batches = inspect_payments(topic.read(spark)).groupBy("payment_date").count()
    timestamps, batch_sizes = zip(*sorted(collect_rows(batches)), strict=True)
    assert batch_sizes == (2, 2, 2)
    assert (timestamps[2] - timestamps[0]).total_seconds() >= 1.5


def test_publisher_splits_large_file_into_batches_and_prints_counts(
    spark, inbox, tmp_path, capsys
):
    write_inbox_file(inbox, *range(5))
    topic = FolderTopic.inside(str(tmp_path), "live")
    run = StreamRun(str(tmp_path / "progress"))
    start_publisher(spark, str(inbox), topic, run, batch_size=2).awaitTermination()
    received = inspect_payments(topic.read(spark)).groupBy("payment_date")
    batches = sorted(collect_rows(received.agg({"payment_id": "collect_list"})))
    assert [sorted(ids) for _, ids in batches] == [[0, 1], [2, 3], [4]]
    assert capsys.readouterr().out.splitlines() == [
        f"published {n} messages" for n in (2, 2, 1)
    ]


def test_bounded_batches_preserve_file_arrival_order(spark, awkward_dir, at_scale):
    start_time = datetime.now(UTC).replace(microsecond=0)
    report = sorted(collect_rows(publish_in_bounded_batches(spark, awkward_dir)))
    expected = select(
        awkward_dir,
        """SELECT (place - 1) // ceil(total / 8)::BIGINT + 1, max_by(file_name, place),
            max_by(line_no, place), count(*), count(amount), sum(amount)
        FROM (
            SELECT *, count(*) OVER () AS total,
                row_number() OVER (ORDER BY landed_at, file_name, line_no) AS place
            FROM file_payments)
        GROUP BY 1""",
    )
    assert_rows([row[:-1] for row in report], expected)
    timestamps = [start_time, *(row[-1] for row in report), datetime.now(UTC)]
    assert all(earlier < later for earlier, later in pairwise(timestamps))


def test_new_file_with_old_mtime_is_published(spark, inbox, tmp_path):
    topic = FolderTopic.inside(str(tmp_path), "live")
    run = StreamRun(str(tmp_path / "progress"))
    write_inbox_file(inbox, 1)
    start_publisher(spark, str(inbox), topic, run).awaitTermination()
    write_inbox_file(inbox, 2)
    os.utime(inbox / "2.csv", (1, 1))
    start_publisher(spark, str(inbox), topic, run).awaitTermination()
    assert_rows(topic.read(spark).select("msg_key"), [(b"1",), (b"2",)])


def test_crash_before_checkpoint_commit_does_not_duplicate_messages(
    spark, inbox, tmp_path
):
    class FailAfterWriteTopic(FolderTopic):
        def write(self, messages, token=None):
            super().write(messages, token)
            raise ConnectionError("lost before the progress was saved")

    run = StreamRun(str(tmp_path / "progress"))
    write_inbox_file(inbox, 1, 2)
    with pytest.raises(StreamingQueryException, match="lost before"):
        failing_topic = FailAfterWriteTopic.inside(str(tmp_path), "live")
        start_publisher(spark, str(inbox), failing_topic, run).awaitTermination()

    write_inbox_file(inbox, 3)
    topic = FolderTopic.inside(str(tmp_path), "live")
    start_publisher(spark, str(inbox), topic, run).awaitTermination()
    assert_rows(topic.read(spark).select("msg_key"), [(b"1",), (b"2",), (b"3",)])


def test_streaming_summary_aggregates_messages_from_concurrent_publisher(
    spark, inbox, tmp_path
):
    (tmp_path / "live").mkdir()
    topic = FolderTopic.inside(str(tmp_path), "live")
    totals = SlidingTotals(spark, str(tmp_path / "totals"))
    publisher_run, summary_run = (
        StreamRun(str(tmp_path / name), 0) for name in ("sending", "summing")
    )
    with (
        running(totals.start(topic.stream(spark), summary_run)) as summary_query,
        running(
            start_publisher(spark, str(inbox), topic, publisher_run)
        ) as publisher_query,
    ):
        for ids in ([1, 2], [3]):
            write_inbox_file(inbox, *ids)
            catch_up(publisher_query)
        catch_up(summary_query)
    # Each of the three payments falls into two overlapping windows.
    assert_rows(totals.result().selectExpr("sum(sales)", "sum(orders)"), [(15.0, 6)])
