"""Streaming job tests across micro-batches, covering late data, retries and restarts."""

import math
from functools import partial

import pytest

from saleslens import settings
from saleslens.operators.totals import SlidingWindows
from saleslens.sources import datasets
from saleslens.sources.tables import StoredTable
from saleslens.sources.topics import FolderTopic
from saleslens.streaming import alerts, landing, sessions, totals, windows
from saleslens.streaming.confirmations import FileConfirmations
from saleslens.streaming.jobs import with_watermark
from saleslens.streaming.net_totals import NetCountryTotals
from saleslens.streaming.replay import StagedBatches, run_in_batches, stage_topic
from saleslens.streaming.runs import StreamRun, catch_up, running
from saleslens.workspace import cached, new_folder
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    printed_rows,
    collect_rows,
    select,
)
from tests.samples import timestamp_at, message, make_payment, write_messages

# Job classes, keyed by the name of the SQL query that gives their expected final result.
JOBS = {
    "sliding_summary_stream": windows.SlidingSummary,
    "sliding_totals_restart": windows.SlidingTotals,
    "stream_window_leaders": windows.WindowLeaderboard,
    "stream_hourly_totals_upsert": totals.HourlyTotals,
    "stream_land_with_dead_letters": landing.ValidatedLanding,
    "stream_current_payments": landing.CurrentPayments,
    "stream_customer_velocity": alerts.CustomerVelocityAlerts,
    "stream_unusual_amounts": alerts.UnusualAmountAlerts,
    "stream_customer_sessions": sessions.CustomerSessions,
    "stream_country_silences": sessions.CountryFeedGaps,
    "stream_net_country_totals": NetCountryTotals,
}
FEW_PARTITIONS_CONF = {settings.SHUFFLE_PARTITIONS: "2"}


class RetryingRun(StreamRun):
    """Processes every micro-batch twice to simulate Spark retrying after a failure."""

    def each_batch(self, stream, name, handler, mode="append"):
        def process_twice(batch_df, token):
            with cached(batch_df):
                handler(batch_df, token)
                handler(batch_df, token)

        return super().each_batch(stream, name, process_twice, mode)


def crash_and_recover(make_job, messages, checkpoint):
    """Run a job, delete its last checkpoint commit, and check that a new job replays the batch."""
    run = StreamRun(str(checkpoint))
    crashed_query = make_job().start(messages, run)
    crashed_query.awaitTermination()
    last_batch_id = crashed_query.lastProgress.batchId
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink()

    recovered_query = make_job().start(messages, run)
    recovered_query.awaitTermination()
    assert recovered_query.recentProgress[0].batchId == last_batch_id


def prepare_job_and_batches(spark, name, data_dir, batches):
    """Return a factory for the named job, bound to one output folder, and its staged batches."""
    job_class = JOBS[name]
    inputs = (
        [datasets.history(spark, data_dir)]
        if job_class is alerts.UnusualAmountAlerts
        else []
    )
    topic = (
        datasets.payment_topic
        if job_class is totals.HourlyTotals
        else datasets.live_topic
    )
    make_job = partial(job_class, spark, new_folder(spark, "output"), *inputs)
    return make_job, stage_topic(topic(data_dir).read(spark), batches)


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes messages, reruns a job on them and returns its last progress."""
    topic = FolderTopic(str(tmp_path / "topic"), "live")
    run = StreamRun(str(tmp_path / "progress"), overrides=FEW_PARTITIONS_CONF)

    def write_and_process(job, *messages, lateness_minutes=None):
        write_messages(tmp_path / "topic", messages)
        query = job.start(with_watermark(topic.stream(spark), lateness_minutes), run)
        query.awaitTermination()
        return query.lastProgress

    return write_and_process


def make_sale_message(minutes, amount=1.0, country="Ur", **kwargs):
    return message(make_payment(amount=amount, country=country), minutes, **kwargs)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_retries_and_restart(
    name, awkward_dir, side_by_side
):
    def replay(spark, name):
        make_job, staged_batches = prepare_job_and_batches(
            spark, name, awkward_dir, batches=4
        )
        run = RetryingRun(new_folder(spark, "progress"), 0)
        for batches in (1, 3):
            job = make_job()
            stream_df = FolderTopic(staged_batches.inbox, "any").stream(spark)
            staged_batches.feed(job.start(stream_df, run), batches)
        return job.result()

    assert_matches_sql(side_by_side(replay, FEW_PARTITIONS_CONF), awkward_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_crash_after_each_batch_write(
    name, awkward_dir, tmp_path_factory, side_by_side
):
    def replay(spark, name):
        make_job, staged_batches = prepare_job_and_batches(
            spark, name, awkward_dir, batches=2
        )
        checkpoint = tmp_path_factory.mktemp(name)
        for _ in range(2):
            staged_batches.deliver_next()
            stream_df = FolderTopic(staged_batches.inbox, "any").stream(spark)
            crash_and_recover(make_job, stream_df, checkpoint)
        return make_job().result()

    assert_matches_sql(side_by_side(replay, FEW_PARTITIONS_CONF), awkward_dir, name)


def test_closed_windows_are_not_republished_after_crash(spark, tmp_path):
    make_job = partial(
        windows.ClosedWindows, spark, FolderTopic.inside(str(tmp_path), "totals")
    )
    for batch in (
        [make_sale_message(3), make_sale_message(60, 2.0)],
        [make_sale_message(61, 4.0), make_sale_message(120)],
    ):
        write_messages(tmp_path / "live", batch)
        stream_df = FolderTopic.inside(str(tmp_path), "live").stream(spark)
        crash_and_recover(make_job, stream_df, tmp_path / "progress")
    assert_rows(
        make_job().result().select("window_start", "sales"),
        [
            (timestamp_at(-5), 1.0),
            (timestamp_at(0), 1.0),
            (timestamp_at(55), 6.0),
            (timestamp_at(60), 6.0),
        ],
    )


def test_deduplication_state_survives_crash(spark, tmp_path):
    make_job = partial(landing.MessageDeduplicator, spark, str(tmp_path / "job"))
    for batch in (
        [make_sale_message(1), make_sale_message(1)],
        [make_sale_message(1), make_sale_message(2)],
    ):
        write_messages(tmp_path / "live", batch)
        stream_df = FolderTopic.inside(str(tmp_path), "live").stream(spark)
        crash_and_recover(make_job, stream_df, tmp_path / "progress")
    assert_rows(
        make_job().result().select("msg_timestamp"),
        [(timestamp_at(1),), (timestamp_at(2),)],
    )


def test_confirmations_are_independent_of_feed_arrival_order(
    spark, awkward_dir, tmp_path
):
    messages = stage_topic(datasets.payment_topic(awkward_dir).read(spark), batches=2)
    lines = StagedBatches(spark)
    batched_lines_df = datasets.read_file_lines(spark, awkward_dir).selectExpr(
        "*", "line_no % 2 AS delivery"
    )
    batched_lines_df.write.parquet(lines.staging, partitionBy="delivery")

    job = FileConfirmations(
        spark, str(tmp_path / "job"), datasets.stream_lines(spark, lines.inbox)
    )
    run = RetryingRun(str(tmp_path / "progress"), 0)
    with running(
        job.start(FolderTopic(messages.inbox, "any").stream(spark), run)
    ) as query:
        for feed in (messages, lines, messages, lines):
            feed.deliver_next()
            catch_up(query)
    assert_matches_sql(job.result(), awkward_dir, "stream_file_confirmations")


def test_sliding_summary_prints_complete_output_and_counts_late_messages(
    spark, send, tmp_path, capsys
):
    job = windows.SlidingSummary(spark, str(tmp_path / "job"), printed_rows=5)
    send(
        job,
        make_sale_message(3),
        make_sale_message(5, 2.0),
        make_sale_message(9.99, 5.0, "Ys"),
        make_sale_message(120),
    )
    capsys.readouterr()
    progress = send(job, make_sale_message(4, 1000.0), make_sale_message(None, 7.0))

    header, *rows = printed_rows(capsys.readouterr().out)
    assert header == ["country", "sales", "orders", "start", "end"]
    assert [row[:3] for row in rows] == [
        ["Ur", "1.00", "1"],
        ["Ur", "1.00", "1"],
        ["Ys", "5.00", "1"],
        ["Ur", "2.00", "1"],
        ["Ur", "1,003.00", "3"],
    ]
    assert job.result().count() == 7
    assert progress.name == "sliding_summary"
    assert progress.eventTime["watermark"] == "2024-09-01T01:50:00.000Z"


def test_closed_window_is_published_once_and_evicted_from_state(spark, send, tmp_path):
    job = windows.ClosedWindows(spark, FolderTopic.inside(str(tmp_path), "totals"))
    send(job, make_sale_message(3), make_sale_message(14.9, 2.0))
    assert_rows(job.result(), [])

    send(job, make_sale_message(4, 4.0), make_sale_message(15, 8.0))
    assert_rows(job.result(), [(timestamp_at(-5), timestamp_at(5), "Ur", 5.0, 2)])

    progress = send(job, make_sale_message(4, 16.0), make_sale_message(120))
    assert_rows(
        job.result().select("window_start", "sales"),
        [
            (timestamp_at(-5), 5.0),
            (timestamp_at(0), 21.0),
            (timestamp_at(5), 2.0),
            (timestamp_at(10), 10.0),
            (timestamp_at(15), 8.0),
        ],
    )
    assert progress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    "kind",
    [
        windows.SlidingTotals,
        windows.WindowLeaderboard,
        windows.WindowCustomers,
        alerts.CustomerVelocityAlerts,
        sessions.CustomerSessions,
        sessions.CountryFeedGaps,
        landing.MessageDeduplicator,
    ],
)
def test_watermark_evicts_old_state_and_preserves_results(kind, spark, send, tmp_path):
    job = kind(spark, str(tmp_path / "job"))
    burst = [message(make_payment(i), minutes=i) for i in range(4)]
    send(job, *burst, make_sale_message(500), lateness_minutes=60)
    rows_before = collect_rows(job.result())
    progress = send(job, message(make_payment(9), minutes=2), lateness_minutes=60)
    assert rows_before
    assert_rows(job.result(), rows_before)
    assert all(state.numRowsTotal <= 2 for state in progress.stateOperators)


def test_concurrent_one_off_runs_can_share_spark_session(spark, tmp_path):
    write_messages(tmp_path / "live", [make_sale_message(1)])
    messages = FolderTopic.inside(str(tmp_path), "live").stream(spark)
    jobs = [landing.ValidatedLanding(spark, str(tmp_path / name)) for name in "ab"]
    for query in [
        job.start(messages, StreamRun.one_off(spark, every_seconds=0)) for job in jobs
    ]:
        with running(query):
            catch_up(query)
    assert [job.result().count() for job in jobs] == [1, 1]


def test_leaderboard_reranks_countries_after_refund(spark, send, tmp_path):
    job = windows.WindowLeaderboard(spark, str(tmp_path / "job"), places=1)
    send(job, make_sale_message(1, 9.0), make_sale_message(1, 5.0, "Ys"))
    assert_rows(job.result().select("country", "sales"), [("Ur", 9.0)] * 2)
    send(job, make_sale_message(2, -6.0))
    assert_rows(job.result().select("country", "sales"), [("Ys", 5.0)] * 2)


def test_only_newer_message_overrides_tombstone(spark, send, tmp_path):
    job = landing.CurrentPayments(spark, str(tmp_path / "job"))
    send(
        job,
        message(None, 10, key="1"),
        message(None, 10, key="2"),
        make_sale_message(10, 3.0, key="3"),
    )
    send(
        job,
        make_sale_message(9, key="1"),
        make_sale_message(11, 2.0, key="2"),
        make_sale_message(9, key="3"),
    )
    assert_rows(job.result().select("msg_key", "amount"), [("2", 2.0), ("3", 3.0)])


def test_resent_messages_are_deduplicated_after_restart(spark, send, tmp_path):
    job = landing.MessageDeduplicator(spark, str(tmp_path / "job"))
    originals = [make_sale_message(0, key="1"), message(None, None), message(b"", None)]
    send(job, *originals, *originals, make_sale_message(10_000))
    send(job, *originals, make_sale_message(0, key="2"))
    assert job.result().count() == 5


def test_late_message_merges_two_sessions(spark, send, tmp_path):
    job = sessions.CustomerSessions(spark, str(tmp_path / "job"))
    send(job, make_sale_message(0), make_sale_message(20))
    assert job.result().count() == 2
    send(job, make_sale_message(10, None))
    assert_rows(job.result(), [(7, timestamp_at(0), timestamp_at(30), 3, 2, 2.0)])


def test_late_message_shortens_feed_gap(spark, send, tmp_path):
    job = sessions.CountryFeedGaps(spark, str(tmp_path / "job"))
    # The synthetic malformed message has no country, but it advances the topic's event time.
    send(job, make_sale_message(0), make_sale_message(100), message("junk", 131))
    assert_rows(
        job.result(),
        [("Ur", timestamp_at(0), timestamp_at(100)), ("Ur", timestamp_at(100), None)],
    )
    send(job, make_sale_message(30), make_sale_message(101))
    assert_rows(job.result(), [("Ur", timestamp_at(30), timestamp_at(100))])


@pytest.mark.parametrize(
    "kind",
    [
        sessions.CustomerSessions,
        sessions.CountryFeedGaps,
        alerts.CustomerVelocityAlerts,
        FileConfirmations,
    ],
)
def test_batch_reads_input_once_and_never_reads_stored_tables(
    kind, spark, send, empty_dir, tmp_path, monkeypatch
):
    lines = datasets.stream_lines(
        spark, datasets.table_path(empty_dir, "payment_file_lines")
    )
    job = kind(
        spark, str(tmp_path / "job"), *([lines] if kind is FileConfirmations else [])
    )
    monkeypatch.delattr(StoredTable, "read")
    send(job, *(make_sale_message(60 * hour) for hour in range(50)))
    progress = send(job, make_sale_message(1), make_sale_message(2))
    assert progress.numInputRows == 2
    assert sum(state.numRowsUpdated for state in progress.stateOperators) <= 2


def test_pre_epoch_windows_close_normally(spark, send, tmp_path):
    # A multiple of seven minutes before the epoch.
    start = -(timestamp_at(0).timestamp() // 60) - 7 * 400_000
    topic = FolderTopic.inside(str(tmp_path), "totals")
    job = windows.ClosedWindows(spark, topic, SlidingWindows("7 minutes", "7 minutes"))
    send(
        job,
        make_sale_message(start),
        make_sale_message(start + 6, 2.0),
        make_sale_message(start + 7, 4.0),
        make_sale_message(start + 17),
    )
    assert_rows(
        job.result(), [(timestamp_at(start), timestamp_at(start + 7), "Ur", 3.0, 2)]
    )


def test_net_totals_fully_retract_updated_and_deleted_amounts(spark, send, tmp_path):
    job = NetCountryTotals(spark, str(tmp_path / "job"))
    inserts = [
        make_sale_message(5, 0.25, key="1"),
        make_sale_message(5, math.inf, key="2"),
        make_sale_message(5, 1e30, key="300"),
    ]
    send(
        job,
        *inserts,
        make_sale_message(5, 7.0, "Ys", key=""),
        make_sale_message(5, 100.0),
    )
    assert_rows(job.result(), [("Ur", 3, 3, math.inf), ("Ys", 1, 1, 7.0)])
    changes = [
        message(None, 6, key="2"),
        make_sale_message(5, 0.0, "Oz", key="300"),
        make_sale_message(6, None, None, key=""),
    ]
    send(
        job,
        *changes,
        make_sale_message(4, 9.0, key="1"),
        make_sale_message(None, 9.0, key="2"),
    )
    assert_rows(
        job.result(), [("Ur", 1, 1, 0.25), ("Oz", 1, 1, 0.0), (None, 1, 0, None)]
    )


def test_distinct_customers_are_counted_once_across_batches(spark, data_dir, tmp_path):
    job = windows.WindowCustomers(spark, str(tmp_path / "job"))
    result = run_in_batches(spark, job, datasets.live_topic(data_dir), legs=[1, 2])
    exact_counts = select(
        data_dir,
        """SELECT window_start, window_end, count(amount), count(DISTINCT customer_id)
        FROM windowed_live_payments GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(collect_rows(result)), sorted(exact_counts), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)
