"""Test reports against hand-computed results, including boundary cases."""

import math

import pytest

from saleslens.catalog import QUERIES
from saleslens.sources.payment_files import HEADER
from tests.compare import assert_rows
from tests.samples import (
    timestamp_at,
    make_commit_log,
    make_file_lines,
    message,
    make_payment,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on a data directory with only the given rows."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_payment_at(minutes, payment_id=1, **fields):
    return make_payment(payment_id, payment_date=timestamp_at(minutes), **fields)


def test_corrections_cover_history_and_topic_payments_and_exclude_duplicates(run):
    history = [
        make_payment(1, amount=4.0),
        make_payment(1, amount=5.0),
        make_payment(2),
    ]
    messages = [
        message(make_payment(1, amount=6.0), None),
        message(make_payment(1, amount=6.0), 1),
        message(make_payment(2), 1),
        message(make_payment(3, city=None, country="Ur"), 9),
        message(make_payment(3), 2),
    ]
    assert_rows(
        run("payment_corrections", payment_history=history, payment_messages=messages),
        [
            (1, 0, 0, None, "amount", 5.0, 6.0, "history"),
            (3, 0, 3, timestamp_at(9), "city,country", 5.0, 5.0, "topic"),
        ],
    )


def test_daily_completeness_ignores_duplicates_and_history_corrections(run):
    messages = [
        message(make_payment_at(0, 1), MINUTES_PER_DAY - 1),
        message(make_payment_at(0, 1), 9 * MINUTES_PER_DAY),
        message(make_payment_at(0, 2, amount=1.0), MINUTES_PER_DAY),
        *[message(make_payment_at(0, None, amount=1.0), MINUTES_PER_DAY)] * 2,
        message(make_payment_at(-90 * MINUTES_PER_DAY, 3), 0),
    ]
    assert_rows(
        run(
            "daily_sales_completeness",
            payment_messages=messages,
            payment_history=[make_payment(3)],
        ),
        [
            (timestamp_at(0).date(), 0, 5.0, 1, 0.25),
            (timestamp_at(0).date(), 1, 3.0, 3, 1.0),
        ],
    )


def test_message_and_byte_rate_peaks_are_computed_independently(run):
    messages = [message("a", 0), message("b", 0.99), message("long", 1, key="12")]
    messages += [message("c", 5), message(None, 5), message("no time at all", None)]
    assert_rows(
        run("topic_peak_rates", payment_messages=messages),
        [("topicA", 0, timestamp_at(0), 2, 5 / 3, timestamp_at(1), 6, 3)],
    )


def test_net_totals_use_latest_finite_amount_per_payment(run):
    messages = [
        message(make_payment(1), 0),
        message(make_payment(1, amount=2.0, country="Ur"), 1),
    ]
    messages += [
        message(make_payment(1, amount=math.inf), 2),
        message(make_payment(None, amount=1.0)),
    ]
    assert_rows(
        run("summary_overstatement", payment_messages=messages),
        [("Orvia", 6.0, 2, 1.0, 1, 0.5), ("Ur", 2.0, 1, 2.0, 1, 0.0)],
    )


def test_refund_matches_latest_customer_charge_at_or_before_refund_time(run):
    history = [
        make_payment_at(0, 1),
        make_payment_at(10, 2),
        make_payment_at(11, 3),
        make_payment_at(10, 4, amount=-5.0),
    ]
    history += [
        make_payment_at(20, 5, amount=-5.0, customer_id=8),
        make_payment_at(20, 6, amount=-4.0),
    ]
    assert_rows(
        run("refund_matches", payment_history=history).select(
            "payment_id", "charge_id"
        ),
        [(4, 2), (5, None), (6, None)],
    )


def test_id_gaps_include_only_ids_missing_from_all_sources(run):
    gaps = run(
        "payment_id_gaps",
        payment_history=[make_payment(1), make_payment(None), make_payment(9)],
        payment_messages=[message(make_payment(2))],
        payment_file_lines=make_file_lines("a", ["6|is the header", "4"]),
    )
    assert_rows(gaps, [(3, 3, 1), (5, 8, 4)])


def test_only_missing_fields_are_filled_from_latest_file_record(run):
    messages = [
        message(make_payment(1, amount=None)),
        message(make_payment(2, country=None)),
    ]
    lines = make_file_lines("old", [HEADER, "1|8|1.5||||Ur", "2|8|1.5||||Ur"])
    lines += make_file_lines("new", [HEADER, "1|9|2.5||||Ys", "2|9|2.5"], minutes=1)
    assert_rows(
        run(
            "complete_messages_from_files",
            payment_messages=messages,
            payment_file_lines=lines,
        ),
        [(0, 0, 1, 7, 2.5, "Orvia", "amount")],
    )


def test_message_exactly_at_lateness_threshold_is_not_late(run):
    messages = [message(make_payment(), minutes) for minutes in (100, 95, 69, None)]
    messages.append(message(make_payment(), 0, partition=1))
    assert_rows(
        run("lateness_limit_costs", live_messages=messages),
        [(1, 2, 0.5, 10.0), (5, 1, 0.25, 5.0), (10, 1, 0.25, 5.0), (30, 1, 0.25, 5.0)]
        + [(60, 0, 0.0, None), (240, 0, 0.0, None)],
    )


def test_compaction_keeps_highest_offset_and_drops_tombstoned_keys(run):
    messages = [
        message("new", 9, key="a"),
        message("late", 1, key="a"),
        message("unkeyed"),
    ]
    messages += [message("x", 0, key="b"), message(None, 1, key="b")]
    assert_rows(
        run("topic_compaction_preview", live_messages=messages),
        [("topicA", 0, 5, 19, 1, 5, 1, 1, 1)],
    )


def test_running_spend_includes_ties_and_excludes_24h_window_start(run):
    history = [
        make_payment_at(0, 1, amount=1.0),
        make_payment_at(1, 2, amount=2.0),
        *[make_payment_at(MINUTES_PER_DAY, 3, amount=4.0)] * 2,
    ]
    history += [
        make_payment_at(3 * MINUTES_PER_DAY, 4, amount=None),
        make_payment_at(0, 5, customer_id=None),
    ]
    spend = run("customer_running_spend", payment_history=history)
    assert_rows(
        spend.select("payment_id", "spend_to_date", "orders_to_date", "spend_24h"),
        [
            (1, 1.0, 1, 1.0),
            (2, 3.0, 2, 3.0),
            *[(3, 11.0, 4, 10.0)] * 2,
            (4, 11.0, 4, None),
        ],
    )


def test_return_to_previous_location_starts_new_period(run):
    history = [
        make_payment_at(0),
        make_payment_at(0),
        make_payment_at(5),
        make_payment_at(5, city="ard"),
        make_payment_at(7, city=None),
        make_payment_at(9),
    ]
    assert_rows(
        run("customer_location_history", payment_history=history).drop(
            "customer_id", "country"
        ),
        [
            (1, "Ard", timestamp_at(0), timestamp_at(5)),
            (2, "ard", timestamp_at(5), timestamp_at(9)),
            (3, "Ard", timestamp_at(9), None),
        ],
    )


def test_backlog_starts_at_last_committed_offset_even_after_rewind(run):
    messages = [
        message("x", minutes, offset=offset)
        for offset, minutes in [(1, 0), (5, 8), (9, None)]
    ]
    messages += [message("x", 3, partition=1), message("x", 3, partition=2)]
    commits = make_commit_log(("r", 0, 10), ("r", 0, 5), ("r", 2, 99), ("r", 7, 0))
    backlog = run("consumer_backlog", payment_messages=messages, offset_commits=commits)
    assert_rows(
        backlog.drop("reader_name", "topic"),
        [(0, 5, 2, timestamp_at(8)), (1, None, 1, timestamp_at(3)), (2, 99, 0, None)],
    )


def test_partition_audit_distinguishes_empty_from_null_and_measures_offset_gaps(run):
    messages = [
        message("ab", key="", offset=3),
        message("", offset=5),
        message(None, offset=9),
    ]
    assert_rows(
        run(
            "topic_partition_audit",
            payment_messages=messages,
            live_messages=messages[:1],
        ),
        [
            ("payment_messages", 0, 3, 3, 9, 4, 3, 2, 1, 2),
            ("live_messages", 0, 1, 3, 3, 0, 0, 0, 0, 2),
        ],
    )


def test_rollup_distinguishes_null_keys_from_subtotals(run):
    history = [
        make_payment(),
        make_payment(district=None),
        make_payment(amount=None, customer_id=None),
    ]
    assert_rows(
        run("geography_rollup", payment_history=history),
        [
            ("total", None, None, None, 10.0, 2, 1),
            ("country", "Orvia", None, None, 10.0, 2, 1),
            ("district", "Orvia", "N", None, 5.0, 1, 1),
            ("district", "Orvia", None, None, 5.0, 1, 1),
            ("city", "Orvia", "N", "Ard", 5.0, 1, 1),
            ("city", "Orvia", None, "Ard", 5.0, 1, 1),
        ],
    )


def test_reconciliation_compares_latest_versions(run):
    lines = ["1|7|9", "1|7|0.1||||Orvia", "2|7|6||||Ur", "3|7|5", "4|7|5||||Ur", "6"]
    topic_payments = [
        make_payment(1, amount=0.1),
        make_payment(2),
        make_payment(3),
        make_payment(5),
        {"payment_id": 6},
    ]
    assert_rows(
        run(
            "reconcile_files_with_topic",
            payment_file_lines=make_file_lines("a", [HEADER, *lines]),
            payment_messages=[
                *map(message, topic_payments),
                message(make_payment(1), None),
            ],
        ),
        [
            (2, "amount_differs", 6.0, 5.0, "Ur", "Orvia"),
            (3, "country_differs", 5.0, 5.0, None, "Orvia"),
            (4, "file_only", 5.0, None, "Ur", None),
            (5, "topic_only", None, 5.0, None, "Orvia"),
        ],
    )
