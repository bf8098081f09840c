"""Tests for the star schema, the consolidated ledger and the topic backup."""

import math
from datetime import timedelta

from saleslens.plans.loading.consolidation import CONSOLIDATED_TABLES, consolidate_feeds
from saleslens.plans.loading.warehouse import Warehouse, load_sales_star_schema
from saleslens.plans.topics.backup import TopicBackup
from saleslens.sources.topics import FolderTopic
from tests.compare import assert_rows, collect_rows, select
from tests.samples import (
    START,
    make_arrow_table,
    make_commit_log,
    make_file_lines,
    make_lines_df,
    message,
    make_messages_df,
    make_payment,
    make_payments_df,
)


def test_star_schema_keeps_all_rows_with_one_surrogate_key_per_member(
    spark, awkward_dir, at_scale
):
    actual = collect_rows(load_sales_star_schema(spark, awkward_dir))
    expected = select(
        awkward_dir,
        """SELECT * EXCLUDE run, min(run) OVER (PARTITION BY customer_id),
            min(run) OVER (PARTITION BY country, district, city)
        FROM (SELECT *, if(payment_date < '2024-04-01 00:00:00Z', 1, 2) AS run FROM payment_history)
        """,
    )
    assert_rows([(*row[:7], *row[9:]) for row in actual], expected)
    for key_pairs in (
        {(row[1], row[7]) for row in actual},
        {(row[4:7], row[8]) for row in actual},
    ):
        natural_keys, surrogate_keys = map(set, zip(*key_pairs, strict=True))
        assert len(natural_keys) == len(surrogate_keys - {None}) == len(key_pairs)


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(
        make_payments_df(spark, [make_payment(1, customer_id=9, city=None)]), run=1
    )
    new_payments = [
        make_payment(2, customer_id=None, city=None),
        make_payment(3, customer_id=9, city=""),
    ]
    for _ in range(2):
        warehouse.load(make_payments_df(spark, new_payments), run=2)
    assert_rows(
        [(row[0], *row[7:]) for row in collect_rows(warehouse.payments())],
        [(1, 1, 1, 1, 1), (2, 2, 1, 2, 1), (3, 1, 2, 1, 2)],
    )


def test_consolidation_deduplicates_by_source_priority_and_quarantines_invalid(
    spark, tmp_path
):
    history = [make_payment(n, amount=1.0) for n in (1, 2, 3, 4)] + [
        make_payment(1, amount=1.5)
    ]
    lines = ["header", "2|7|2|2024-09-01 02:00:00+01:00|||Ur", "3|7|2|01/09/2024|||Ur"]
    messages = [
        message(make_payment(3, amount=3.0), None),
        message(make_payment(2, amount=math.inf)),
    ]
    live_messages = [message(None, key="4"), message(None, key="01")]
    path = str(tmp_path / "tables")
    consolidate_feeds(
        make_payments_df(spark, history),
        make_lines_df(spark, make_file_lines("a", lines)),
        make_messages_df(spark, messages),
        make_messages_df(spark, live_messages),
        path,
    )
    ledger = CONSOLIDATED_TABLES.read(spark, path, "ledger")
    assert_rows(
        ledger.select("payment_id", "amount", "payment_date", "source_name", "feeds"),
        [
            (1, 1.5, START, "payment_history", 1),
            (2, 2.0, START + timedelta(hours=1), "payment_file_lines", 2),
            (3, 3.0, START, "payment_messages", 2),
        ],
    )
    quarantine = CONSOLIDATED_TABLES.read(spark, path, "quarantine")
    assert_rows(
        quarantine.select("source_name", "reason", "line_text", "msg_key", "msg_value"),
        [
            ("payment_file_lines", "missing payment_date", lines[2], None, None),
            (
                "payment_messages",
                "amount not finite",
                None,
                None,
                messages[1]["msg_value"],
            ),
            ("live_messages", "unreadable", None, b"01", None),
        ],
    )


def test_backup_restores_expired_messages_and_translates_consumer_offsets(
    spark, tmp_path
):
    source_messages = [
        message(value, None, "k", offset=10 * n)
        for n, value in enumerate(["a", None, "c"], 1)
    ]
    backup = TopicBackup(spark, str(tmp_path / "backup"), "topicA")
    for messages in (source_messages[:2], source_messages[1:], source_messages[1:]):
        backup.add(make_messages_df(spark, messages))
    topic = FolderTopic.inside(str(tmp_path), "new")
    backup.restore(topic)
    assert_rows(
        topic.read(spark),
        [
            (b"k", value, "new", 0, n, None, 0)
            for n, value in enumerate([b"a", None, b"c"])
        ],
    )

    commits = make_commit_log(
        ("rewound", 0, 31), ("rewound", 0, 11), ("done", 0, 31), ("done", 5, 8)
    )
    commits_df = spark.createDataFrame(make_arrow_table("offset_commits", commits))
    assert_rows(
        backup.carried_positions(commits_df),
        [("rewound", 0, 1), ("done", 0, 3), ("done", 5, 0)],
    )
