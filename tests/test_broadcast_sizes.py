"""Tests for broadcast sizes when looking up stored rows by a key set too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from saleslens import settings
from saleslens.operators.joins import LookupTable
from saleslens.plans.loading.daily_totals import recompute_affected_groups
from saleslens.plans.quality.amendments import find_corrections
from saleslens.workspace import pin
from tests.compare import assert_rows
from tests.samples import (
    timestamp_at,
    message,
    make_messages_df,
    make_payment,
    make_payments_df,
)

CHANGED_IDS = range(0, 15_000, 3)

# The measured key size exceeds the broadcast limit, but Spark's estimate is below its threshold.
UNDERESTIMATED_SIZE_CONF = {
    settings.BROADCAST_BYTES: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "10m",
}


@pytest.fixture
def history(spark):
    return make_payments_df(spark, [make_payment(n) for n in range(15_000)])


@pytest.fixture
def broadcast_bytes(spark, monkeypatch):
    """Yield a function that returns the total size in bytes of all broadcast-hinted DataFrames.

    The broadcast limit is set below the size of the changed IDs.
    """
    hinted_dfs, original_broadcast = [], broadcast

    def broadcast_spy(df):
        hinted_dfs.append(df)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    with settings.applied(spark, {settings.BROADCAST_BYTES: "1000"}):
        yield lambda: sum(df.toArrow().nbytes for df in hinted_dfs)


def test_recomputing_totals_broadcasts_under_one_byte_per_id_per_pass(
    spark, history, broadcast_bytes
):
    changes_df = make_payments_df(
        spark, [make_payment(n, amount=1.0) for n in CHANGED_IDS]
    )
    totals_df = recompute_affected_groups(history, changes_df)
    assert_rows(
        totals_df, [(timestamp_at(0).date(), "Orvia", 55_000.0, 15_000, 15_000)]
    )
    assert 0 < broadcast_bytes() < 3 * len(CHANGED_IDS)


def test_find_corrections_broadcasts_under_one_byte_per_id(
    spark, history, broadcast_bytes
):
    messages_df = make_messages_df(
        spark, [message(make_payment(n, amount=1.0)) for n in CHANGED_IDS]
    )
    corrections_df = find_corrections(messages_df, history).select(
        "payment_id", "changed_fields", "old_amount"
    )
    assert_rows(corrections_df, [(n, "amount", 5.0) for n in CHANGED_IDS])
    assert 0 < broadcast_bytes() < len(CHANGED_IDS)


def test_find_corrections_broadcasts_filter_but_not_ids(
    spark, history, monkeypatch, capsys
):
    def pin_and_explain(df):
        pinned_df = pin(df)
        df.explain()
        return pinned_df

    monkeypatch.setattr("saleslens.plans.quality.amendments.pin", pin_and_explain)
    messages_df = make_messages_df(
        spark, [message(make_payment(n, amount=1.0)) for n in CHANGED_IDS]
    )
    with settings.applied(spark, UNDERESTIMATED_SIZE_CONF):
        corrections_df = pin_and_explain(find_corrections(messages_df, history))
    assert_rows(
        corrections_df.select("payment_id", "corrects"),
        [(n, "history") for n in CHANGED_IDS],
    )
    joins = re.findall("BroadcastHashJoin.*", capsys.readouterr().out)
    assert {"_sieve_row" in join for join in joins} == {True}


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize(
    ("how", "expected"),
    [("inner", 4500), ("left", 6000), ("semi", 4500), ("anti", 1500)],
)
def test_large_lookup_uses_shuffle_join_regardless_of_spark_estimate(
    spark, capsys, how, expected, hot
):
    facts_df = spark.range(6000).selectExpr("greatest(id - 3000, 0) AS key")
    slice_rows = "1000" if hot else "1000000"
    with settings.applied(
        spark, {**UNDERESTIMATED_SIZE_CONF, settings.SLICE_ROWS: slice_rows}
    ):
        joined_df = LookupTable(pin(spark.range(1500).toDF("key")), ["key"]).join(
            facts_df, how
        )
        assert len(joined_df.collect()) == expected
        joined_df.explain()
    plan = capsys.readouterr().out
    assert ("_salt" in plan) == hot
    assert "Broadcast" not in plan
