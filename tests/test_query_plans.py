"""Tests for physical plan properties that are critical to performance on large clusters."""

import re

import pytest

from saleslens.catalog import QUERIES
from saleslens.plans.intake.records import get_latest_valid_versions
from saleslens.plans.publishing.publish import encode_with_current_timestamp
from saleslens.plans.summary.country_summary import format_ranked_summary, summarize
from saleslens.sources import datasets


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_summary_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        format_ranked_summary(
            summarize(datasets.payment_topic(data_dir).read(spark)), 25
        )
    )
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "partial_sum" in plan and "payment_date" not in plan
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert not {"Window", "Sort", "Coalesce"} & set(parse_plan_operators(plan))


def test_filtering_decoded_fields_does_not_reparse_messages(spark, data_dir, plan_of):
    plan = plan_of(
        get_latest_valid_versions(datasets.payment_topic(data_dir).read(spark))
    )
    assert len(re.findall(r"cast\(msg_value#\d+ as string\)", plan)) == 1


def test_publishing_avoids_shuffle(spark, data_dir, plan_of):
    assert "Exchange" not in plan_of(
        encode_with_current_timestamp(datasets.history(spark, data_dir))
    )


def test_starting_offsets_are_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(
        datasets.payment_topic(data_dir).read(spark, start={"topicA": {0: 70, 1: 90}})
    )
    assert (
        "GreaterThanOrEqual(msg_offset,70)" in plan
        and "GreaterThan(msg_partition,1)" in plan
    )


def test_replay_pushes_down_offset_range(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["replay_time_range"](spark, data_dir))
    assert (
        "GreaterThanOrEqual(msg_offset," in plan
        and "LessThanOrEqual(msg_offset," in plan
    )


def test_largest_payments_avoids_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["largest_payments"](spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_country_totals_use_broadcast_join_without_shuffle(spark, data_dir, plan_of):
    operators = parse_plan_operators(
        plan_of(QUERIES["payments_with_country_totals"](spark, data_dir))
    )
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


def test_totals_above_size_threshold_are_not_broadcast(
    spark, data_dir, plan_of, at_scale
):
    assert "Broadcast" not in plan_of(
        QUERIES["payments_with_country_totals"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["number_payments_in_country", "customer_running_spend"]
)
def test_payments_are_shuffled_once_by_slice(name, spark, data_dir, plan_of, at_scale):
    plan = plan_of(QUERIES[name](spark, data_dir))
    shuffles = re.findall(r"\) Exchange\nInput .*payment_id.*\nArguments: (.*)", plan)
    assert len(shuffles) == 1 and "_slice" in shuffles[0]


def test_skewed_group_with_float_key_is_shuffled_once(
    spark, awkward_dir, plan_of, at_scale
):
    plan = plan_of(QUERIES["double_charge_candidates"](spark, awkward_dir))
    shuffles = re.findall(r"\) Exchange\nInput .*payment_id.*\nArguments: (.*)", plan)
    assert len(shuffles) == 1 and "_slice" in shuffles[0]


@pytest.mark.parametrize(
    "name", ["customer_location_history", "customer_running_spend"]
)
def test_window_queries_scan_and_shuffle_once_without_skew(
    name, spark, data_dir, plan_of
):
    operators = parse_plan_operators(plan_of(QUERIES[name](spark, data_dir)))
    assert operators.count("Scan") == operators.count("Exchange") == 1


def test_top_customers_uses_partial_window_group_limit(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["top_customers_per_country"](spark, data_dir))
    assert "row_number(), 10, Partial" in plan
