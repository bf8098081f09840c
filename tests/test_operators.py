"""Test the generic operators against equivalent built-in window functions and joins."""

import math
import random
from collections import Counter
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    spark_partition_id,
    struct,
)

from saleslens import settings
from saleslens.functions.ordering import desc_nulls_last_key, asc_nulls_last_key
from saleslens.operators.joins import LookupTable, fits_broadcast, null_safe_join
from saleslens.operators.ordered import (
    Running,
    with_rank,
    with_row_number,
    with_running_aggregates,
)
from saleslens.operators.picking import (
    first_per_group,
    last_per_group,
    top_n_per_group,
    top_n_rows,
)
from saleslens.operators.quantiles import exact_quantiles, value_counts
from saleslens.operators.repeats import deduplicate_stream
from saleslens.operators.row_ids import select_with_row_ids
from saleslens.operators.series import fill_missing_days
from saleslens.operators.sessions import build_partial_sessions, merge_partial_sessions
from saleslens.operators.slicing import SLICE_COLUMN, RangeSlicer
from saleslens.operators.totals import SlidingWindows, aggregate_by_window
from tests.compare import assert_rows, collect_rows
from tests.samples import timestamp_at, make_payment, make_payments_df


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a unique ``id``, a skewed ``team`` and many ties in ``score``."""
    rng = random.Random(3)
    teams = ["hot"] * 6 + ["a", 'b"', "", None]
    scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        *[2.0] * 8,
        *map(float, range(-5, 20)),
    ]
    columns = {
        "id": range(400),
        "team": rng.choices(teams, k=400),
        "score": rng.choices(scores, k=400),
    }
    return spark.createDataFrame(pa.table(columns))


def test_running_aggregates_match_window_functions(rows, at_scale):
    aggregates = {
        "total": Running(F.sum, "score"),
        "best_before": Running(F.max, "id", exclusive=True),
        "rest": Running(F.sum, "id", backward=True),
        "lowest_after": Running(F.min, "score", backward=True, exclusive=True),
    }
    over = "OVER (PARTITION BY team ORDER BY score, id ROWS BETWEEN"
    expected = rows.selectExpr(
        "*",
        f"sum(score) {over} UNBOUNDED PRECEDING AND CURRENT ROW)",
        f"max(id) {over} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"sum(id) {over} CURRENT ROW AND UNBOUNDED FOLLOWING)",
        f"min(score) {over} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_rows(
        with_running_aggregates(rows, ["team"], ["score", "id"], **aggregates),
        collect_rows(expected),
    )


def test_global_row_number_supports_mixed_sort_directions(rows, at_scale):
    order_by = "score DESC NULLS LAST, team NULLS LAST, id"
    assert_rows(
        with_row_number(
            rows, [], [desc_nulls_last_key("score"), asc_nulls_last_key("team"), "id"]
        ),
        collect_rows(rows.selectExpr("*", f"row_number() OVER (ORDER BY {order_by})")),
    )


def test_tied_rows_get_same_rank(rows, at_scale):
    assert_rows(
        with_rank(rows, ["team"], ["score"], "place"),
        collect_rows(
            rows.selectExpr("*", "rank() OVER (PARTITION BY team ORDER BY score)")
        ),
    )


def test_duplicate_rows_are_distributed_across_slices(spark, at_scale):
    duplicates = select_with_row_ids(spark.range(3000).selectExpr("1 AS team"), "team")
    sizes = Counter(
        collect_rows(
            RangeSlicer(duplicates, ["team"], ["team"])
            .assign(duplicates)
            .select(SLICE_COLUMN)
        )
    )
    assert max(sizes.values()) < 3000 / 8
    numbered = with_row_number(duplicates, ["team"], ["team"])
    assert_rows(numbered.select("row_no"), [(row_no,) for row_no in range(1, 3001)])


def test_only_skewed_groups_are_sliced(spark, at_scale):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id DIV 5) AS team")
    sliced = RangeSlicer(df, ["team"], ["id"]).assign(df)
    assert_rows(sliced.filter(col(SLICE_COLUMN) > 0).select("team").distinct(), [(-1,)])
    assert not RangeSlicer(df.filter("team >= 0"), ["team"], ["id"]).has_cuts


def test_exact_quantiles_use_nearest_rank(rows, at_scale):
    quantiles = {
        "low": Fraction(1, 1000),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    finite_scores = rows.filter("abs(score) < 100")
    expected = [
        (
            team,
            *(
                sorted(scores)[math.ceil(q * len(scores)) - 1]
                for q in quantiles.values()
            ),
        )
        for team, scores in collect_rows(
            finite_scores.groupBy("team").agg(collect_list("score"))
        )
    ]
    counts = value_counts(finite_scores, ["team"], "score")
    assert_rows(exact_quantiles(counts, ["team"], "score", quantiles), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("small", [True, False])
def test_broadcast_and_salted_lookup_joins_are_null_safe(spark, rows, how, small):
    team_ids = {"hot": 1, None: 2, "unused": 3}
    lookup = spark.createDataFrame(
        pa.table({"team": [*team_ids], "number": [*team_ids.values()]})
    )
    facts = rows.select("id", "team")
    expected = {
        "inner": [
            (*row, team_ids[row[1]])
            for row in collect_rows(facts)
            if row[1] in team_ids
        ],
        "left": [(*row, team_ids.get(row[1])) for row in collect_rows(facts)],
        "semi": [row for row in collect_rows(facts) if row[1] in team_ids],
        "anti": [row for row in collect_rows(facts) if row[1] not in team_ids],
    }
    assert_rows(LookupTable(lookup, ["team"], small).join(facts, how), expected[how])


def test_lookup_too_large_to_broadcast_salts_skewed_key(spark, at_scale):
    facts = spark.range(40_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup = spark.range(40_000).selectExpr("id AS key", "id AS value")

    def get_max_partition_size(df):
        return max(Counter(collect_rows(df.select(spark_partition_id()))).values())

    shuffle_conf = {
        settings.SHUFFLE_PARTITIONS: "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings.applied(spark, shuffle_conf):
        assert get_max_partition_size(null_safe_join(facts, lookup, ["key"])) > 20_000
        assert get_max_partition_size(LookupTable(lookup, ["key"]).join(facts)) < 8_000


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    with settings.applied(spark, {settings.BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(spark.range(3).selectExpr("repeat('x', 10) AS text"))
        assert not fits_broadcast(spark.range(3).selectExpr("repeat('x', 500) AS text"))
        assert not fits_broadcast(
            spark.range(3).selectExpr("sequence(1, 500) AS numbers")
        )


def reference_top_n(df, order_by, limit):
    row_number_expr = (
        f"row_number() OVER (PARTITION BY team ORDER BY {order_by}) AS row_no"
    )
    return df.selectExpr("*", row_number_expr).filter(f"row_no <= {limit}")


def test_first_and_last_per_group_treat_null_as_lowest(rows):
    first = reference_top_n(rows, "score, id", 1)
    last = reference_top_n(rows, "score DESC, id DESC", 1)
    assert_rows(
        first_per_group(rows, ["team"], ["score", "id"]),
        collect_rows(first.drop("row_no")),
    )
    assert_rows(
        last_per_group(rows, ["team"], ["score", "id"]),
        collect_rows(last.drop("row_no")),
    )


def test_top_n_per_group_ranks_across_partitions(rows):
    assert_rows(
        top_n_per_group(rows.repartition(7), ["team"], [desc("score"), asc("id")], 5),
        collect_rows(reference_top_n(rows, "score DESC, id", 5)),
    )


def test_top_n_rows_adds_row_numbers(rows):
    assert collect_rows(top_n_rows(rows.select("id"), [desc("id")], 2)) == [
        (1, 399),
        (2, 398),
    ]


def test_deduplication_handles_null_and_nested_keys(rows):
    keyed = rows.select("team", struct("score").alias("result"))
    assert_rows(
        deduplicate_stream(keyed, ["team", "result"]).select("team", "result.score"),
        collect_rows(rows.select("team", "score").distinct()),
    )


def test_missing_days_are_filled_only_within_group_date_range(spark):
    days = [date(2024, 2, 28), date(2024, 3, 1), date(2024, 5, 5)]
    daily_sales = pa.table(
        {"team": [None, None, "a"], "day": days, "sales": [1.0, None, 3.0]}
    )
    assert_rows(
        fill_missing_days(spark.createDataFrame(daily_sales), ["team"], "day"),
        [
            (None, days[0], 1.0),
            (None, date(2024, 2, 29), 0.0),
            (None, days[1], 0.0),
            ("a", days[2], 3.0),
        ],
    )


def test_event_exactly_at_gap_duration_extends_session(spark):
    events = make_payments_df(
        spark,
        [make_payment(payment_date=timestamp_at(m)) for m in (3, 13, 23, 33.001, 34)],
    )
    partial_sessions = build_partial_sessions(
        events, ["customer_id"], "payment_date", 10, expr("count(*) AS n")
    )
    assert_rows(
        merge_partial_sessions(partial_sessions, ["customer_id"], F.sum("n")),
        [
            (7, timestamp_at(3), timestamp_at(33), 3),
            (7, timestamp_at(33.001), timestamp_at(44), 2),
        ],
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    payments = make_payments_df(
        spark,
        [make_payment(payment_date=timestamp_at(10)), make_payment(payment_date=None)],
    )
    assert_rows(
        aggregate_by_window(payments, "payment_date", keys=[]),
        [
            (timestamp_at(5), timestamp_at(15), 5.0, 1),
            (timestamp_at(10), timestamp_at(20), 5.0, 1),
        ],
    )
    hourly = SlidingWindows("1 hour", "1 hour")
    assert_rows(
        aggregate_by_window(payments, "payment_date", hourly, keys=[]),
        [(timestamp_at(0), timestamp_at(60), 5.0, 1)],
    )
