"""Tests that compare approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from saleslens.plans.estimates import customers, payments
from tests.compare import assert_rows, collect_rows, select
from tests.samples import make_payment, make_payments_df, write_tables


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_customers_per_country(spark, folder):
    exact = select(
        folder,
        """SELECT country, count(amount), sum(amount), count(DISTINCT customer_id)
        FROM payment_history GROUP BY country""",
    )
    actual = collect_rows(customers.approx_customers_per_country(spark, folder))
    assert_rows([row[:3] for row in actual], [row[:3] for row in exact])
    assert {row[0]: row[3] for row in actual} == {
        row[0]: approx_count(row[3]) for row in exact
    }


def test_sketch_is_accurate_at_high_cardinality(spark):
    payments_df = spark.range(600_000).selectExpr(
        "'Ur' country", "1F amount", "id DIV 2 customer_id"
    )
    assert customers.estimate_customers_per_country(
        payments_df
    ).first().customers == approx_count(300_000)


def test_rolling_customers(spark, folder):
    customers_by_day = defaultdict(list)
    for day, customer_id in select(
        folder,
        "SELECT timezone('UTC', payment_date)::DATE, customer_id FROM payment_history",
    ):
        if day and customer_id is not None:
            customers_by_day[day].append(customer_id)

    def count_active(end_date, days):
        return len(
            {
                c
                for day in customers_by_day
                if 0 <= (end_date - day).days < days
                for c in customers_by_day[day]
            }
        )

    assert sorted(collect_rows(customers.approx_rolling_customers(spark, folder))) == [
        (
            day,
            len(customers_by_day[day]),
            *(approx_count(count_active(day, days)) for days in (1, 7, 28)),
        )
        for day in sorted(customers_by_day)
    ]


def test_finds_heavy_hitter_among_many_infrequent_customers(spark):
    customer_expr = (
        "CASE id % 200 WHEN 0 THEN -1 WHEN 1 THEN if(id > 1, -2, id) ELSE id END"
    )
    df = spark.range(40_000).selectExpr(f"{customer_expr} AS customer_id")
    assert_rows(customers.find_heavy_hitters(df), [(-1, 200, 40_000)])


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, folder):
    amounts = dict(
        select(
            folder,
            """SELECT country, list(amount ORDER BY amount) FROM topic_payments
            WHERE isfinite(amount) GROUP BY country""",
        )
    )
    actual = collect_rows(payments.approx_amount_quantiles(spark, folder))
    assert_rows(
        [row[:3] for row in actual],
        [
            (country, pct, len(amounts[country]))
            for country in amounts
            for pct in (50, 90, 99)
        ],
    )
    for country, pct, orders, estimate in actual:
        ranks = [
            rank
            for rank, amount in enumerate(amounts[country], 1)
            if amount == estimate
        ]
        rank_error = min(abs(rank - math.ceil(pct * orders / 100)) for rank in ranks)
        assert rank_error <= 0.005 * orders + 1


def test_stratified_sample_is_subset_with_expected_sizes_and_weights(spark, folder):
    history = select(folder, "SELECT country, * EXCLUDE country FROM payment_history")
    stratum_sizes = Counter(row[0] for row in history)
    sample = collect_rows(payments.sample_payments_by_country(spark, folder))
    assert_rows(
        [row[:3] for row in sample],
        [
            (country, index + 1, size / min(size, 100))
            for country, size in stratum_sizes.items()
            for index in range(min(size, 100))
        ],
    )

    def to_multiset(rows):
        return Counter(tuple(map(str, row)) for row in rows)

    assert to_multiset((row[0], *row[3:]) for row in sample) <= to_multiset(history)


def test_sample_is_not_biased_by_amount(spark, data_dir):
    query = (
        "SELECT country, list_sort(list(coalesce(amount, -1e38))) FROM payment_history"
    )
    amounts = dict(select(data_dir, f"{query} GROUP BY country HAVING count(*) > 100"))
    sample_df = payments.sample_payments_by_country(spark, data_dir).filter(
        "weight > 1"
    )
    ranks = [
        (bisect_left(amounts[country], amount) + bisect_right(amounts[country], amount))
        / (2 * len(amounts[country]))
        for country, amount in collect_rows(
            sample_df.selectExpr("country", "nvl(amount, -1e38)")
        )
    ]
    assert mean(ranks) == pytest.approx(0.5, abs=1.5 / math.sqrt(len(ranks)))


def test_duplicate_rows_are_sampled_individually(spark):
    rows = [make_payment(0)] * 1000 + [make_payment(n) for n in range(1, 1001)]
    sample_df = payments.draw_audit_sample(make_payments_df(spark, rows))
    assert 30 <= sample_df.filter("payment_id = 0").count() <= 70


def test_sample_is_independent_of_row_order_and_file_layout(spark, tmp_path):
    rows = [make_payment(n % 300, city=None) for n in range(900)] + [
        make_payment(district=None)
    ]
    original_dir = write_tables(tmp_path / "one", payment_history=rows)
    reordered_dir = tmp_path / "other"
    reordered_df = make_payments_df(spark, rows[::-1]).repartition(5)
    reordered_df.write.parquet(str(reordered_dir / "payment_history.parquet"))
    assert_rows(
        payments.sample_payments_by_country(spark, original_dir),
        collect_rows(payments.sample_payments_by_country(spark, str(reordered_dir))),
    )


def test_sample_is_determined_by_seed(spark, awkward_dir):
    baseline, same_seed_sample, other_seed_sample = (
        sorted(
            map(
                str,
                collect_rows(
                    payments.sample_payments_by_country(spark, awkward_dir, seed)
                ),
            )
        )
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_sample != other_seed_sample
