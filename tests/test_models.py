"""Test the models against brute-force implementations or post-cutoff holdout data."""

import math
from collections import defaultdict
from datetime import UTC, datetime, time, timedelta

import numpy as np
import pytest

from saleslens.plans.models import customer_return, forecast
from saleslens.plans.models.amount_limits import (
    clipped_amount_limits,
    compute_sigma_clipped_ranges,
)
from saleslens.plans.models.anomalies import PaymentAnomalyModel, payment_anomaly_scores
from saleslens.plans.models.price_tiers import amount_tiers, compute_price_tiers
from saleslens.plans.models.segments import (
    assign_segments,
    compute_rfm_features,
    customer_segments,
)
from saleslens.sources import datasets
from tests.compare import assert_rows, printed_rows, collect_rows, select
from tests.samples import timestamp_at, make_payment, make_payments_df

CUTOFF = forecast.DEFAULT_CUTOFF
BEFORE_CUTOFF = f"payment_date < '{CUTOFF} 00:00:00+00:00'"
POSITIVE_PAYMENTS_SQL = "FROM payment_history WHERE amount > 0 AND isfinite(amount)"


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def brute_force_tiers(amounts):
    amounts = np.sort(amounts)
    log_amounts = np.log(amounts)
    centroids = log_amounts[
        [math.ceil(octile * len(log_amounts) / 8) - 1 for octile in (1, 3, 5, 7)]
    ]
    tiers = None
    for _ in range(20):
        previous_tiers, tiers = tiers, np.abs(log_amounts[:, None] - centroids).argmin(
            axis=1
        )
        for tier in set(tiers):
            members = log_amounts[tiers == tier]
            centroids[tier] = members[0] + (members - members[0]).mean()
        if np.array_equal(previous_tiers, tiers):
            break
    return [
        (
            int(tier) + 1,
            math.exp(centroids[tier]),
            min(cluster),
            max(cluster),
            len(cluster),
            sum(cluster),
        )
        for tier in set(tiers)
        for cluster in [amounts[tiers == tier].tolist()]
    ]


def brute_force_limits(amounts):
    inliers, passes = np.array(amounts), 0
    while passes < 10 and inliers.min() < inliers.max():
        in_bounds = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if in_bounds.all():
            break
        inliers, passes = inliers[in_bounds], passes + 1
    return (
        len(amounts),
        len(inliers),
        passes,
        inliers.mean(),
        inliers.min(),
        inliers.max(),
    )


def test_price_tiers_match_brute_force(spark, folder):
    [(amounts,)] = select(folder, f"SELECT list(amount) {POSITIVE_PAYMENTS_SQL}")
    assert_rows(amount_tiers(spark, folder), brute_force_tiers(amounts))


def test_identical_amounts_produce_single_tier(spark):
    tiers = compute_price_tiers(make_payments_df(spark, [make_payment(amount=3.0)] * 7))
    assert_rows(tiers, [(1, 3.0, 3.0, 3.0, 7, 21.0)])


def test_amount_limits_match_brute_force(spark, folder):
    country_amounts = select(
        folder, f"SELECT country, list(amount) {POSITIVE_PAYMENTS_SQL} GROUP BY country"
    )
    assert_rows(
        clipped_amount_limits(spark, folder),
        [
            (country, *brute_force_limits(amounts))
            for country, amounts in country_amounts
        ],
    )


def test_sigma_clipping_stops_after_ten_passes(spark):
    amounts = [1.0] * 50 + [16.0**power for power in range(1, 14)]
    ranges = compute_sigma_clipped_ranges(
        make_payments_df(spark, [make_payment(amount=value) for value in amounts])
    )
    assert_rows(ranges, [("Orvia", 63, 53, 10, sum(amounts[:53]) / 53, 1.0, 4096.0)])


def test_forecast_beats_both_baselines_and_reports_metrics(spark, data_dir, capsys):
    sales = defaultdict(dict)
    for country, day, total in select(
        data_dir,
        """SELECT country, timezone('UTC', payment_date)::DATE, sum(amount) FROM payment_history
        WHERE isfinite(amount) AND country IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL""",
    ):
        sales[country][day] = total
    train_sales = {
        c: {d: total for d, total in days.items() if d < CUTOFF}
        for c, days in sales.items()
    }
    train_sales = {
        country: days for country, days in train_sales.items() if len(days) >= 28
    }
    horizon = [CUTOFF + timedelta(days) for days in range(28)]

    rows = collect_rows(forecast.forecast_country_sales(spark, data_dir))
    assert_rows(
        [row[:3] for row in rows],
        [(c, d, sales[c].get(d, 0.0)) for c in train_sales for d in horizon],
    )
    assert all(0 <= predicted < math.inf for *_, predicted in rows)

    error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
    baseline_dates = {
        day: CUTOFF + timedelta((day - CUTOFF).days % 7 - 7) for day in horizon
    }
    baseline_error = sum(
        abs(actual - train_sales[c].get(baseline_dates[day], 0))
        for c, day, actual, _ in rows
    )
    daily_totals = [
        np.sum([row[2:] for row in rows if row[1] == day], axis=0) for day in horizon
    ]
    training_days = (CUTOFF - min(map(min, train_sales.values()))).days
    mean_daily_sales = (
        sum(sum(days.values()) for days in train_sales.values()) / training_days
    )
    total_error = sum(abs(actual - predicted) for actual, predicted in daily_totals)
    total_baseline_error = sum(
        abs(actual - mean_daily_sales) for actual, _ in daily_totals
    )
    assert error < baseline_error and total_error < total_baseline_error

    _, *report_rows = printed_rows(capsys.readouterr().out)
    metrics = [float(cell) for row in report_rows for cell in row[2:]]
    assert metrics == pytest.approx(
        [error, baseline_error, total_error, total_baseline_error]
    )


def test_forecast_does_not_leak_future_data(spark, folder):
    history = datasets.history(spark, folder)
    with_holdout, without_holdout = (
        forecast.forecast_sales(
            forecast.aggregate_daily_country_sales(payments), CUTOFF
        ).drop("actual_sales")
        for payments in (history, history.filter(BEFORE_CUTOFF))
    )
    assert_rows(with_holdout, collect_rows(without_holdout))


def test_forecast_is_robust_to_single_day_duplicate_spike(spark):
    last_train_day = datetime.combine(CUTOFF - timedelta(1), time(), UTC)
    payments = [
        make_payment(payment_date=last_train_day - timedelta(days))
        for days in range(70)
    ] * 10
    daily_sales = forecast.aggregate_daily_country_sales(
        make_payments_df(spark, payments + payments[9:10] * 5000)
    )
    predicted = (
        forecast.forecast_sales(daily_sales, CUTOFF)
        .toArrow()["forecast_sales"]
        .to_pylist()
    )
    assert predicted == pytest.approx([50.0] * 28, rel=0.2)


def test_return_model_meets_quality_thresholds_and_reports_metrics(spark, data_dir):
    predictions = customer_return.predict_customer_return(spark, data_dir)
    rows = collect_rows(predictions)
    expected = select(
        data_dir,
        f"""SELECT customer_id, count(*) FILTER ({BEFORE_CUTOFF}) AS past,
            bool_or(NOT {BEFORE_CUTOFF} AND payment_date < '2024-07-01 00:00:00+00:00')
        FROM payment_history WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL
        GROUP BY customer_id HAVING past > 0""",
    )
    assert_rows([row[:3] for row in rows], expected)

    labels, probabilities = (
        np.array([row[column] for row in rows]) for column in (2, 3)
    )
    auc = (1 + np.sign(probabilities[labels, None] - probabilities[~labels]).mean()) / 2
    brier_score = np.mean((probabilities - labels) ** 2)
    assert auc >= 0.75 and brier_score <= 0.9 * labels.var()
    metrics = customer_return.evaluate_predictions(predictions)
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert metrics.squared_error == pytest.approx(brier_score)


@pytest.mark.parametrize(
    "days_before", [[5], [40], [40, 5]], ids=["none", "left", "returned"]
)
def test_return_model_handles_empty_or_single_class_training_data(spark, days_before):
    cutoff = datetime.combine(CUTOFF, time(), UTC)

    def predict_probability(num_customers):
        rows = [
            make_payment(customer_id=customer, payment_date=cutoff - timedelta(days))
            for customer in range(num_customers)
            for days in days_before
        ]
        predictions = customer_return.predict_return_probabilities(
            make_payments_df(spark, rows), CUTOFF
        )
        return predictions.first().probability

    small_sample_prob = predict_probability(1)
    large_sample_prob = predict_probability(50)
    assert 0.05 < small_sample_prob < 0.95 and 0 < large_sample_prob < 1
    if days_before == [5]:
        assert large_sample_prob == pytest.approx(small_sample_prob)
    else:
        assert (large_sample_prob > small_sample_prob) == (days_before == [40, 5])


def test_return_predictions_do_not_leak_future_data(spark, folder):
    history = datasets.history(spark, folder)
    with_holdout, without_holdout = (
        dict(collect_rows(predictions.select("customer_id", "probability")))
        for payments in (history, history.filter(BEFORE_CUTOFF))
        for predictions in [
            customer_return.predict_return_probabilities(payments, CUTOFF)
        ]
    )
    assert with_holdout == pytest.approx(without_holdout)
    assert all(0 <= probability <= 1 for probability in with_holdout.values())


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, data_dir):
    rows = collect_rows(customer_segments(spark, data_dir))
    expected = select(
        data_dir,
        f"""SELECT customer_id, count(*), avg(amount), max(max(day)) OVER () - max(day)
        FROM (SELECT *, timezone('UTC', payment_date)::DATE AS day {POSITIVE_PAYMENTS_SQL})
        WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id""",
    )
    assert_rows([row[:4] for row in rows], expected)

    features = np.log(
        [(orders, amount, 1 + recency) for _, orders, amount, recency, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in rows]) - 1
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()


@pytest.mark.parametrize("customers", [1, 3])
def test_customers_with_identical_features_share_segment(spark, customers):
    payments = make_payments_df(
        spark, [make_payment(customer_id=i) for i in range(customers)]
    )
    assert_rows(
        assign_segments(compute_rfm_features(payments)).select("segment"),
        [(1,)] * customers,
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    amounts = [2.0, 2.0, 50.0]
    rows = [
        make_payment(customer_id=i, amount=amount) for i, amount in enumerate(amounts)
    ]
    segments = assign_segments(compute_rfm_features(make_payments_df(spark, rows)))
    assert_rows(segments.groupBy("segment").count().select("count"), [(1,), (2,)])


def test_each_anomaly_type_increases_only_its_score_component(spark):
    history = [
        make_payment(
            customer_id=customer,
            amount=4.0 + days % 3,
            payment_date=timestamp_at(-1440 * days),
            city=city,
        )
        for days in range(200)
        for customer, city in [(7, "Ard"), (8, "Bree")]
    ]
    live_payments = [
        make_payment(1),
        make_payment(2, amount=500.0),
        make_payment(3, city="Bree"),
        make_payment(4, payment_date=timestamp_at(12 * 60)),
    ]
    scored = PaymentAnomalyModel(make_payments_df(spark, history)).score(
        make_payments_df(spark, live_payments)
    )
    flag_exprs = [
        f"{component}_surprise > 0.5" for component in ("amount", "place", "hour")
    ]
    assert_rows(
        scored.selectExpr("payment_id", *flag_exprs),
        [
            (1, False, False, False),
            (2, True, False, False),
            (3, False, True, False),
            (4, False, False, True),
        ],
    )


def test_inflated_amounts_get_higher_anomaly_scores(spark, data_dir):
    history = datasets.history(spark, data_dir)
    post_cutoff = history.filter(f"NOT {BEFORE_CUTOFF} AND amount > 0").selectExpr(
        "*", "explode(array(1, 100)) AS factor"
    )
    holdout = post_cutoff.withColumn("amount", post_cutoff.amount * post_cutoff.factor)
    scored = PaymentAnomalyModel(history.filter(BEFORE_CUTOFF)).score(holdout)
    factor, score = np.array(collect_rows(scored.select("factor", "score"))).T
    assert np.mean(score[factor > 1, None] > score[factor == 1]) > 0.95


def test_every_live_payment_gets_one_finite_score(spark, awkward_dir, at_scale):
    scored = payment_anomaly_scores(spark, awkward_dir)
    assert_rows(
        scored.selectExpr("msg_partition", "msg_offset", "score BETWEEN 0 AND 1e9"),
        select(
            awkward_dir,
            "SELECT msg_partition, msg_offset, true FROM live_payments WHERE amount IS NOT NULL",
        ),
    )
