"""Tests for models: parity with brute-force implementations, holdout accuracy and absence of data leakage."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from orderlens.models import (
    customer_outlook,
    decomposition,
    delivery_risk,
    demand,
    recommendations,
    risk_factors,
    root_causes,
    segments,
    training,
)
from orderlens.queries import models as queries
from orderlens.sources.tables import create_small_dataframe
from tests import samples
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.samples import order


def to_pandas(df) -> pd.DataFrame:
    decimal_casts = {
        name: col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


def read_quality_metrics(model_dir: Path) -> dict:
    return json.loads(
        "".join(
            part_file.read_text()
            for part_file in (model_dir / "quality").glob("*.json")
        )
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(probabilities, labels) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_failure_model_beats_base_rate_on_holdout(medium_orders, tmp_path):
    scored_pdf = to_pandas(
        delivery_risk.backtest_failure_model(medium_orders, tmp_path)
    )
    is_failed = scored_pdf.delivered == 0
    train_df = medium_orders.where(
        col("order_date") <= training.holdout_cutoff(medium_orders, 90)
    )
    base_rate = 1 - train_df.agg(avg("delivered")).first()[0]

    assert len(scored_pdf) == medium_orders.count() - train_df.count()
    assert roc_auc(scored_pdf.failure_probability, is_failed) >= 0.68
    assert log_loss(scored_pdf.failure_probability, is_failed) < log_loss(
        base_rate, is_failed
    )
    metrics = read_quality_metrics(tmp_path)
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(scored_pdf.failure_probability, is_failed)
    )
    assert metrics["log_loss"] == pytest.approx(
        log_loss(scored_pdf.failure_probability, is_failed)
    )


def test_failure_model_ignores_holdout_labels_and_scores_unseen_categories(
    spark, tmp_path
):
    def predict_probabilities(holdout_label: int) -> list[tuple]:
        holdout_rows = [
            order(20, 77, "2024-09-01", "Unseen", "12.00", "Barter", holdout_label),
            order(21, day="2024-09-02"),
        ]
        scored_df = delivery_risk.backtest_failure_model(
            samples.orders(spark, samples.NINE_ORDERS + holdout_rows), tmp_path
        )
        return collect_rows(scored_df, "order_id", "failure_probability")

    scores_if_delivered = predict_probabilities(1)
    assert len(scores_if_delivered) == 2 and all(
        0 < probability < 1 for _, probability in scores_if_delivered
    )
    assert_same_rows(predict_probabilities(0), scores_if_delivered)


def test_failure_model_fits_coefficient_for_most_frequent_of_many_categories(
    spark, tmp_path
):
    days = [f"2023-{month:02}-{day:02}" for month in range(1, 13) for day in (1, 2)]
    rare_rows = [
        order(0, day=day, category=f"Quiet {i}") for i in range(199) for day in days
    ]
    frequent_rows = [
        order(0, day=days[0], category="Busy", delivered=i % 2) for i in range(6000)
    ]
    delivery_risk.train_failure_model(
        samples.orders(spark, rare_rows + frequent_rows), tmp_path
    )
    scoring_rows = [
        order(i, day=days[0], category=name)
        for i, name in enumerate(["Busy", "Unseen"])
    ]
    scored_df = delivery_risk.score_orders(
        samples.orders(spark, scoring_rows), tmp_path
    ).orderBy("order_id")
    frequent_score, unseen_score = collect_column(scored_df, "failure_probability")
    assert frequent_score == pytest.approx(0.5, abs=0.02) and unseen_score < 0.2


def test_return_model_beats_constant_baseline_on_holdout(medium_orders, tmp_path):
    scored_pdf = to_pandas(
        customer_outlook.backtest_return_model(medium_orders, tmp_path)
    )
    assert scored_pdf.return_probability.between(0, 1).all()
    assert roc_auc(scored_pdf.return_probability, scored_pdf.returned) >= 0.8
    assert (
        (scored_pdf.return_probability - scored_pdf.returned) ** 2
    ).mean() < scored_pdf.returned.var(ddof=0)
    assert read_quality_metrics(tmp_path)["rows"] == len(scored_pdf)


def test_value_model_predicts_total_revenue_and_top_decile(medium_orders, tmp_path):
    scored_pdf = to_pandas(
        customer_outlook.backtest_value_model(medium_orders, tmp_path)
    )
    top_decile_pdf = scored_pdf.sort_values(
        ["predicted_revenue", "customer_id"], ascending=[False, True]
    )[: len(scored_pdf) // 10]
    revenue_share = (
        top_decile_pdf.actual_revenue.sum() / scored_pdf.actual_revenue.sum()
    )
    assert (
        np.isfinite(scored_pdf.predicted_revenue).all()
        and (scored_pdf.predicted_revenue >= 0).all()
    )
    assert scored_pdf.predicted_revenue.sum() == pytest.approx(
        scored_pdf.actual_revenue.sum(), rel=0.35
    )
    assert revenue_share >= 0.5
    assert read_quality_metrics(tmp_path)["top_tenth_share"] == pytest.approx(
        revenue_share, abs=0.01
    )


def test_snapshots_do_not_leak_data_after_cutoff(nine_orders):
    cutoff = date(2023, 12, 31)
    history_df, snapshot_df = customer_outlook.build_customer_snapshots(
        nine_orders, cutoff
    )
    expected_history_df, expected_snapshot_df = (
        customer_outlook.build_customer_snapshots(
            nine_orders.where(col("order_date") <= cutoff), cutoff
        )
    )

    assert_same_rows(history_df, expected_history_df)
    assert_same_rows(
        snapshot_df.drop("next_orders", "next_cents"),
        expected_snapshot_df.drop("next_orders", "next_cents"),
    )
    assert_same_rows(
        snapshot_df.select(
            "customer_id",
            "past_orders",
            "past_cents",
            "recency_days",
            "next_orders",
            "next_cents",
        ),
        [
            (1, 3, 7000, 260, 0, 0),
            (2, 2, 7000, 333, 0, 0),
            (3, 1, 3000, 259, 0, 0),
            (4, 1, 20000, 0, 1, 3225),
        ],
    )


def test_snapshots_cover_history_since_first_order(spark):
    order_rows = [
        order(1, day="2020-01-01"),
        order(2, day="2020-04-15", value="7.00"),
        order(3, day="2020-04-20"),
    ]
    history_df, _ = customer_outlook.build_customer_snapshots(
        samples.orders(spark, order_rows), date(2020, 1, 1) + timedelta(1000)
    )
    first_snapshot, *later_snapshots = collect_rows(
        history_df.orderBy("tenure_days").drop("customer_id")
    )
    assert (
        first_snapshot == (1, 1000, 10, 10, 1, 1, 0, 0) and len(later_snapshots) == 10
    )
    assert later_snapshots[:2] == [
        (1, 1000, 100, 100, 0, 1, 2, 1700),
        (3, 2700, 80, 190, 2, 3, 0, 0),
    ]


@pytest.mark.parametrize(
    ("backtest", "prediction"),
    [
        (delivery_risk.backtest_failure_model, "failure_probability"),
        (customer_outlook.backtest_return_model, "return_probability"),
        (customer_outlook.backtest_value_model, "predicted_revenue"),
        (demand.backtest_demand, "forecast_revenue"),
    ],
)
def test_models_predict_from_single_training_order(
    spark, tmp_path, backtest, prediction
):
    orders_df = samples.orders(
        spark, [order(1, day="2024-01-01", value="0.00"), order(2, day="2024-04-15")]
    )
    predictions = collect_column(backtest(orders_df, tmp_path), prediction)
    assert predictions and all(0 <= value <= 1 for value in predictions)


def test_demand_forecast_beats_trailing_mean_baseline(medium_orders, tmp_path):
    forecast_pdf = to_pandas(demand.backtest_demand(medium_orders, tmp_path))
    orders_pdf = to_pandas(medium_orders)
    cutoff = orders_pdf.order_date.max() - timedelta(28)
    recent_by_category = (
        orders_pdf[orders_pdf.order_date.between(cutoff - timedelta(27), cutoff)]
        .groupby("product_category")
        .order_value
    )

    assert (
        len(forecast_pdf)
        == 28 * orders_pdf[orders_pdf.order_date <= cutoff].product_category.nunique()
    )
    assert forecast_pdf.actual_orders.sum() == (orders_pdf.order_date > cutoff).sum()
    for measure, recent_total in [
        ("orders", recent_by_category.size()),
        ("revenue", recent_by_category.sum()),
    ]:
        actual = forecast_pdf[f"actual_{measure}"]
        naive_error = (
            (forecast_pdf.product_category.map(recent_total / 28).fillna(0) - actual)
            .abs()
            .mean()
        )
        assert (forecast_pdf[f"forecast_{measure}"] - actual).abs().mean() < naive_error
        assert read_quality_metrics(tmp_path)[
            f"naive_{measure}_error"
        ] == pytest.approx(naive_error)


def test_demand_forecast_does_not_leak_data_after_cutoff(small_orders):
    cutoff = date(2024, 6, 30)
    expected_df = demand.forecast_demand(
        small_orders.where(col("order_date") <= cutoff), cutoff
    )
    assert_same_rows(demand.forecast_demand(small_orders, cutoff), expected_df)


def brute_force_tiers(orders_pdf: pd.DataFrame, max_passes: int) -> list[tuple]:
    totals = orders_pdf.groupby("customer_id").order_value.sum().round(2)
    x = np.log1p(totals.to_numpy())
    centroids, labels = np.quantile(x, [1 / 6, 1 / 2, 5 / 6]), None
    for _ in range(max_passes):
        previous_labels, labels = labels, np.abs(x[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [
                x[labels == n].mean() if (labels == n).any() else centroids[n]
                for n in range(3)
            ]
        )
        if previous_labels is not None and (previous_labels == labels).all():
            break
    tier_names = ("low", "mid", "high")
    return [
        (int(customer_id), tier_names[n], float(centroids[n]))
        for customer_id, n in zip(totals.index, labels, strict=True)
    ]


@pytest.mark.parametrize("max_passes", [1, 20])
def test_spend_tier_clusters_match_reference_k_means(small_orders, max_passes):
    tiers_df = segments.spend_tier_clusters(small_orders, max_passes).select(
        "customer_id", "tier", "tier_centre"
    )
    assert_same_rows(tiers_df, brute_force_tiers(to_pandas(small_orders), max_passes))


def test_equal_totals_are_assigned_to_lowest_tier(spark):
    orders_df = samples.orders(spark, [order(i, i, value="0.10") for i in range(7)])
    assert set(collect_column(segments.spend_tier_clusters(orders_df), "tier")) == {
        "low"
    }


def test_behaviour_segments_are_compact_ordered_and_apply_to_new_customers(
    spark, small_orders, tmp_path
):
    segments_pdf = to_pandas(
        segments.customer_behaviour_segments(small_orders, tmp_path)
    )
    features = np.log1p(segments_pdf[["recency_days", "total_orders", "total_revenue"]])
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    mean_revenue = segments_pdf.groupby("segment").total_revenue.mean()

    assert inertia <= 0.42 * (features**2).to_numpy().sum()
    centroids = features.groupby(segments_pdf.segment).mean().to_numpy()
    nearest_segment = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_segment == segments_pdf.segment).all()
    assert (
        list(mean_revenue.index) == [1, 2, 3, 4]
        and mean_revenue.is_monotonic_decreasing
    )
    new_customers_df = create_small_dataframe(
        spark,
        [(2, 60, 400_000), (1100, 1, 300)],
        "recency_days int, orders bigint, cents bigint",
    )
    assert collect_column(
        segments.assign_segments(new_customers_df, tmp_path), "segment"
    ) == [1, 4]


def test_behaviour_segments_accept_identical_customers(spark, tmp_path):
    orders_df = samples.orders(spark, [order(i, i) for i in range(3)])
    assert collect_column(
        segments.customer_behaviour_segments(orders_df, tmp_path), "segment"
    ) == [1, 1, 1]


def brute_force_factors(orders_pdf: pd.DataFrame, max_passes: int) -> list[tuple]:
    weekday = pd.to_datetime(orders_pdf.order_date).dt.day_name()
    orders_pdf = orders_pdf.assign(
        weekday=weekday, failed=1 - orders_pdf.delivered.astype(int)
    )
    factors = {
        dimension: pd.Series(1.0, sorted(set(orders_pdf[dimension])))
        for dimension in risk_factors.DIMENSIONS
    }
    for _ in range(max_passes):
        previous_factors = dict(factors)
        for dimension in factors:
            expected = orders_pdf.failed.mean() * np.prod(
                [orders_pdf[d].map(f) for d, f in factors.items()], axis=0
            )
            sums = (
                orders_pdf.assign(expected=expected)
                .groupby(dimension)[["failed", "expected"]]
                .sum()
            )
            factors[dimension] = factors[dimension] * (
                sums.failed / sums.expected
            ).where(sums.expected > 0, 1)
        if (
            max(
                (factors[dimension] - previous_factors[dimension]).abs().max()
                for dimension in factors
            )
            <= 1e-9
        ):
            break
    return [
        (
            dimension,
            level,
            len(group),
            int(group.failed.sum()),
            float(factors[dimension][level]),
        )
        for dimension in factors
        for level, group in orders_pdf.groupby(dimension)
    ]


def test_risk_factors_match_row_level_reference_fit(small_orders):
    factors_df = risk_factors.adjusted_failure_factors(small_orders)
    assert_same_rows(factors_df, brute_force_factors(to_pandas(small_orders), 100))


def test_risk_factors_match_reference_without_broadcast_joins(
    nine_orders, without_broadcasts
):
    factors_df = risk_factors.adjusted_failure_factors(nine_orders, max_passes=3)
    assert_same_rows(factors_df, brute_force_factors(to_pandas(nine_orders), 3))


def test_risk_factors_equal_one_without_failures(spark):
    factors_df = risk_factors.adjusted_failure_factors(
        samples.orders(spark, [order(1), order(2)])
    )
    assert collect_column(factors_df, "risk_factor") == [1.0, 1.0, 1.0]


def random_orders(failure_probability) -> list[tuple]:
    rng, rows = random.Random(5), []
    for order_id in range(4000):
        day = date(2024, 1, 1) + timedelta(rng.randrange(120))
        row = order(
            order_id,
            order_id // 2,
            str(day),
            rng.choice("ABCDEF"),
            rng.choice(["9", "60", "120", "400"]),
        )
        rows.append((*row[:5], rng.choice("XYZ")))
    return [(*row, int(rng.random() >= failure_probability(row))) for row in rows]


def test_root_causes_detect_injected_failures_and_cover_all_orders(spark):
    def is_high_value_method_x(row):
        return row[5] == "X" and row[4] >= 100

    def is_category_b_in_march(row):
        return row[3] == "B" and row[2].month == 3

    rows = random_orders(
        lambda row: (
            0.5 if is_high_value_method_x(row) or is_category_b_in_march(row) else 0.02
        )
    )
    first_segment, second_segment, remainder = root_causes.failure_root_cause_segments(
        samples.orders(spark, rows)
    ).collect()

    assert first_segment.rule == 'payment_method = "X" and order_value >= 100'
    assert second_segment.rule.startswith('product_category = "B" and month')
    assert first_segment.total_orders == sum(map(is_high_value_method_x, rows))
    assert second_segment.failed_deliveries == sum(
        is_category_b_in_march(row) and not is_high_value_method_x(row) and not row[6]
        for row in rows
    )
    assert (
        first_segment.total_orders
        + second_segment.total_orders
        + remainder.total_orders
        == len(rows)
    )
    assert remainder.lift < 1 < second_segment.lift


def test_root_causes_find_no_spurious_rules_for_random_failures(spark):
    segments_df = root_causes.failure_root_cause_segments(
        samples.orders(spark, random_orders(lambda row: 0.05))
    )
    assert collect_rows(segments_df, "rule", "total_orders") == [
        ("all other orders", 4000)
    ]


def test_descriptive_models_return_no_rows_for_empty_input(no_orders, tmp_path):
    assert segments.spend_tier_clusters(no_orders).isEmpty()
    assert segments.customer_behaviour_segments(no_orders, tmp_path).isEmpty()
    assert risk_factors.adjusted_failure_factors(no_orders).isEmpty()
    assert root_causes.failure_root_cause_segments(no_orders).isEmpty()
    assert decomposition.revenue_decomposition(no_orders).isEmpty()
    assert recommendations.backtest_recommendations(no_orders, tmp_path).isEmpty()


def test_recommendations_beat_best_seller_baseline_on_holdout(medium_orders, tmp_path):
    recommendations_pdf = to_pandas(
        recommendations.backtest_recommendations(medium_orders, tmp_path)
    )
    orders_pdf = to_pandas(medium_orders)
    is_train = orders_pdf.order_date <= orders_pdf.order_date.max() - timedelta(90)
    holdout_pdf = orders_pdf[
        ~is_train & orders_pdf.customer_id.isin(orders_pdf.customer_id[is_train])
    ]
    best_sellers = orders_pdf.product_category[is_train].value_counts().index[:3]
    baseline = (
        holdout_pdf.product_category.isin(best_sellers)
        .groupby(holdout_pdf.customer_id)
        .mean()
        .mean()
    )
    hit_share = (
        recommendations_pdf.later_category_orders / recommendations_pdf.later_orders
    ).sum() / holdout_pdf.customer_id.nunique()

    assert (
        len(recommendations_pdf.drop_duplicates(["customer_id", "product_category"]))
        == 3 * orders_pdf.customer_id[is_train].nunique()
    )
    assert hit_share >= 1.1 * baseline
    expected = {
        "rows": holdout_pdf.customer_id.nunique(),
        "best_sellers_hit_share": baseline,
        "hit_share": hit_share,
    }
    assert read_quality_metrics(tmp_path) == pytest.approx(expected)


def test_recommendations_blend_customer_history_with_best_sellers_and_ignore_holdout(
    spark, tmp_path
):
    train_rows = (
        [order(0, 1, category="Maps")] * 6
        + [order(0, 2, category="Rugs")] * 4
        + [order(0, 3, category="Kites")]
    )
    holdout_rows = [
        order(0, customer_id, "2024-06-01", category)
        for customer_id, category in [(3, "Rugs"), (3, "Bells"), (4, "Bells")] * 9
    ]
    recommendations_df = recommendations.backtest_recommendations(
        samples.orders(spark, train_rows + holdout_rows), tmp_path, count=2
    )
    expected_top_ranked = [
        (1, 1, "Maps", 0, 0),
        (2, 1, "Rugs", 0, 0),
        (3, 1, "Maps", 18, 0),
    ]
    assert_same_rows(
        recommendations_df,
        [
            *expected_top_ranked,
            (1, 2, "Rugs", 0, 0),
            (2, 2, "Maps", 0, 0),
            (3, 2, "Rugs", 18, 9),
        ],
    )


def test_decomposition_detects_weekly_seasonality_and_spike(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(140)]
    order_rows = [
        order(0, day=str(day), value="80" if day.weekday() == 5 else "10")
        for day in days
    ]
    order_rows.append(order(0, day="2024-02-14", category="Rugs", value="140"))
    components_pdf = to_pandas(
        decomposition.revenue_decomposition(samples.orders(spark, order_rows))
    ).fillna("overall")
    seasonal_pdf = components_pdf[components_pdf.product_category == "Maps"]

    assert (
        len(components_pdf) == 3 * 140
        and set(seasonal_pdf.trend) == {20}
        and set(seasonal_pdf.weekday_factor) == {0.5, 4}
    )
    assert np.allclose(
        *components_pdf.groupby("product_category")[["revenue", "expected_revenue"]]
        .sum()
        .to_numpy()
        .T
    )
    spikes_pdf = components_pdf[components_pdf.spike]
    assert sorted(spikes_pdf.product_category) == ["Rugs", "overall"] and set(
        spikes_pdf.order_date
    ) == {date(2024, 2, 14)}
