"""Tests that approximate queries and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise
from types import SimpleNamespace

import pytest

from orderlens.operators import estimates
from orderlens.operators.sampling import stratified_sample
from orderlens.queries import estimates as queries
from orderlens.sources.csv_files import read_csv
from tests import samples
from tests.compare import assert_same_rows, collect_column
from tests.samples import order


@pytest.fixture(scope="module")
def order_rows(medium_orders):
    return medium_orders.collect()


def assert_rank_within(sorted_values, value, fraction, tolerance):
    assert bisect_left(sorted_values, value) < bisect_right(
        sorted_values, value
    ), "not one of the values"
    assert (
        bisect_left(sorted_values, value) / len(sorted_values) <= fraction + tolerance
    )
    assert (
        bisect_right(sorted_values, value) / len(sorted_values) >= fraction - tolerance
    )


def test_value_percentiles_are_within_rank_error(spark, medium_dir, order_rows):
    groups = defaultdict(list)
    for row in sorted(order_rows, key=lambda row: row.order_value):
        groups[row.product_category].append(row.order_value)
        groups[None].append(row.order_value)
    actual = queries.approx_value_percentiles(spark, medium_dir).collect()
    assert len(actual) == 4 * len(groups)
    for category, percent, order_count, value in actual:
        assert order_count == len(groups[category])
        assert_rank_within(groups[category], value, percent / 100, 0.001)


def test_value_band_totals_are_exact_for_reported_bounds(spark, medium_dir, order_rows):
    values = sorted(row.order_value for row in order_rows)
    bands = queries.approx_order_value_bands(spark, medium_dir).collect()
    for band, fraction in zip(bands[1:], (0.25, 0.5, 0.75, 0.9), strict=True):
        assert_rank_within(values, band.lower_bound, fraction, 0.001)
    starts = [bisect_left(values, band.lower_bound) for band in bands] + [len(values)]
    band_values = [values[start:end] for start, end in pairwise(starts)]
    assert [(band.orders, band.total_revenue) for band in bands] == [
        (len(part), sum(part)) for part in band_values
    ]
    failed_values = sorted(row.order_value for row in order_rows if not row.delivered)
    failed_starts = [bisect_left(failed_values, band.lower_bound) for band in bands] + [
        len(failed_values)
    ]
    assert [band.failed_deliveries for band in bands] == [
        end - start for start, end in pairwise(failed_starts)
    ]


def test_empty_bands_are_included(spark, no_orders):
    same_value_df = samples.orders(spark, [order(1), order(2)])
    assert collect_column(
        estimates.approx_order_value_bands(same_value_df), "orders"
    ) == [0, 0, 0, 0, 2]
    assert (
        collect_column(estimates.approx_order_value_bands(no_orders), "orders")
        == [0] * 5
    )


def test_customer_percentiles_are_within_rank_error_and_monotonic_in_revenue(
    spark, medium_dir, order_rows
):
    totals = Counter()
    for row in order_rows:
        totals[row.customer_id] += row.order_value
    sorted_totals = sorted(totals.values())
    actual = queries.approx_customer_percentile(spark, medium_dir).collect()
    assert {row.customer_id: row.total_revenue for row in actual} == dict(totals)
    cdf_points = sorted({(row.total_revenue, row.approx_percentile) for row in actual})
    assert all(
        low[0] < high[0] and low[1] <= high[1] for low, high in pairwise(cdf_points)
    )
    for revenue, percentile in cdf_points:
        assert_rank_within(sorted_totals, revenue, percentile, 0.005)


def test_active_customer_counts_are_within_tolerance(spark, medium_dir, order_rows):
    customer_ids = defaultdict(list)
    for row in order_rows:
        for period in (f"{row.order_date:%Y-%m}", f"{row.order_date:%Y}", "all"):
            customer_ids[period, row.product_category].append(row.customer_id)
            customer_ids[period, None].append(row.customer_id)
    actual = queries.approx_active_customers(spark, medium_dir).collect()
    assert len(actual) == len(customer_ids)
    for period, category, order_count, customer_count in actual:
        assert order_count == len(customer_ids[period, category])
        assert customer_count == pytest.approx(
            len(set(customer_ids[period, category])), rel=0.05, abs=2
        )


def test_weighted_sample_represents_all_orders(spark, medium_dir, order_rows):
    def get_stratum(row):
        return row.product_category, row.order_date.replace(day=1), row.delivered

    sizes = Counter(map(get_stratum, order_rows))
    sample = queries.dashboard_sample_extract(spark, medium_dir).collect()
    assert Counter(map(get_stratum, sample)) == {
        key: min(size, 100) for key, size in sizes.items()
    }
    assert all(
        row.weight == sizes[get_stratum(row)] / min(sizes[get_stratum(row)], 100)
        for row in sample
    )
    assert len({row[:7] for row in sample} & set(map(tuple, order_rows))) == len(sample)
    revenue = float(sum(row.order_value for row in order_rows))
    assert sum(row.weight * float(row.order_value) for row in sample) == pytest.approx(
        revenue, rel=0.05
    )


def test_sample_is_independent_of_partitioning_and_initial_threshold(
    spark, without_broadcasts
):
    orders_df = samples.orders(
        spark, [order(order_id, delivered=int(order_id > 2)) for order_id in range(300)]
    )
    baseline_df = stratified_sample(orders_df, per_stratum=10)
    assert baseline_df.count() == 13
    assert_same_rows(
        stratified_sample(orders_df.repartition(3), per_stratum=10, head_start=0.4),
        baseline_df,
    )


def test_exported_csv_matches_returned_sample(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "Scratch", lambda _: SimpleNamespace(folder=tmp_path))
    sample_df = queries.dashboard_sample_extract(spark, small_dir)
    assert_same_rows(
        read_csv(spark, tmp_path, "order_sample", sample_df.schema), sample_df
    )
