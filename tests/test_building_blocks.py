"""Tests for distributed ranks, percentiles and joins against pure Python reference results."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from orderlens.operators import distribution, joins, selection
from orderlens.operators.tally import negate_measures, aggregate_measures
from orderlens.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows

few_examples = settings(max_examples=3, deadline=None, database=None)
tied_values = st.lists(
    st.integers(-3, 3) | st.integers(-(10**15), 10**15), min_size=20, max_size=80
)


@few_examples
@given(tied_values, st.fractions(0, 1, max_denominator=10))
@example([4], Fraction(1, 2))
def test_percentiles_match_linear_interpolation(spark, values, fraction):
    groups = {
        "all": sorted(values),
        "doubled": sorted(2 * value for value in values[::2]),
    }
    rows = [(name, value) for name in groups for value in groups[name]]
    df = create_small_dataframe(spark, rows, "name string, amount bigint")
    cumulative_df = distribution.running_totals(
        distribution.value_counts(df, "amount", ["name"]), ["name"]
    )
    result_df = cumulative_df.groupBy("name").agg(
        distribution.percentile(fraction), distribution.lowest_reaching(fraction)
    )

    for name, percentile, discrete_percentile in result_df.collect():
        position = (len(groups[name]) - 1) * fraction
        lower = groups[name][math.floor(position)]
        upper = groups[name][math.ceil(position)]
        assert abs(
            Fraction(percentile) - (lower + (upper - lower) * (position % 1))
        ) <= Fraction(1, 10**6)
        assert discrete_percentile == upper


def test_order_statistics_handle_clusters_ties_and_infinities(spark):
    rng = random.Random(3)
    extremes = [-math.inf, -1.7e308, -0.0, 0.0, 5e-324, 1e-323, 1.7e308, math.inf]
    values = sorted(
        [1e18 + 128 * rng.randrange(500) for _ in range(300)] + [3.5] * 300 + extremes
    )
    value_range = selection.ValueRange("x", values[0], values[-1])
    targets = {
        index: selection.Target(value_range, index)
        for index in (0, 1, 3, 4, 5, 200, 450, 451, 606, 607)
    }
    actual = selection.order_statistics(
        create_small_dataframe(spark, [(value,) for value in values], "x double"),
        targets,
    )
    assert actual == {index: values[index] for index in targets}


def test_measures_roll_up_and_cancel_when_negated(nine_orders):
    daily_df = aggregate_measures(nine_orders, "payment_method", "order_date")
    assert_same_rows(
        aggregate_measures(daily_df, "payment_method"),
        aggregate_measures(nine_orders, "payment_method"),
    )
    assert set(
        aggregate_measures(daily_df.union(negate_measures(daily_df))).first()
    ) == {0}


def test_lookup_join_keeps_all_matches_when_only_hot_keys_are_broadcast(
    spark, without_broadcasts
):
    df = create_small_dataframe(
        spark, [("hot",)] * 5 + [("cold",)] * 2 + [("unknown",), (None,)], "key string"
    )
    lookup_df = create_small_dataframe(
        spark, [("hot", 5), ("cold", 2), ("unused", 0)], "key string, size bigint"
    )
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["key"], "size"),
        [("hot", 5)] * 5 + [("cold", 2)] * 2,
    )


@pytest.mark.parametrize(("length", "fits"), [(10, True), (2000, False)])
def test_broadcast_size_check_includes_string_length(spark, monkeypatch, length, fits):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert (
        joins.fits_broadcast(
            create_small_dataframe(spark, [("x" * length,), (None,)], "name string")
        )
        == fits
    )


def test_large_key_set_is_partitioned_and_joined_without_sorting(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("orderlens.operators.shuffles.ROWS_PER_TASK", 10)
    key_set = joins.KeySet(spark.range(0, 300, 3), "id")
    df = create_small_dataframe(
        spark, [(key,) for key in (*range(300), 3, None)], "id bigint"
    )
    matched_df = key_set.rows_in(df)
    unmatched_df = key_set.other_rows_in(df)

    assert_same_rows(matched_df, [(key,) for key in (*range(0, 300, 3), 3)])
    assert_same_rows(
        unmatched_df, [(None,), *[(key,) for key in range(300) if key % 3]]
    )
    for result_df in (matched_df, unmatched_df):
        assert result_df.rdd.getNumPartitions() == 10
        assert "Sort" not in result_df._jdf.queryExecution().executedPlan().toString()
