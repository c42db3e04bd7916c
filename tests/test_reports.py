"""Tests for reports on small datasets against hand-calculated values, including row order."""

import math
from datetime import date, datetime

import pytest

from orderlens.operators import (
    cleaning,
    cube,
    exploration,
    profiling,
)
from orderlens.operators.findings import key_findings
from orderlens.queries.index import all_queries
from orderlens.sources.tables import create_small_dataframe
from tests import samples
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.samples import order


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    rows = [(datetime(2024, 3, 10, 2, 24),), (datetime(2024, 3, 12, 2, 24),), (None,)]
    sheet_df = create_small_dataframe(spark, rows, "order_date timestamp_ntz")
    assert exploration.date_coverage(sheet_df).first().days_covered == 2
    assert profiling.summary_statistics(sheet_df).first()["min"] == pytest.approx(
        19792.1, abs=1e-9
    )


def test_profiling_supports_arbitrary_schemas(spark):
    rows = [
        (1.0, date(1970, 1, 2), "x"),
        (math.nan, date(1970, 1, 6), ""),
        (4.0, None, None),
    ]
    df = create_small_dataframe(
        spark, rows, "`net.weight` double, shipped date, note string"
    )
    assert collect_column(profiling.null_counts(df), "null_count") == [1, 1, 1]
    assert collect_rows(profiling.summary_statistics(df)) == [
        ("net.weight", 2, 2.5, pytest.approx(math.sqrt(4.5)), 1, 1.75, 2.5, 3.25, 4),
        ("shipped", 2, 3, None, 1, 2, 3, 4, 5),
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (profiling.duplicate_count, [(0, 0, 7)]),
        (
            exploration.delivery_status,
            [("Delivered", 0, None), ("Not Delivered", 0, None)],
        ),
        (exploration.daily_revenue_stats, [(0, None, None, None)]),
        (exploration.customer_overview, [(0, 0, None)]),
        (exploration.customer_value_stats, [(None, None, None)]),
        (key_findings, [(0, 0, *[None] * 7)]),
    ],
)
def test_reports_on_an_empty_table(no_orders, report, expected):
    assert collect_rows(report(no_orders)) == expected


def test_name_variants_differ_only_by_case_surrounding_spaces_or_unicode_normalization(
    spark,
):
    distinct_names = [
        "びょういん",
        "びよういん",
        "ビヨウイン",
        "Cafe",
        "Caf\u00e9\x01",
        "Ｃａｆｅ",
    ]
    names = [
        *["Caf\u00e9"] * 2,
        "Cafe\u0301",
        " CAF\u00c9 ",
        *["\u30ac"] * 2,
        "\u30ab\u3099",
        *distinct_names,
    ]
    variants_df = cleaning.find_name_variants(
        samples.orders(spark, [order(1, category=name) for name in names])
    )
    expected = [
        ("Cafe\u0301", "Caf\u00e9"),
        (" CAF\u00c9 ", "Caf\u00e9"),
        ("\u30ab\u3099", "\u30ac"),
    ]
    assert_same_rows(variants_df.select("name", "usual_name"), expected)


def test_cube_subtotals_count_distinct_customers(nine_orders):
    subtotals_df = cube.failure_cube(nine_orders).filter(
        "dow_number IS NULL AND value_band IS NULL"
    )
    cells = {row[:2]: tuple(map(str, row[4:])) for row in collect_rows(subtotals_df)}
    assert len(cells) == 1 + 2 + 3 + 5
    assert cells[None, None] == ("9", "5", "407.25", "3", "230.00", "33.3")
    assert cells["Maps", None] == ("5", "3", "300.00", "2", "230.00", "40.0")
    assert cells["Maps", "Cheque"] == ("4", "2", "100.00", "1", "30.00", "25.0")


def test_cube_handles_nulls_duplicates_and_empty_input(spark, no_orders):
    # Synthetic orders: one is duplicated, and the rest have a null customer, a null dimension or all fields null.
    edge_case_rows = [
        order(1),
        order(1),
        order(2, None),
        order(3, 2, category=None),
        order(4, 3, method=None),
        (None,) * 7,
    ]
    subtotals_df = cube.failure_cube(samples.orders(spark, edge_case_rows)).filter(
        "dow_number IS NULL AND value_band IS NULL"
    )
    # A null dimension value is indistinguishable from a subtotal, so its customers are added to that subtotal's count.
    assert {
        row[:2]: row[2]
        for row in collect_rows(
            subtotals_df, "product_category", "payment_method", "customers"
        )
    } == {
        ("Maps", "Cheque"): 2,
        ("Maps", None): 3 + 1,
        (None, "Cheque"): 3 + 1,
        (None, None): 4 + 2,
    }
    assert cube.failure_cube(no_orders).isEmpty()


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("revenue_trend", "month"),
        ("cohort_retention", "cohort_month, month_number"),
        ("customer_ltv_ranking", "revenue_rank"),
        ("customer_pareto", "revenue_rank"),
        ("category_performance", "-total_revenue"),
        ("payment_delivery", "delivery_rate_pct"),
        ("weekday_pattern", "dow_number"),
        ("failure_heatmap", "product_category, year_month"),
        ("order_value_bands", "-avg_order_value"),
        ("daily_series", "order_date"),
        ("monthly_summary", "year_month"),
        (
            "delivery_by_category",
            "isnull(delivery_rate_pct), -nvl(delivery_rate_pct, 0)",
        ),
        ("revenue_by_payment", "-total_revenue"),
        ("payment_distribution", "-order_count"),
        ("category_distribution", "-order_count"),
    ],
)
def test_reports_are_sorted_by_expected_keys(spark, small_dir, name, keys):
    sort_values = collect_column(
        all_queries()[name](spark, small_dir).selectExpr(f"struct({keys}) AS place"),
        "place",
    )
    assert len(sort_values) > 1 and sort_values == sorted(sort_values)
