"""Tests for physical plan properties that only matter at scale and do not show in results on small datasets."""

import re

import pytest

from orderlens.queries.index import all_queries
from orderlens.sources.tables import read_orders


def get_final_plan(spark, data_dir: str, query_name: str) -> str:
    result_df = all_queries()[query_name](spark, data_dir)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    final_plan_lines, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth < initial_plan_depth:
            initial_plan_depth = None
        if initial_plan_depth is None and "== Initial Plan ==" in line:
            initial_plan_depth = depth
        if initial_plan_depth is None:
            final_plan_lines.append(line)
    return "\n".join(final_plan_lines)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_trend", "order_date,order_value"),
        ("failure_heatmap", "order_date,product_category,delivered"),
        ("payment_delivery", "order_value,payment_method,delivered"),
        ("cohort_retention", "customer_id,order_date"),
        ("customer_pareto", "customer_id,order_value"),
        ("pareto_curve", "customer_id,order_value"),
        ("spend_tiers", "customer_id,order_value"),
        ("revenue_stats", "order_value"),
    ],
)
def test_query_scans_table_once_with_column_pruning(spark, small_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)]", get_final_plan(spark, small_dir, name)
    )
    assert [re.sub(r"#\w+", "", scan) for scan in scans] == [columns]


@pytest.mark.parametrize("name", ["customer_ltv_ranking", "customer_rfm_scores"])
def test_customer_rows_are_not_shuffled_to_single_partition(
    spark, small_dir, without_broadcasts, name
):
    plan = get_final_plan(spark, small_dir, name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|partial_percentile", plan
    )
    single_partition_inputs = re.findall(
        r"Exchange SinglePartition.*\n.*?(\w+)\(keys?=\[(\w*)", plan
    )
    assert len(single_partition_inputs) == plan.count("+- Exchange SinglePartition") > 0
    assert {key for _, key in single_partition_inputs} <= {"", "slice", "bracket"}


def test_ranking_and_final_sort_share_one_shuffle(spark, small_dir):
    assert (
        get_final_plan(spark, small_dir, "customer_ltv_ranking").count(
            "Exchange rangepartitioning"
        )
        == 1
    )


def test_cube_replicates_customers_for_subtotals_only_in_bounded_partitions(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("orderlens.operators.shuffles.ROWS_PER_TASK", 1000)
    plan = get_final_plan(spark, small_dir, "failure_driver_cube")
    assert not re.search(r"Expand .*customer_id", plan)
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(customer_id#\w+, (\d+)\)", plan
    )
    assert int(num_partitions) >= 3 * read_orders(spark, small_dir).count() / 1000
    assert plan.count("- Exchange hashpartitioning(customer_id") == 2
    assert plan.count("FileScan parquet [customer_id") == 1
