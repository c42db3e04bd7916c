"""Tests for type casting, order constraints and deduplication by order ID."""

import pytest

from orderlens.operators import validation
from orderlens.schema import OrderDataError
from tests import samples
from tests.compare import assert_same_rows, collect_column
from tests.samples import order, make_landing_row


def test_only_non_empty_cells_count_as_cast_failures(spark):
    raw_df = samples.make_landing_df(
        spark,
        [make_landing_row(1, "x", order_value=" ", order_date="", delivered=None)],
    )
    assert collect_column(validation.conform_orders(raw_df), "unconverted_cells") == [2]
    with pytest.raises(OrderDataError) as exc_info:
        validation.conform_orders(raw_df, strict=True)
    assert exc_info.value.problems == {"order_id": 1, "order_value": 1}


def test_typed_orders_pass_both_strict_modes_unchanged(nine_orders):
    assert_same_rows(
        validation.conform_orders(nine_orders, strict=True).drop("unconverted_cells"),
        nine_orders,
    )
    assert (
        collect_column(
            validation.constraint_violations(nine_orders, strict=True), "violations"
        )
        == [0] * 12
    )


def test_strict_mode_reports_all_violated_constraints(spark):
    rows = [
        order(1, category="🎈" * 100),
        order(1, None, value="-0.01"),
        order(2, method="m" * 51, delivered=2),
    ]
    with pytest.raises(OrderDataError) as exc_info:
        validation.constraint_violations(samples.orders(spark, rows), strict=True)
    violated_constraints = [
        "order_id_unique",
        "customer_id_not_null",
        "order_value_not_negative",
        "delivered_0_or_1",
    ]
    assert exc_info.value.problems == dict.fromkeys(
        [*violated_constraints, "payment_method_length"], 1
    )


@pytest.mark.parametrize("repeats", [20, 2000])
def test_hot_and_regular_keys_get_same_validation_results(
    spark, without_broadcasts, repeats
):
    def make_cases(order_id: int) -> list[tuple]:
        return [
            (
                make_landing_row(
                    order_id + 1, str(order_id), order_date="soon", delivered="2"
                ),
                "order_date_unreadable",
                None,
            ),
            (make_landing_row(order_id + 2, f"{order_id}.0"), None, None),
            (
                make_landing_row(order_id + 3, f"00{order_id}", order_value="10"),
                "repeated_row",
                order_id + 2,
            ),
            (
                make_landing_row(order_id + 4, str(order_id), product_category="maps"),
                "conflicting_order_id",
                order_id + 2,
            ),
        ]

    cases = (
        make_cases(10)
        + make_cases(20)
        + [
            (make_landing_row(30 + offset, "20"), "repeated_row", 22)
            for offset in range(repeats)
        ]
    )
    cases.append((make_landing_row(1, ""), "order_id_missing", None))
    cases.append(
        (make_landing_row(2, "5", delivered="2"), "delivered_out_of_range", None)
    )
    validated_df = validation.validate_and_flag_duplicates(
        samples.make_landing_df(spark, [row for row, _, _ in reversed(cases)]),
        ["row_id"],
    )
    assert_same_rows(
        validated_df.select("row_id", "reason", "accepted_row_id"),
        [(row[0], *expected) for row, *expected in cases],
    )


def test_hot_key_rows_are_distributed_across_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = samples.make_landing_df(
        no_coalesce_session, [make_landing_row(row_id, "20") for row_id in range(2000)]
    )
    partition_sizes = (
        validation.validate_and_flag_duplicates(duplicates_df, ["row_id"])
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000
