"""Tests for multi-step jobs: idempotency, recovery from partial failures and persisted state."""

import os
from decimal import Decimal
from pathlib import Path

import pytest

from orderlens.plans import refresh, reports
from orderlens.plans.loading import append_rows, load_workbooks, merge_changes
from orderlens.plans.store import OrderStore
from orderlens.plans.summary import refresh_summary, summarize
from orderlens.plans.workbook_exploration import explore_workbooks, workbook_metrics
from orderlens.sources import catalog, versioned
from orderlens.sources.tables import read_landing, read_sheet
from orderlens.sources.workbooks import read_uploads
from tests import samples
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    NINE_ORDERS,
    make_change_row,
    order,
    make_order_workbook,
    make_landing_row,
)


@pytest.fixture
def store(spark, tmp_path, nine_orders):
    order_store = OrderStore(spark, tmp_path)
    order_store.orders.replace(nine_orders)
    return order_store


def test_workbook_load_is_atomic_and_accounts_for_every_row(spark, store, fail_once):
    first_workbook = make_order_workbook(
        [order(30, value="-1"), order(30, value="1"), order(31)]
    )
    second_workbook = make_order_workbook([order(30, value="2"), order(32)])
    uploads_df = samples.uploads(
        spark, {3: first_workbook, 2: second_workbook, 1: first_workbook, 4: None}
    )
    for stop_at in ("/workbook_log", "/workbook_rows", "/orders"):
        fail_once(stop_at)
        with pytest.raises(InterruptedError):
            load_workbooks(uploads_df, store)
        assert_same_rows(store.orders.read(), NINE_ORDERS)
        assert (
            store.workbook_log.current() is None
            and store.rejected_workbook_rows.current() is None
        )

    load_workbooks(uploads_df, store)
    assert_same_rows(store.orders.read(), [order(30, value="1"), order(31), order(32)])
    assert_same_rows(
        store.rejected_workbook_rows.read().select(
            "workbook_id", "sheet_row", "reason"
        ),
        [
            (1, 2, "order_value_out_of_range"),
            (2, 2, "conflicting_order_id"),
            (3, 2, "order_value_out_of_range"),
            (3, 3, "repeated_row"),
            (3, 4, "repeated_row"),
        ],
    )
    assert_same_rows(
        store.workbook_log.read().filter("status = 'unreadable'").select("workbook_id"),
        [(4,)],
    )


def test_append_recovers_from_failure_and_is_idempotent(spark, store, fail_once):
    landing_df = samples.make_landing_df(
        spark,
        [
            make_landing_row(1, "9"),
            make_landing_row(2, "10"),
            make_landing_row(3, "10"),
            make_landing_row(4, "ten"),
        ],
    )
    fail_once("/orders")
    with pytest.raises(InterruptedError):
        append_rows(landing_df, store)
    append_rows(landing_df, store)
    append_rows(landing_df, store)

    assert_same_rows(store.orders.read(), [*NINE_ORDERS, order(10)])
    assert_same_rows(
        store.rejected_rows.read().select("row_id", "raw_order_id", "reason"),
        [
            (1, "9", "already_stored"),
            (3, "10", "repeated_row"),
            (4, "ten", "order_id_unreadable"),
        ],
    )


def test_append_needs_no_extra_scan_for_row_counts_or_few_duplicates(
    spark, store, rows_read
):
    landing_df = samples.make_landing_df(
        spark,
        [make_landing_row(row_id, str(5 + row_id % 990)) for row_id in range(1000)],
    )
    # Expected scans: two for validation, one for IDs, two for rejected rows, one for receipts
    # and two for the range-partitioned write.
    assert rows_read(lambda: append_rows(landing_df, store)) < 8 * 1000 + 100
    assert_same_rows(store.orders.read(), [*NINE_ORDERS, *map(order, range(10, 995))])


@pytest.mark.parametrize("broadcasts", [True, False])
def test_append_handles_null_ids_duplicate_ids_and_batches_without_new_orders(
    spark, store, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    # Seed the table with synthetic orders that violate its primary key.
    existing_orders = [order(1), order(1), order(None)]
    store.orders.replace(samples.orders(spark, existing_orders))
    for batch in (
        [],
        [make_landing_row(1, None)],
        [make_landing_row(2, "1")],
        [make_landing_row(3, "1"), make_landing_row(4, "2"), make_landing_row(5, "2")],
    ):
        append_rows(samples.make_landing_df(spark, batch), store)

    assert_same_rows(store.orders.read(), [*existing_orders, order(2)])
    assert_same_rows(
        store.rejected_rows.read().select("row_id", "reason"),
        [
            (1, "order_id_missing"),
            (2, "already_stored"),
            (3, "already_stored"),
            (5, "repeated_row"),
        ],
    )


def test_merge_recovers_from_failure_and_ignores_stale_changes(
    spark, store, fail_once, without_broadcasts
):
    newer_changes = [
        make_change_row(1, 5, "delete", 1),
        make_change_row(2, 5, "upsert", order(2, value="3")),
        make_change_row(3, 9, "hold", 3),
    ]
    older_changes = [
        make_change_row(4, 1, "upsert", order(1)),
        make_change_row(5, 1, "delete", 2),
        make_change_row(6, 1, "upsert", order(10)),
    ]
    fail_once("/orders")
    with pytest.raises(InterruptedError):
        merge_changes(samples.changes(spark, newer_changes), store)
    assert_same_rows(store.orders.read(), NINE_ORDERS)

    merge_changes(samples.changes(spark, newer_changes), store)
    merge_changes(samples.changes(spark, older_changes + newer_changes[2:]), store)
    assert_same_rows(
        store.orders.read(), [order(2, value="3"), order(10), *NINE_ORDERS[2:]]
    )
    assert_same_rows(
        store.rejected_changes.read().select("change_id", "reason"),
        [(3, "unknown_change_type")],
    )


def test_full_or_partial_batch_replay_is_idempotent(spark, store):
    first_batch = [make_landing_row(1, "10"), make_landing_row(2, "ten")]
    second_batch = [make_landing_row(3, "10"), make_landing_row(1, "11")]
    for batch in (
        first_batch,
        second_batch,
        first_batch,
        [first_batch[0], second_batch[0], make_landing_row(4, "12")],
    ):
        append_rows(
            samples.make_landing_df(spark, batch), OrderStore(spark, store.folder)
        )

    assert_same_rows(
        store.orders.read(), [*NINE_ORDERS, order(10), order(11), order(12)]
    )
    rejected_df = store.rejected_rows.read().select("row_id", "reason")
    assert_same_rows(rejected_df, [(2, "order_id_unreadable"), (3, "already_stored")])


@pytest.mark.parametrize(
    "stop_at", ["/quarantine/changes", "/applied_changes", "/orders"]
)
def test_merge_is_atomic_when_any_commit_fails(spark, store, fail_once, stop_at):
    delete_df = samples.changes(spark, [make_change_row(2, 5, "delete", 1)])
    older_upsert_df = samples.changes(
        spark, [make_change_row(1, 1, "upsert", order(1))]
    )
    fail_once(stop_at)
    with pytest.raises(InterruptedError):
        merge_changes(delete_df, store)
    assert_same_rows(store.orders.read(), NINE_ORDERS)

    merge_changes(older_upsert_df, OrderStore(spark, store.folder))
    assert_same_rows(store.orders.read(), [order(1), *NINE_ORDERS[1:]])
    merge_changes(delete_df, store)
    merge_changes(older_upsert_df, store)
    assert_same_rows(store.orders.read(), NINE_ORDERS[1:])


def test_single_order_upsert_rewrites_one_file_in_its_partition(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 10)
    store.orders.replace(
        samples.orders(spark, [order(order_id) for order_id in range(100)])
    )
    for order_id in (42, 7):
        files_before = set(store.orders.read().inputFiles())
        merge_changes(
            samples.changes(
                spark,
                [make_change_row(order_id, 0, "upsert", order(order_id, value="1"))],
            ),
            store,
        )
        assert (
            len(files_before) >= 10
            and len(files_before - set(store.orders.read().inputFiles())) == 1
        )
    expected = [
        order(order_id, value="1" if order_id in (7, 42) else "10")
        for order_id in range(100)
    ]
    assert_same_rows(spark.sql(store.orders.as_sql()), expected)


def test_reupload_under_different_file_names_leaves_orders_unchanged(
    spark, store, tmp_path_factory
):
    upload_dir = tmp_path_factory.mktemp("inbox")
    for minute, name in enumerate(["m", "n", *"abcdefghxyz"]):
        (upload_dir / f"{name}.xlsx").write_bytes(
            make_order_workbook([order(1, value="20" if minute else "10")])
        )
        os.utime(upload_dir / f"{name}.xlsx", (0, 1_700_000_000 + 60 * minute))
    load_workbooks(read_uploads(spark, upload_dir), store)
    assert_same_rows(store.orders.read(), [order(1, value="10")])
    assert_same_rows(store.workbook_log.read().select("workbook_id"), zip(range(1, 14)))


def test_changes_can_be_reapplied_after_full_reload(spark, store):
    delete_df = samples.changes(spark, [make_change_row(1, 0, "delete", 1)])
    merge_changes(delete_df, store)
    load_workbooks(
        samples.uploads(spark, {1: make_order_workbook([order(1), order(2)])}), store
    )
    merge_changes(delete_df, store)
    assert_same_rows(store.orders.read(), [order(2)])


def test_summary_recomputes_only_old_and_new_partitions_of_moved_order(spark, store):
    refresh_summary(store)
    initial_version = store.summary.current().number
    date_change_df = samples.changes(
        spark, [make_change_row(1, 0, "upsert", order(4, day="2024-01-20"))]
    )
    merge_changes(date_change_df, store)
    summary_df = refresh_summary(store)

    assert store.summary.partitions_changed_since(initial_version) == [
        "2023-02",
        "2024-01",
    ]
    assert_same_rows(summary_df.drop("restated"), summarize(store.orders.read()))
    assert_same_rows(
        summary_df.filter("restated").select("product_category", "year_month"),
        [("Maps", "2024-01")],
    )

    merge_changes(date_change_df, store)
    assert refresh_summary(store).filter("restated").isEmpty()
    assert store.summary.current().number == initial_version + 1


def test_full_refresh_without_a_readable_workbook(spark, tmp_path):
    run_summary_df = refresh.full_refresh(samples.uploads(spark, {1: b""}), tmp_path)
    assert_same_rows(run_summary_df, [(1, 1, 0, 0, 0, 0, None, None, None, 0, None)])


def with_scan_counter(df):
    """Return an instrumented copy of the DataFrame and a function that reports its scan count."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: row_counter.value / df.count()


def test_exploration_scans_input_at_most_nine_times_and_append_scans_once(
    spark, small_dir, store, tmp_path
):
    sheet_df, sheet_scan_count = with_scan_counter(read_sheet(spark, small_dir))
    reports.exploration_metrics(
        reports.run_exploration(sheet_df, tmp_path / "exploration")
    ).collect()
    landing_df, landing_scan_count = with_scan_counter(read_landing(spark, small_dir))
    append_rows(landing_df, store)
    assert sheet_scan_count() <= 9 and landing_scan_count() == 1


def test_workbook_exploration_includes_invalid_rows(spark, tmp_path):
    dirty_workbook = make_order_workbook(
        [order(1, value="-4"), (2, "someone", "2024-01-03 09:30", "Maps", "$5", "", 9)]
    )
    stored_reports = explore_workbooks(
        samples.uploads(
            spark, {1: dirty_workbook, 2: dirty_workbook, 3: b"no workbook"}
        ),
        tmp_path,
    )
    metrics = {
        (report, metric): value
        for report, metric, value in collect_rows(workbook_metrics(stored_reports))
    }

    def get_metrics(report: str) -> dict:
        return {
            metric: value for (name, metric), value in metrics.items() if name == report
        }

    assert {report for report, _ in metrics} == {*reports.EXPLORATION_REPORTS, "intake"}
    assert get_metrics("intake") == {
        "workbooks": 3,
        "unreadable_workbooks": 1,
        "rows_read": 4,
        "unconverted_cells": 4,
    }
    assert get_metrics("duplicate_count") == {
        "row_count": 1,
        "duplicate_rows": 2,
        "total_rows": 4,
        "total_columns": 7,
    }
    null_counts = {
        metric: count for metric, count in get_metrics("null_counts").items() if count
    }
    assert null_counts == {
        "row_count": 7,
        "customer_id": 2,
        "order_value": 2,
        "payment_method": 2,
    }
    assert (
        get_metrics("revenue_stats")["total_revenue"],
        get_metrics("date_coverage")["days_covered"],
    ) == (Decimal(-8), 2)


def test_summary_reflects_bulk_changes_without_sorting_stored_ids(
    spark, store, monkeypatch, without_broadcasts
):
    original_files_holding = store.orders.files_holding
    plans = []

    def capture_plan(select_rows, partitions):
        plans.append(
            select_rows(store.orders.read(partitions))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return original_files_holding(select_rows, partitions)

    monkeypatch.setattr(store.orders, "files_holding", capture_plan)
    deleted_order, updated_order, *unchanged_orders = NINE_ORDERS
    updated_order = order(updated_order[0], day="2023-05-05")
    refresh_summary(store)
    merge_changes(
        samples.changes(
            spark,
            [
                make_change_row(1, 1, "delete", deleted_order[0]),
                make_change_row(2, 1, "upsert", updated_order),
            ],
        ),
        store,
    )

    assert_same_rows(
        refresh_summary(store).drop("restated"),
        summarize(samples.orders(spark, [updated_order, *unchanged_orders])),
    )
    assert len(plans) == 1 and "Sort" not in plans[0]


def test_loads_and_merges_limit_rows_sorted_per_task(spark, store, monkeypatch):
    def get_max_rows_per_file():
        return (
            store.orders.read()
            .groupBy("_metadata.file_path")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )

    monkeypatch.setattr("orderlens.operators.shuffles.ROWS_PER_TASK", 50)
    order_rows = [order(order_id) for order_id in range(600)]
    store.orders.replace(samples.orders(spark, order_rows))
    refresh_summary(store)
    assert get_max_rows_per_file() <= 75

    merge_changes(
        samples.changes(
            spark,
            [
                make_change_row(order_id, 0, "delete", order_id)
                for order_id in range(0, 600, 20)
            ],
        ),
        store,
    )
    remaining_df = samples.orders(spark, [row for row in order_rows if row[0] % 20])
    assert get_max_rows_per_file() <= 75
    assert_same_rows(store.orders.read(), remaining_df)
    assert_same_rows(refresh_summary(store).drop("restated"), summarize(remaining_df))


def test_summary_refresh_scans_orders_once(spark, store, rows_read):
    store.orders.replace(
        samples.orders(spark, [order(order_id) for order_id in range(600)])
    )
    assert 600 <= rows_read(lambda: refresh_summary(store).collect()) < 650
