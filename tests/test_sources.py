"""Tests for table, file and database sources: exact round trips and atomicity of rejected or failed writes."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from orderlens.functions.dates import month_label
from orderlens.schema import ORDER_SCHEMA, OrderDataError
from orderlens.sources import catalog, csv_files, layout, versioned
from orderlens.sources.scratch import Scratch
from orderlens.sources.tables import create_small_dataframe
from orderlens.sources.versioned import VersionedTable
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import NINE_ORDERS, order


@pytest.fixture
def table(spark, tmp_path, nine_orders):
    versioned_table = VersionedTable(spark, tmp_path, month_label()).create(
        ORDER_SCHEMA
    )
    versioned_table.replace(nine_orders)
    return versioned_table


def test_failed_write_leaves_table_unchanged(table, nine_orders):
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(
            nine_orders.withColumn(
                "delivered", raise_error("broken on purpose").cast("smallint")
            )
        )
    assert_same_rows(table.create(ORDER_SCHEMA).read(), NINE_ORDERS)


def test_labelled_append_is_idempotent_and_preserves_earlier_snapshots(spark, table):
    snapshot_df = table.read()
    new_orders_df = samples.orders(spark, [order(10)])
    VersionedTable(spark, table.folder, month_label()).append(
        new_orders_df, "delivery-1"
    )
    table.compact()
    table.append(new_orders_df, "delivery-1")
    assert all(len(folders) == 1 for folders in table.current().folders.values())
    assert (snapshot_df.count(), table.read().count()) == (9, 10)
    with pytest.raises(ValueError, match="do not fit"):
        table.append(new_orders_df.drop("delivered"))


def test_replace_partitions_leaves_other_partitions_unchanged(spark, table):
    start_version = table.current().number
    table.replace_partitions(
        ["2023-01", "2023-02"], samples.orders(spark, [order(1, day="2023-04-02")])
    )
    assert table.partitions_changed_since(start_version) == [
        "2023-01",
        "2023-02",
        "2023-04",
    ]
    assert_same_rows(
        spark.sql(table.as_sql()), [order(1, day="2023-04-02"), *NINE_ORDERS[4:]]
    )
    assert table.unused_folders() == []


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        table.replace(
            samples.orders(spark, [order(order_id) for order_id in range(400)])
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        table.read()
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


def test_truncated_table_preserves_schema_and_lists_unused_folders(
    spark, table, no_orders
):
    (initial_data_dir,) = Path(table.folder, "data").iterdir()
    table.replace(no_orders)
    assert spark.sql(table.as_sql()).dtypes == table.read().dtypes == no_orders.dtypes
    assert str(initial_data_dir) in table.unused_folders()


def test_writer_deletes_only_its_own_expired_folders(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "VERSIONS_KEPT", 2)
    (previous_run_dir,) = Path(table.folder, "data").iterdir()
    writer = VersionedTable(spark, table.folder, month_label())
    for order_id in range(6):
        snapshot_df = writer.read()
        writer.replace(samples.orders(spark, [order(order_id)]))
    assert (
        previous_run_dir.exists() and len(list(previous_run_dir.parent.iterdir())) == 4
    )
    assert_same_rows(snapshot_df, [order(4)])


def test_tiered_compaction_limits_folder_count(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    folder_counts = []
    for batch_id in range(10):
        table.append(samples.orders(spark, [order(batch_id)]), f"batch-{batch_id}")
        table.compact(fan_in=3)
        folder_counts.append(len(table.current().paths()))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2] and table.has_label(
        "batch-9"
    )
    assert_same_rows(table.read(), map(order, range(10)))


def test_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark, nine_orders):
    with Scratch(spark) as scratch:
        assert scratch.keep(nine_orders).count() == 9
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch.folder.startswith(checkpoint_dir)
    scratch_dir = Path(urlsplit(scratch.folder).path)
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_overwrite_table_deletes_only_folder_written_by_current_run(
    spark, nine_orders, tmp_path
):
    (tmp_path / "someone else's").mkdir()
    with catalog.trial_table_name(spark) as table_name:
        for df in (nine_orders, nine_orders.limit(2)):
            catalog.overwrite_table(df, table_name, tmp_path)
        assert spark.table(table_name).count() == 2
    assert len(list(tmp_path.iterdir())) == 2 and (tmp_path / "someone else's").exists()


def test_catalog_insert_rejects_entire_batch_on_invalid_order(spark, nine_orders):
    with catalog.trial_table_name(spark) as table_name:
        catalog.create_order_table(spark, table_name)
        catalog.insert_orders(nine_orders, table_name)
        for invalid_order in (order(9), order(11, value="-1")):
            with pytest.raises(OrderDataError):
                catalog.insert_orders(
                    samples.orders(spark, [order(10), invalid_order]), table_name
                )
        catalog.create_order_table(spark, table_name)
        assert_same_rows(spark.table(table_name), NINE_ORDERS)


def test_csv_round_trips_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        *samples.EDGE_CASE_NAMES,
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "#first",
        "—",
        "null",
    ]
    texts += ["a\r\nb", "a\rb", "end\r", " ", "\t"]
    rows = [
        (text, Decimal("-0.10"), 1 / 3, datetime(2024, 3, 10, 2, 30, 0, 1), text)
        for text in texts
    ] + [(None,) * 5]
    report_df = create_small_dataframe(
        spark,
        rows,
        "first string, amount decimal(4,2), share double, at timestamp_ntz, last string",
    )
    csv_files.write_csv(report_df.union(report_df), tmp_path, "report")
    csv_files.write_csv(report_df, tmp_path, "report")
    assert_same_rows(
        csv_files.read_csv(spark, tmp_path, "report", report_df.schema), rows
    )


def test_month_lookup_prunes_other_partitions(spark, nine_orders, tmp_path):
    layout.write_lookup_copy(
        samples.orders(spark, [order(99, day="2020-05-05")]), tmp_path
    )
    layout.write_lookup_copy(nine_orders, tmp_path)
    lookup_df = layout.read_lookup_copy(spark, tmp_path)
    assert_same_rows(lookup_df.drop("order_month"), NINE_ORDERS)

    for part_file in tmp_path.rglob("*.parquet"):
        if "2023-04" not in str(part_file):
            part_file.write_bytes(b"spoiled by the test")
    assert_same_rows(
        lookup_df.filter(col("order_month") == "2023-04").drop("order_month"),
        NINE_ORDERS[4:6],
    )
