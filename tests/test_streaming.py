"""Tests for streaming jobs, including late-arriving data and recovery from mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException
from orderlens.sources.workbooks import stream_workbook_folder
from orderlens.streaming.intake import OrderIngest, WorkbookIntake
from orderlens.streaming.replay import replay
from orderlens.streaming.reports import CohortRetention, FailureAlerts
from orderlens.streaming.scorecard import CategoryScorecard
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import (
    NINE_ORDERS,
    make_change_row,
    order,
    make_order_workbook,
    make_landing_row,
)


@pytest.fixture
def deliver(spark, tmp_path, fail_once):
    """Append input rows and process them with a new job instance, optionally after one failure at the given table."""

    def append_and_run(job_class, df, *job_args, fail_at=None):
        input_dir = str(tmp_path / "inbox")
        df.coalesce(1).write.parquet(input_dir, mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
        if fail_at:
            job = job_class(spark, tmp_path / "job", *job_args)
            fail_once(fail_at)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job.catch_up(stream_df)
        job = job_class(spark, tmp_path / "job", *job_args)
        job.catch_up(stream_df)
        return job

    return append_and_run


def test_replay_emits_all_rows_across_micro_batches(spark, small_dir):
    batch_sizes = []
    stream_df = replay(spark, f"{small_dir}/order_changes.parquet", batches=4)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert (
        len(batch_sizes) == 4
        and sum(batch_sizes)
        == spark.read.parquet(f"{small_dir}/order_changes.parquet").count()
    )


def test_workbook_rows_are_staged_exactly_once(spark, deliver):
    uploads_df = samples.uploads(
        spark, {1: make_order_workbook([order(1), order(2)]), 2: None}
    )
    job = deliver(WorkbookIntake, uploads_df, fail_at="workbook_log")
    assert_same_rows(
        job.staged_rows.read().select("workbook_id", "order_id"), [(1, "1"), (1, "2")]
    )
    assert_same_rows(
        job.result().select("workbook_id", "status", "row_count"),
        [(1, "ok", 2), (2, "unreadable", 0)],
    )


def test_late_row_with_lower_row_id_replaces_accepted_row(
    spark, deliver, without_broadcasts
):
    deliver(
        OrderIngest,
        samples.make_landing_df(
            spark,
            [
                make_landing_row(5, "1"),
                make_landing_row(6, "2"),
                make_landing_row(7, "3"),
            ],
        ),
    )
    late_rows = [
        make_landing_row(1, "1", order_date="2023-05-05"),
        make_landing_row(2, "2", order_value="free"),
        make_landing_row(9, "3"),
    ]
    job = deliver(
        OrderIngest, samples.make_landing_df(spark, late_rows), fail_at="orders"
    )
    assert_same_rows(
        job.result(), [(*order(1, day="2023-05-05"), 1), (*order(2), 6), (*order(3), 7)]
    )
    assert_same_rows(
        job.quarantine.read().select("raw_order_value", "reason"),
        [("free", "order_value_unreadable")],
    )


def test_alert_is_retracted_when_condition_no_longer_holds(spark, deliver):
    orders_with_failures = [
        order(order_id, delivered=int(order_id >= 2)) for order_id in range(10)
    ]
    assert (
        deliver(FailureAlerts, samples.orders(spark, orders_with_failures))
        .result()
        .count()
        == 7
    )
    assert (
        deliver(FailureAlerts, samples.orders(spark, [order(10, day="2024-01-03")]))
        .result()
        .count()
        == 2
    )


def test_zero_byte_files_are_logged_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename, content in [
        ("never finished.xlsx", b""),
        ("june.xlsx", make_order_workbook([order(1)])),
    ]:
        (input_dir / filename).write_bytes(content)
        log_df = WorkbookIntake(spark, tmp_path / "job", input_dir).catch_up(
            stream_workbook_folder(spark, input_dir)
        )
    assert_same_rows(
        log_df.select("status", "row_count"), [("unreadable", 0), ("ok", 1)]
    )


@pytest.mark.parametrize("job_class", [OrderIngest, CohortRetention, CategoryScorecard])
def test_small_batch_does_not_scan_full_history(spark, deliver, rows_read, job_class):
    def make_batch_df(order_ids, batch_number):
        if job_class is OrderIngest:
            return samples.make_landing_df(
                spark,
                [
                    make_landing_row(order_id + 5000 * batch_number, str(order_id))
                    for order_id in order_ids
                ],
            )
        orders = [
            order(order_id, order_id, f"2024-0{batch_number}-01")
            for order_id in order_ids
        ]
        if job_class is CohortRetention:
            return samples.orders(spark, orders)
        return samples.changes(
            spark,
            [
                make_change_row(
                    row[0] + 5000 * batch_number, batch_number, "upsert", row
                )
                for row in orders
            ],
        )

    job_args = [
        samples.orders(spark, [order(order_id) for order_id in range(3000)])
    ] * (job_class is CategoryScorecard)
    deliver(job_class, make_batch_df(range(3000), 1), *job_args)
    assert (
        3
        <= rows_read(
            lambda: deliver(job_class, make_batch_df([0, 2999, 4000], 2), *job_args)
        )
        < 100
    )


def test_micro_batch_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderlens.streaming.job.FOLDERS_PER_MERGE", 2)
    input_dir = str(tmp_path / "rows")
    samples.make_landing_df(
        spark, [make_landing_row(row_id, str(row_id)) for row_id in range(4)]
    ).coalesce(1).write.parquet(input_dir)
    job = OrderIngest(spark, tmp_path / "job", partitions=1)
    assert job.catch_up(replay(spark, input_dir, batches=4)).count() == 4
    assert (
        len(job.orders.current().paths()) == len(job.quarantine.current().paths()) == 1
    )
