"""Streaming jobs that ingest uploaded workbooks and raw order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, struct
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.functions.dates import month_label, month_start
from orderlens.operators.joins import KeySet
from orderlens.operators.validation import validate_rows, rejected_rows
from orderlens.plans.store import replace_orders
from orderlens.schema import ORDER_FIELDS, ORDER_SCHEMA
from orderlens.sources.scratch import Scratch
from orderlens.sources.workbooks import (
    decode_workbooks,
    empty_uploads,
    intake_log,
    sheet_rows,
)
from orderlens.streaming.job import StatefulStreamJob, StreamJob, batch_tag


class WorkbookIntake(StreamJob):
    """Stage the raw rows of each uploaded workbook exactly once and log each file's ingestion status."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str | None = None):
        """For a file stream, set ``inbox`` to the source directory so that zero-byte files are also logged."""
        super().__init__(spark, folder)
        self.inbox = inbox
        self.staged_rows = self.table("staged_rows")
        self.log = self.table("workbook_log")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_workbooks(stream_df)

    def absorb(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        self.staged_rows.append(sheet_rows(batch_df), label)
        log_df = intake_log(batch_df)
        if self.inbox:
            unreadable_df = (
                self.log.create(log_df.schema)
                .read()
                .filter(col("status") == "unreadable")
            )
            new_empty_files_df = empty_uploads(self.spark, self.inbox).join(
                unreadable_df, "workbook_id", "left_anti"
            )
            log_df = log_df.union(intake_log(decode_workbooks(new_empty_files_df)))
        self.log.append(log_df, label)

    def result(self) -> DataFrame:
        return self.log.read().drop("error")


class OrderIngest(StatefulStreamJob):
    """Cast and validate raw rows, quarantine the invalid ones and store the rest deduplicated by order ID.

    The valid row with the lowest ``row_id`` is kept for each order, even if it arrives late. That row is tracked in the
    state store, so detecting duplicates does not scan the orders table. Only a late row with a lower ``row_id`` triggers
    a scan of the order's month partitions and a rewrite of the file containing it; new orders are appended.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        super().__init__(spark, folder, partitions)
        schema = StructType([*ORDER_SCHEMA.fields, StructField("row_id", LongType())])
        self.orders = self.table("orders", month_label()).create(schema)
        self.quarantine = self.table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = validate_rows(stream_df.select("row_id", *ORDER_FIELDS))
        valid_df = validated_df.filter(col("reason").isNull()).select(
            "row_id", batch_tag(), *ORDER_FIELDS
        )
        order_state_df = valid_df.groupBy("order_id").agg(
            F.min(struct(*valid_df.columns)).alias("first"),
            (F.min("batch") != F.max("batch")).alias("was_stored"),
            collect_set(month_start()).alias("months"),
        )
        rejected_df = rejected_rows(validated_df).select(struct("*").alias("rejected"))
        return order_state_df.select("*", batch_tag()).unionByName(
            rejected_df, allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, label: str, scratch: Scratch) -> None:
        self.quarantine.append(
            batch_df.filter(col("rejected").isNotNull()).select("rejected.*"), label
        )
        changed_df = batch_df.filter(col("first.batch") == col("batch"))
        updates_df = changed_df.filter("was_stored")
        months = (
            updates_df.select(explode("months").alias("month"))
            .distinct()
            .select(month_label("month"))
            .collect()
        )
        upserts_df = changed_df.select("first.*").select(*ORDER_FIELDS, "row_id")
        replace_orders(
            self.orders,
            KeySet(updates_df, "order_id"),
            upserts_df,
            label,
            months=[month for (month,) in months],
        )

    def result(self) -> DataFrame:
        return self.orders.read()
