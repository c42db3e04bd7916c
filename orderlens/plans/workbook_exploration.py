"""Exploratory profiling of uploaded workbooks before loading, including invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderlens.functions.money import TOTAL_TYPE
from orderlens.operators.validation import conform_orders
from orderlens.plans.loading import ingest_workbooks
from orderlens.plans.reports import (
    PARQUET,
    Reports,
    Sink,
    unpivot_metrics,
    exploration_metrics,
    run_exploration,
)
from orderlens.schema import ORDER_FIELDS
from orderlens.sources.scratch import Scratch
from orderlens.sources.workbooks import intake_totals


def explore_workbooks(uploads: DataFrame, folder: str, sink: Sink = PARQUET) -> Reports:
    """Write the exploration reports for the typed but unvalidated workbook rows, and read them back.

    The output also includes ``workbook_log``, the per-file ingestion log, and ``intake``, its totals.
    """
    with Scratch(uploads.sparkSession) as scratch:
        raw_df, log_df = ingest_workbooks(uploads, scratch)
        typed_df = scratch.keep(conform_orders(raw_df.select(*ORDER_FIELDS)))
        cast_failure_count = typed_df.agg(
            coalesce(F.sum("unconverted_cells"), lit(0))
        ).scalar()
        totals_df = intake_totals(log_df).withColumn(
            "unconverted_cells", cast_failure_count
        )
        sheet = typed_df.select(*ORDER_FIELDS).withColumn(
            "order_date", col("order_date").cast("timestamp_ntz")
        )
        return run_exploration(
            sheet, folder, sink, {"workbook_log": log_df, "intake": totals_df}
        )


def workbook_metrics(reports: Reports) -> DataFrame:
    """Return the ``exploration_metrics``, per-column null counts and ingestion totals."""
    null_counts = reports["null_counts"].select(
        lit("null_counts"), "column_name", col("null_count").cast(TOTAL_TYPE)
    )
    return (
        exploration_metrics(reports)
        .union(null_counts)
        .union(unpivot_metrics("intake", reports["intake"]))
    )
