"""Resumable end-to-end pipeline from uploaded workbooks to the dashboard."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from orderlens.plans.dashboard import publish_views
from orderlens.plans.loading import load_workbooks
from orderlens.plans.reports import export_business_reports, run_business_reports
from orderlens.plans.store import OrderStore
from orderlens.sources import files
from orderlens.sources.table_views import qualify_view_name
from orderlens.sources.workbooks import intake_totals


def _run_once_per_version(
    store: OrderStore, step: str, run_step: Callable[[], object]
) -> None:
    """Run a step unless it has completed for the current orders version. An interrupted step is rerun in full."""
    version = store.orders.current().number
    marker_path = f"{store.folder}/progress/{version:010d}-{step}.json"
    if not files.exists(store.spark, marker_path):
        run_step()
        files.create_json(
            store.spark, marker_path, {"step": step, "orders_version": version}
        )


def publish(store: OrderStore, database: str | None = None) -> None:
    """Refresh the business reports, their CSV exports and the dashboard views from the stored orders.

    The views read ``stored_orders``, which is updated automatically by every subsequent load, append and merge.
    """
    spark = store.spark
    reports_folder = f"{store.folder}/reports"
    exports_folder = f"{store.folder}/exports"
    _run_once_per_version(
        store,
        "reports",
        lambda: run_business_reports(store.orders.read(), reports_folder),
    )
    _run_once_per_version(
        store,
        "exports",
        lambda: export_business_reports(spark, reports_folder, exports_folder),
    )
    publish_views(spark, store.orders.expose(database), database)


def full_refresh(
    uploads: DataFrame, folder: str, database: str | None = None
) -> DataFrame:
    """Load the workbooks into the store in ``folder``, publish all outputs and return a single-row run summary.

    A rerun on the same uploads skips completed steps. If ``database`` is given, the views persist across
    sessions.
    """
    store = OrderStore(uploads.sparkSession, folder)
    load_workbooks(uploads, store)
    publish(store, database)
    totals = {
        "intake": intake_totals(store.workbook_log.read()).select(struct("*")).scalar(),
        "rows_quarantined": store.rejected_workbook_rows.read()
        .agg(count("*"))
        .scalar(),
    }
    kpi_df = store.spark.table(qualify_view_name("v_kpi_summary", database))
    return kpi_df.withColumns(totals).select(
        "intake.*", "rows_quarantined", *kpi_df.columns
    )
