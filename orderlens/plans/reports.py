"""Exploration reports on an unvalidated sheet, and business reports on stored orders.

Reports that need the same aggregates share one scan, and the reports in a set run concurrently. Each is written
under its name to a new version of the output folder, so a rerun replaces the whole set atomically.
"""

from collections.abc import Callable
from enum import Enum
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StructType

from orderlens.functions.dates import truncate_to_day, month_start
from orderlens.functions.money import TOTAL_TYPE
from orderlens.operators import (
    cohorts,
    concentration,
    customers,
    delivery,
    exploration,
    order_values,
    profiling,
    revenue,
)
from orderlens.operators.tally import aggregate_measures
from orderlens.plans.parallel import side_by_side
from orderlens.sources.csv_files import read_csv, write_csv
from orderlens.sources.editions import current_edition, new_edition
from orderlens.sources.scratch import Scratch, temporary_results

Reports = dict[str, DataFrame]


class Sink(NamedTuple):
    """Writer and reader for a named report in a folder."""

    write: Callable[[DataFrame, str, str], None]
    read: Callable[[SparkSession, str, str, StructType], DataFrame]

    def store(self, report: DataFrame, folder: str, name: str) -> DataFrame:
        """Write a single report and read it back."""
        self.write(report, folder, name)
        return self.read(report.sparkSession, folder, name, report.schema)


PARQUET = Sink(
    lambda report, folder, name: report.write.parquet(
        f"{folder}/{name}", mode="overwrite"
    ),
    lambda spark, folder, name, schema: spark.read.schema(schema).parquet(
        f"{folder}/{name}"
    ),
)
CSV = Sink(write_csv, read_csv)


class Source(Enum):
    """The input dataset for a report: order rows or a shared aggregate."""

    ROWS = "the order rows themselves"
    CELLS = "a shared tally by day, category, payment method and flag"
    CUSTOMERS = "a shared tally by customer"
    VALUES = "a shared tally by category and order value"


class Report(NamedTuple):
    """A report's build function, its source, and an optional ``helper`` source that avoids an extra scan."""

    build: Callable[..., DataFrame]
    source: Source
    helper: Source | None = None


class ReportCheckSpec(NamedTuple):
    """Columns used to verify a stored report: its row labels, primary metric and control total column."""

    labels: tuple[str, ...]
    figure: str
    control: str


# The slowest reports are listed first so that they start first.
BUSINESS_REPORTS = {
    "customer_ltv_ranking": Report(customers.rank_customers, Source.CUSTOMERS),
    "order_value_bands": Report(order_values.order_value_bands, Source.ROWS),
    "customer_pareto": Report(concentration.pareto_of, Source.CUSTOMERS),
    "cohort_retention": Report(cohorts.retention_of, Source.CUSTOMERS),
    "revenue_trend": Report(revenue.revenue_trend, Source.CELLS),
    "category_performance": Report(revenue.category_performance, Source.CELLS),
    "payment_delivery": Report(delivery.payment_delivery, Source.CELLS),
    "weekday_pattern": Report(revenue.weekday_pattern, Source.CELLS),
    "failure_heatmap": Report(delivery.failure_heatmap, Source.CELLS),
}

BUSINESS_CHECKS = {
    "customer_ltv_ranking": ReportCheckSpec(
        ("customer_id",), "revenue_percentile", "total_revenue"
    ),
    "order_value_bands": ReportCheckSpec(
        ("value_band",), "revenue_share_pct", "total_revenue"
    ),
    "customer_pareto": ReportCheckSpec(
        ("customer_id",), "cumulative_revenue_pct", "revenue"
    ),
    "cohort_retention": ReportCheckSpec(
        ("cohort_month", "month_number"), "retention_rate_pct", "active_customers"
    ),
    "revenue_trend": ReportCheckSpec(("month",), "mom_growth_pct", "revenue"),
    "category_performance": ReportCheckSpec(
        ("product_category",), "revenue_at_risk", "revenue_at_risk"
    ),
    "payment_delivery": ReportCheckSpec(
        ("payment_method",), "vs_average_pct", "lost_revenue"
    ),
    "weekday_pattern": ReportCheckSpec(
        ("day_of_week",), "total_revenue", "total_orders"
    ),
    "failure_heatmap": ReportCheckSpec(
        ("product_category", "year_month"), "failure_rate_pct", "failed_deliveries"
    ),
}


def _date_coverage(cells: DataFrame) -> DataFrame:
    return exploration.date_coverage(
        cells.select(explode("extremes").alias("order_date"))
    )


def _value_outliers(sheet: DataFrame, values: DataFrame) -> DataFrame:
    return order_values.value_outliers(sheet, values=values)


SINGLE_ROW_EXPLORATION_REPORTS = {
    "duplicate_count": Report(profiling.duplicate_count, Source.ROWS),
    "date_coverage": Report(_date_coverage, Source.CELLS),
    "revenue_stats": Report(order_values.revenue_stats, Source.VALUES),
    "daily_revenue_stats": Report(exploration.daily_revenue_stats, Source.CELLS),
    "customer_overview": Report(exploration.customer_overview, Source.CUSTOMERS),
    "customer_value_stats": Report(exploration.customer_value_stats, Source.CUSTOMERS),
}

EXPLORATION_REPORTS = {
    "summary_statistics": Report(profiling.summary_statistics, Source.ROWS),
    "value_box_stats": Report(order_values.value_box_stats, Source.VALUES),
    "value_outliers": Report(_value_outliers, Source.ROWS, Source.VALUES),
    "value_histogram": Report(order_values.value_histogram, Source.VALUES),
    "preview": Report(profiling.preview, Source.ROWS),
    "null_counts": Report(profiling.null_counts, Source.ROWS, Source.CELLS),
    "monthly_summary": Report(exploration.monthly_summary, Source.CUSTOMERS),
    **SINGLE_ROW_EXPLORATION_REPORTS,
    "customer_spending": Report(exploration.customer_spending, Source.CUSTOMERS),
    "top_customers": Report(exploration.top_customers, Source.CUSTOMERS),
    "delivery_by_category": Report(
        partial(exploration.delivery_by, key="product_category"), Source.CELLS
    ),
    "delivery_by_payment": Report(
        partial(exploration.delivery_by, key="payment_method"), Source.CELLS
    ),
    "revenue_by_category": Report(
        partial(exploration.revenue_by, key="product_category"), Source.CELLS
    ),
    "revenue_by_payment": Report(
        partial(exploration.revenue_by, key="payment_method"), Source.CELLS
    ),
    "category_distribution": Report(exploration.category_distribution, Source.CELLS),
    "payment_distribution": Report(exploration.payment_distribution, Source.CELLS),
    "delivery_status": Report(exploration.delivery_status, Source.CELLS),
    "revenue_by_delivery": Report(exploration.revenue_by_delivery, Source.CELLS),
    "daily_series": Report(exploration.daily_series, Source.CELLS),
}


def write_reports(
    spark: SparkSession,
    builders: dict[str, Callable[[], DataFrame]],
    folder: str,
    sink: Sink,
) -> Reports:
    """Build and write reports concurrently to a new version of ``folder``, then read them back."""

    def write_report(staging_folder: str, name: str) -> StructType:
        report = builders[name]()
        sink.write(report, staging_folder, name)
        return report.schema

    with new_edition(spark, folder) as staging_folder:
        schemas = side_by_side(spark, partial(write_report, staging_folder), builders)
    published_folder = current_edition(spark, folder)
    return {
        name: sink.read(spark, published_folder, name, schema)
        for name, schema in schemas.items()
    }


def _cells(orders: DataFrame, **aggregates: Column) -> DataFrame:
    day = truncate_to_day().alias("order_date")
    return aggregate_measures(
        orders, day, "product_category", "payment_method", "delivered", **aggregates
    )


def _prepare_report_builders(
    orders: DataFrame,
    shared_aggs: dict[Source, DataFrame],
    reports: dict[str, Report],
    scratch: Scratch,
) -> dict[str, Callable[[], DataFrame]]:
    """Materialize the shared aggregates and bind each report's build function to its sources."""
    sources = side_by_side(
        orders.sparkSession,
        lambda source: scratch.keep(shared_aggs[source]),
        shared_aggs,
    ) | {Source.ROWS: orders}
    return {
        name: partial(
            report.build,
            *[sources[source] for source in (report.source, report.helper) if source],
        )
        for name, report in reports.items()
    }


def run_exploration(
    sheet: DataFrame,
    folder: str,
    sink: Sink = PARQUET,
    extra_reports: Reports | None = None,
) -> Reports:
    """Write the 24 ``EXPLORATION_REPORTS`` for an unvalidated sheet, plus any ``extra_reports``, and read them back.

    The shared aggregates take three scans. Duplicates, outliers and the preview take one each, and statistics three.
    """
    date_bounds = array(F.min("order_date"), F.max("order_date"))
    shared_aggs = {
        Source.CELLS: _cells(
            sheet, extremes=date_bounds, missing=profiling.missing_counts(sheet)
        ),
        Source.CUSTOMERS: aggregate_measures(
            sheet, "customer_id", month_start().alias("order_date")
        ),
        Source.VALUES: aggregate_measures(sheet, "product_category", "order_value"),
    }
    extra_builders = {
        name: partial(table.select, "*")
        for name, table in (extra_reports or {}).items()
    }
    with temporary_results(sheet.sparkSession) as scratch:
        return write_reports(
            sheet.sparkSession,
            _prepare_report_builders(sheet, shared_aggs, EXPLORATION_REPORTS, scratch)
            | extra_builders,
            folder,
            sink,
        )


def run_business_reports(
    orders: DataFrame, folder: str, sink: Sink = PARQUET
) -> Reports:
    """Write the nine ``BUSINESS_REPORTS`` and read them back. Takes three scans and one shuffle by customer.

    A DataFrame over Parquet files or a versioned table is pinned at read time, so all nine use the same snapshot.
    """
    customer_totals = customers.tally_customers(
        orders, months=cohorts.months_with_orders()
    )
    shared_aggs = {Source.CELLS: _cells(orders), Source.CUSTOMERS: customer_totals}
    with temporary_results(orders.sparkSession) as scratch:
        return write_reports(
            orders.sparkSession,
            _prepare_report_builders(orders, shared_aggs, BUSINESS_REPORTS, scratch),
            folder,
            sink,
        )


def export_business_reports(
    spark: SparkSession, reports_folder: str, folder: str
) -> Reports:
    """Export the Parquet reports from ``run_business_reports`` to CSV and read them back."""
    published_folder = current_edition(spark, reports_folder)
    readers = {
        name: partial(spark.read.parquet, f"{published_folder}/{name}")
        for name in BUSINESS_REPORTS
    }
    return write_reports(spark, readers, folder, CSV)


def control_totals(
    tables: Reports, control_columns: dict[str, str], key: str
) -> DataFrame:
    """Return each table's name (in column ``key``), ``row_count`` and control column sum as ``control_total``."""
    totals = [
        tables[name].agg(
            lit(name).alias(key),
            count("*").alias("row_count"),
            F.sum(column).cast(TOTAL_TYPE).alias("control_total"),
        )
        for name, column in control_columns.items()
    ]
    return reduce(DataFrame.union, totals)


def business_control_totals(reports: Reports) -> DataFrame:
    """Return the business reports' ``control_totals``. Grand totals of revenue, and of lost revenue, must reconcile."""
    return control_totals(
        reports,
        {name: check.control for name, check in BUSINESS_CHECKS.items()},
        "report",
    )


def labelled_metrics(
    tables: Reports, checks: dict[str, ReportCheckSpec], key: str, metric_type: str
) -> DataFrame:
    """Return each row's table name (in column ``key``), ``row_label`` and primary metric as ``figure``."""
    metric_dfs = [
        tables[name].select(
            lit(name).alias(key),
            concat_ws(
                "|",
                *[col(label).cast("string") for label in check.labels] or [lit("all")],
            ),
            col(check.figure).cast(metric_type),
        )
        for name, check in checks.items()
    ]
    return reduce(DataFrame.union, metric_dfs).toDF(key, "row_label", "figure")


def business_metrics(reports: Reports) -> DataFrame:
    """Return ``labelled_metrics`` for the business reports."""
    return labelled_metrics(reports, BUSINESS_CHECKS, "report", "double")


def unpivot_metrics(name: str, metrics_df: DataFrame) -> DataFrame:
    """Unpivot a single row of numeric columns into rows of ``report``, ``metric`` and ``value``."""
    pairs = [
        struct(lit(c).alias("metric"), col(c).cast(TOTAL_TYPE).alias("value"))
        for c in metrics_df.columns
    ]
    return metrics_df.select(lit(name).alias("report"), inline(array(*pairs)))


def exploration_metrics(reports: Reports) -> DataFrame:
    """Return the ``row_count`` of every exploration report, plus each numeric value in the single-row reports."""

    def extract_metrics(name: str, report: DataFrame) -> DataFrame:
        if name in SINGLE_ROW_EXPLORATION_REPORTS:
            numeric_columns = [
                field.name
                for field in report.schema
                if isinstance(field.dataType, NumericType)
            ]
            return unpivot_metrics(
                name, report.select(lit(1).alias("row_count"), *numeric_columns)
            )
        return unpivot_metrics(name, report.agg(count("*").alias("row_count")))

    return reduce(
        DataFrame.union,
        [extract_metrics(name, reports[name]) for name in EXPLORATION_REPORTS],
    )
