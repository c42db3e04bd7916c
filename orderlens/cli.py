"""Command-line interface: ``python -m orderlens <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import (
    customer_outlook,
    delivery_risk,
    demand,
    recommendations,
    segments,
)
from orderlens.plans import (
    dashboard,
    database_jobs,
    loading,
    refresh,
    reports,
    summary,
    workbook_exploration,
)
from orderlens.plans.store import OrderStore
from orderlens.queries.index import all_queries
from orderlens.session import get_or_create_session
from orderlens.sources import database
from orderlens.sources.workbooks import read_uploads, stream_workbook_folder
from orderlens.streaming.intake import OrderIngest, WorkbookIntake
from orderlens.streaming.reports import (
    CohortRetention,
    CustomerValues,
    FailureAlerts,
    RevenueTrend,
)
from orderlens.streaming.scorecard import CategoryScorecard

_SINKS = {"parquet": reports.PARQUET, "csv": reports.CSV}
_STREAMS = {
    "workbooks": WorkbookIntake,
    "orders": OrderIngest,
    "revenue-trend": RevenueTrend,
    "failure-alerts": FailureAlerts,
    "customer-values": CustomerValues,
    "cohorts": CohortRetention,
    "scorecard": CategoryScorecard,
}
_MODELS = {
    "delivery-failure": delivery_risk.backtest_failure_model,
    "repeat-purchase": customer_outlook.backtest_return_model,
    "customer-value": customer_outlook.backtest_value_model,
    "demand": demand.backtest_demand,
    "recommendations": recommendations.backtest_recommendations,
    "segments": segments.customer_behaviour_segments,
}


def _read_orders(spark: SparkSession, path: str) -> DataFrame:
    return (
        OrderStore(spark, path).orders.read()
        if OrderStore.exists(spark, path)
        else spark.read.parquet(path)
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query on a folder of input tables."""
    result_df = all_queries()[args.name](spark, args.data)
    return (
        _SINKS[args.format].store(result_df, args.output, args.name)
        if args.output
        else result_df
    )


def _run_exploration(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all exploratory reports for an unvalidated sheet."""
    saved_reports = reports.run_exploration(
        spark.read.parquet(args.sheet), args.output, _SINKS[args.format]
    )
    return reports.exploration_metrics(saved_reports)


def _run_workbook_exploration(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Write all exploratory reports for workbook rows, including invalid rows."""
    saved_reports = workbook_exploration.explore_workbooks(
        read_uploads(spark, args.uploads), args.output, _SINKS[args.format]
    )
    return workbook_exploration.workbook_metrics(saved_reports)


def _write_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the nine business reports."""
    saved_reports = reports.run_business_reports(
        _read_orders(spark, args.orders), args.output, _SINKS[args.format]
    )
    return reports.business_control_totals(saved_reports)


def _refresh_store(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a full refresh of a store's orders from the workbooks and publish the result."""
    return refresh.full_refresh(
        read_uploads(spark, args.uploads), args.store, args.database
    )


def _append_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append raw text rows to a store and show the restated summary rows."""
    store = OrderStore(spark, args.store)
    loading.append_rows(spark.read.parquet(args.rows), store)
    return summary.refresh_summary(store).filter("restated")


def _merge_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge order changes into a store and show the restated summary rows."""
    store = OrderStore(spark, args.store)
    loading.merge_changes(spark.read.parquet(args.changes), store)
    return summary.refresh_summary(store).filter("restated")


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh a store's reports, exports and views from its current orders."""
    refresh.publish(OrderStore(spark, args.store), args.database)
    return dashboard.view_overview(spark, args.database)


def _export_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a table in the relational database at DATABASE_URL with the orders."""
    database.write_orders(
        _read_orders(spark, args.orders),
        database.Database.from_environment(),
        args.table,
    )


def _write_reports_from_database(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Write the nine business reports from a table in the relational database at DATABASE_URL."""
    source_db = database.Database.from_environment()
    return database_jobs.report_on_database(
        spark, source_db, args.table, args.output, _SINKS[args.format]
    )


def _publish_to_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the dashboard views' rows to the relational database at DATABASE_URL."""
    published = database_jobs.publish_to_database(
        _read_orders(spark, args.orders), database.Database.from_environment()
    )
    controls = {name: check.control for name, check in dashboard.VIEW_CHECKS.items()}
    return reports.control_totals(published, controls, "view_name")


def _train_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a model with its predictions and, for predictive models, metrics on held-out days."""
    predictions_df = _MODELS[args.model](_read_orders(spark, args.orders), args.output)
    return reports.PARQUET.store(predictions_df, args.output, "predictions")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Incrementally process the files added to a folder since the last run."""
    options = (
        {"starting_orders": _read_orders(spark, args.starting_orders)}
        if args.job == "scorecard"
        else {}
    )
    if args.job == "workbooks" and not args.arrivals.rstrip("/").endswith(".parquet"):
        stream_df = stream_workbook_folder(spark, args.arrivals)
        options = {"inbox": args.arrivals}
    else:
        stream_df = spark.readStream.schema(
            spark.read.parquet(args.arrivals).schema
        ).parquet(args.arrivals)
    job = _STREAMS[args.job](spark, args.output, **options)
    if args.every is None:
        return job.catch_up(stream_df)
    job.start(stream_df, processingTime=f"{args.every} seconds").awaitTermination()
    return None


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": list(all_queries()),
            "metavar": "name",
            "help": "a query that the list command shows",
        },
        "data": {"help": "the folder with the input tables"},
        "sheet": {"help": "typed but unchecked orders, as Parquet"},
        "orders": {"help": "a store, or valid orders as Parquet"},
        "uploads": {
            "help": "a folder of .xlsx files, or a table of uploads named *.parquet"
        },
        "rows": {"help": "text rows with a row_id, as Parquet"},
        "changes": {"help": "order changes, as Parquet"},
        "arrivals": {"help": "the folder in which new files arrive"},
        "store": {"help": "the folder of the order store"},
        "output": {"help": "the folder for the results"},
        "table": {"help": "the name of the table in the database"},
        "model": {"choices": list(_MODELS)},
        "job": {"choices": list(_STREAMS)},
        "--output": {"help": "also store the result in this folder"},
        "--format": {"choices": list(_SINKS), "default": "parquet"},
        "--database": {"help": "the catalog database in which the views are kept"},
        "--starting-orders": {
            "help": "for the scorecard: the orders to which the changes apply"
        },
        "--every": {
            "type": int,
            "metavar": "SECONDS",
            "help": "keep running and look for new files this often",
        },
    }
    commands = {
        "query": (_run_query, "name data --output --format"),
        "explore": (_run_exploration, "sheet output --format"),
        "explore-workbooks": (_run_workbook_exploration, "uploads output --format"),
        "report": (_write_reports, "orders output --format"),
        "refresh": (_refresh_store, "uploads store --database"),
        "append": (_append_orders, "rows store"),
        "merge": (_merge_changes, "changes store"),
        "publish": (_publish, "store --database"),
        "to-database": (_export_to_database, "orders table"),
        "report-database": (_write_reports_from_database, "table output --format"),
        "publish-database": (_publish_to_database, "orders"),
        "train": (_train_model, "model orders output"),
        "stream": (_run_stream, "job arrivals output --starting-orders --every"),
    }
    parser = argparse.ArgumentParser(
        prog="orderlens", description="Order analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit or the site"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<30}{inspect.getdoc(query)}")
        return
    if (
        args.command == "stream"
        and args.job == "scorecard"
        and not args.starting_orders
    ):
        parser.error("the scorecard needs --starting-orders")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    result_df = args.run(get_or_create_session(args.master), args)
    if result_df is not None:
        result_df.show(args.show, truncate=60)
