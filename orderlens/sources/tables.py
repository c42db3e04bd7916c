"""Readers for the shop's input tables, each stored as a ``<name>.parquet`` file or directory in one data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ORDERS = "shop_orders"
SHEET = "order_sheet"
LANDING = "order_landing"
WORKBOOKS = "order_workbooks"
CHANGES = "order_changes"
INPUT_TABLES = (ORDERS, SHEET, LANDING, WORKBOOKS, CHANGES)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored orders, all of which satisfy the validation rules."""
    return spark.read.parquet(table_path(data_dir, ORDERS))


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an analyst's order sheet, which is typed but unvalidated and has timestamps in ``order_date``."""
    return spark.read.parquet(table_path(data_dir, SHEET))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table of raw orders, with string fields and a unique ``row_id``."""
    return spark.read.parquet(table_path(data_dir, LANDING))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order change log: ``change_id``, ``changed_at``, ``change_type`` and the order fields."""
    return spark.read.parquet(table_path(data_dir, CHANGES))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
