"""Storage layout for the order table and its audit, quarantine and summary tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from orderlens.functions.dates import month_label
from orderlens.operators.joins import KeySet
from orderlens.schema import ORDER_SCHEMA
from orderlens.sources.table_views import TableWithViews
from orderlens.sources.versioned import (
    CompanionVersions,
    CompanionTable,
    VersionedTable,
)

ORDERS_VIEW = "stored_orders"


class OrderStore:
    """The tables for one shop. Opening a store creates its order table if it does not exist.

    Companion tables track what was loaded, merged and rejected, and are committed atomically with the orders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.orders = TableWithViews(
            spark, f"{self.folder}/orders", month_label(), ORDERS_VIEW
        )
        self.orders.create(ORDER_SCHEMA)
        self.workbook_log = CompanionTable(self.orders, f"{self.folder}/workbook_log")
        self.received_rows = CompanionTable(self.orders, f"{self.folder}/received_rows")
        self.applied_changes = CompanionTable(
            self.orders, f"{self.folder}/applied_changes"
        )
        self.rejected_workbook_rows = CompanionTable(
            self.orders, f"{self.folder}/quarantine/workbook_rows"
        )
        self.rejected_rows = CompanionTable(
            self.orders, f"{self.folder}/quarantine/rows"
        )
        self.rejected_changes = VersionedTable(
            spark, f"{self.folder}/quarantine/changes"
        )
        self.summary = VersionedTable(
            spark, f"{self.folder}/category_month_summary", col("year_month")
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether a store has been initialized in ``folder``."""
        return VersionedTable(spark, f"{folder}/orders").current() is not None


def row_hash(*columns: str) -> Column:
    """Hash the column values together with their null flags, so the position of a null affects the result."""
    return xxhash64(
        *[part for name in columns for part in (col(name), col(name).isNull())]
    )


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of a set of distinct rows, used to detect already processed input."""
    count, digest = df.agg(F.count("*"), F.hex(bit_xor(row_hash(*df.columns)))).first()
    return f"{count}-{digest}"


def replace_orders(
    table: VersionedTable,
    delete_keys: KeySet,
    incoming_df: DataFrame,
    label: str | None = None,
    along_with: CompanionVersions | None = None,
    months: Collection[str] | None = None,
) -> None:
    """Atomically delete the orders matching ``delete_keys`` and insert ``incoming_df``.

    Only files containing a deleted order are rewritten. They are found by scanning the id column, pruned to the
    ``months`` partitions if given.
    """
    affected_files = (
        table.files_holding(delete_keys.rows_in, months) if delete_keys.size else []
    )
    output_df = (
        incoming_df.unionByName(
            delete_keys.other_rows_in(table.read_paths(affected_files))
        )
        if affected_files
        else incoming_df
    )
    table.replace_paths(affected_files, output_df, label, along_with)
