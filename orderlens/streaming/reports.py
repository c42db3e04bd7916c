"""Streaming jobs that incrementally update reports from valid orders. Each converges to its batch equivalent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    concat,
    desc,
    lit,
    pmod,
    size,
    spark_partition_id,
    struct,
)

from orderlens.functions.dates import month_start
from orderlens.operators.cohorts import cohort_cells, retention_grid
from orderlens.operators.customers import lifetime_values, tally_customers
from orderlens.operators.delivery import failure_alerts
from orderlens.operators.revenue import revenue_trend
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import Scratch
from orderlens.streaming.job import (
    STATE_PARTITIONS,
    StatefulStreamJob,
    StreamJob,
    batch_tag,
)

# State keyed by date and category stays small at any order volume; more partitions would only create more files.
_SMALL_STATE_SETTINGS = {STATE_PARTITIONS: "4"}
# Tracking the total number of state rows costs RocksDB an extra lookup on every write.
_NO_ROW_TRACKING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
# Maximum number of salted keys per customer and month.
_NUM_SALT_BUCKETS = 256


class RevenueTrend(StreamJob):
    """Maintain the monthly revenue trend. A late order restates its month and any metrics derived from that month."""

    output_mode = "complete"
    settings = _SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trend = self.table("revenue_trend")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_measures(stream, month_start().alias("order_date"))

    def absorb(self, batch: DataFrame, label: str, scratch: Scratch) -> None:
        self.trend.replace(revenue_trend(batch), label)

    def result(self) -> DataFrame:
        return self.trend.read()


class FailureAlerts(StreamJob):
    """Maintain the active ``failure_alerts``. An alert is retracted if later orders invalidate it."""

    output_mode = "complete"
    settings = _SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self.table("failure_alerts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_measures(stream, "product_category", "order_date")

    def absorb(self, batch: DataFrame, label: str, scratch: Scratch) -> None:
        self.alerts.replace(failure_alerts(batch), label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CustomerValues(StatefulStreamJob):
    """Maintain each customer's lifetime value and delivery metrics.

    The customers in a batch are scattered across the table, so copy-on-write would rewrite every file each time.
    Upserts are merge-on-read instead: they append rows with an increasing ``revision``, and readers select the latest
    revision per customer. Every ``revisions_kept`` upserts, the table is compacted to one row per customer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        revisions_kept: int = 32,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions)
        self.customers = self.table("customer_values")
        self.revisions_kept = revisions_kept

    def prepare(self, stream: DataFrame) -> DataFrame:
        return lifetime_values(tally_customers(stream))

    def absorb(self, batch: DataFrame, label: str, scratch: Scratch) -> None:
        current_version = self.customers.current()
        revision = current_version.number + 1 if current_version else 0
        updates = batch.withColumn("revision", lit(revision))
        if revision and revision % self.revisions_kept == 0:
            self.customers.replace(
                self._newest(self.customers.read().union(updates)), label
            )
        else:
            self.customers.append(updates, label)

    def result(self) -> DataFrame:
        return self._newest(self.customers.read()).drop("revision")

    @staticmethod
    def _newest(revisions: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(desc("revision"))
        )
        return (
            revisions.withColumn("age", row_number).filter(col("age") == 1).drop("age")
        )


class CohortRetention(StatefulStreamJob):
    """Maintain the cohort retention grid.

    The state stores each customer's active months. Each batch retracts its customers' previous contributions to the
    grid and adds them back with the new months included. A late-arriving order can therefore move its customer to an
    earlier cohort.

    State lookups dominate the cost, so query progress reports the number of updated state rows but not the total.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int | None = None):
        super().__init__(spark, folder, partitions)
        self.settings = self.settings | _NO_ROW_TRACKING_SETTINGS
        self.grid = self.table("cohort_retention")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Deduplication emits each (customer, month) at most once per salt, even for a hot customer.
        # Salting by partition ID means a month only uses as many keys as the input partitions it spans.
        salt = pmod(spark_partition_id().cast("bigint"), lit(_NUM_SALT_BUCKETS)).alias(
            "salt"
        )
        visits = stream.select(
            "customer_id", month_start().alias("month"), salt
        ).dropDuplicates()
        tagged = visits.select("*", batch_tag())
        history = tagged.groupBy("customer_id").agg(
            collect_set(struct("month", "batch")).alias("visits")
        )
        known_months = array_distinct(
            F.filter("visits", lambda visit: visit.batch != col("batch"))["month"]
        )
        new_months = array_except("visits.month", known_months)
        return history.select("*", batch_tag()).select(
            known_months.alias("known"), new_months.alias("added")
        )

    def absorb(self, batch: DataFrame, label: str, scratch: Scratch) -> None:
        updates = batch.filter(size("added") > 0)
        retractions = updates.select(
            col("known").alias("months"), lit(-1).alias("sign")
        )
        additions = updates.select(concat("known", "added"), lit(1))
        cells = cohort_cells(retractions.union(additions), weight="sign")
        if self.grid.current():
            cells = cells.union(self.grid.read().select(*cells.columns))
        totals = cells.groupBy("cohort_month", "month_number").agg(
            F.sum("active_customers").alias("active_customers")
        )
        self.grid.replace(
            retention_grid(totals.filter(col("active_customers") > 0)), label
        )

    def result(self) -> DataFrame:
        return self.grid.read().orderBy("cohort_month", "month_number")
