"""Incrementally maintain the category scorecard from a change data capture (CDC) stream of orders."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, lit, struct, when

from orderlens.operators.changes import (
    CHANGE_FIELDS,
    CHANGE_SEQUENCE,
    change_validation_error,
    get_upserted_orders,
)
from orderlens.operators.joins import KeySet
from orderlens.operators.revenue import category_scorecard
from orderlens.operators.shuffles import repartition_by_size
from orderlens.operators.tally import negate_measures, aggregate_measures
from orderlens.schema import ORDER_FIELDS
from orderlens.sources.scratch import Scratch
from orderlens.streaming.job import StatefulStreamJob, batch_tag

_CATEGORY = "product_category"
_SCORECARD_INPUT_COLUMNS = ("order_id", _CATEGORY, "order_value", "delivered")
# Valid changes are keyed by order. Each invalid change gets its own key so that its duplicates can be detected.
_STATE_KEY = ["order_id", "unusable_id"]
_ARROW_BATCHES_PER_CHUNK = 100
_MAX_PUSHDOWN_IDS = 64


def _deduplicate_within_partitions(changes: DataFrame) -> DataFrame:
    """Keep the latest change per key in each million-row chunk, so a hot key cannot overload a task or the state."""
    keys = _STATE_KEY
    sort_order = [(name, "ascending") for name in CHANGE_SEQUENCE]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
            rows = pa.Table.from_batches(chunk).sort_by(sort_order)
            indexed = rows.select(keys).append_column(
                "place", pa.array(range(len(rows)))
            )
            yield from rows.take(
                indexed.group_by(keys).aggregate([("place", "max")])["place_max"]
            ).to_batches()

    return changes.mapInArrow(deduplicate_batches, changes.schema)


def _range_partition_by_id(orders: DataFrame) -> DataFrame:
    """Return the scorecard input columns, range-partitioned by order ID. For duplicate IDs, keep the greatest row."""
    partitioned = repartition_by_size(
        orders, orders.count(), "order_id", in_ranges=True
    )
    return (
        partitioned.groupBy("order_id")
        .agg(F.max(struct(*ORDER_FIELDS)).alias("row"))
        .select("row.*")
        .select(*_SCORECARD_INPUT_COLUMNS)
    )


def _look_up_orders(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up stored orders by ID. The lowest IDs are pushed down to the scan, so a small batch reads few pages."""
    order_id = col("order_id")
    pushdown_ids = [
        value
        for (value,) in ids.orderBy(order_id.asc_nulls_first())
        .limit(_MAX_PUSHDOWN_IDS)
        .collect()
    ]
    matched = orders.filter(
        reduce(or_, map(order_id.eqNullSafe, pushdown_ids), lit(False))
    )
    if len(pushdown_ids) < _MAX_PUSHDOWN_IDS:
        return matched
    return matched.union(
        KeySet(ids.filter(order_id > pushdown_ids[-1]), "order_id").rows_in(orders)
    )


class CategoryScorecard(StatefulStreamJob):
    """Maintain the category scorecard by applying streamed changes to an initial snapshot of orders.

    The first run snapshots and aggregates the starting orders; they never enter the state store. The state holds the
    change history of each changed order, including deletes, so stale out-of-order changes are detected and ignored.
    Each batch retracts its orders' previous values from the totals and adds the new ones. For an order's first change,
    the previous values are looked up in the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        starting_orders: DataFrame,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions)
        self.starting_orders = starting_orders.select(*ORDER_FIELDS)
        self.start_copy = self.table("starting_orders")
        self.totals = self.table("category_totals")
        self.scorecard = self.table("category_scorecard")
        self.quarantine = self.table("quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._store_start()
        self.quarantine.create(
            stream.select(
                *CHANGE_FIELDS, change_validation_error().alias("reason")
            ).schema
        )
        invalid_id = when(
            change_validation_error().isNotNull(), col("change_id")
        ).alias("unusable_id")
        tagged = _deduplicate_within_partitions(
            stream.select(*CHANGE_FIELDS, invalid_id)
        ).select("*", batch_tag())
        history = tagged.groupBy(_STATE_KEY).agg(
            collect_set(struct(*CHANGE_FIELDS, "batch")).alias("changes")
        )
        previous_changes = F.filter(
            "changes", lambda change: change.batch != col("batch")
        )
        return history.select("*", batch_tag()).select(
            "unusable_id",
            array_max(previous_changes).alias("former"),
            array_max("changes").alias("latest"),
        )

    def absorb(self, batch: DataFrame, label: str, scratch: Scratch) -> None:
        def select_changes(column: str, condition: Column) -> DataFrame:
            return batch.filter(condition).select(f"{column}.*").drop("batch")

        is_valid = col("unusable_id").isNull()
        is_first = col("former").isNull()
        self.quarantine.append(
            select_changes("latest", ~is_valid & is_first).withColumn(
                "reason", change_validation_error()
            ),
            label,
        )
        previous, latest = (
            get_upserted_orders(select_changes(column, is_valid)).select(
                *_SCORECARD_INPUT_COLUMNS
            )
            for column in ("former", "latest")
        )
        snapshot_orders = _look_up_orders(
            self.start_copy.read(),
            select_changes("latest", is_valid & is_first).select("order_id"),
        )
        retractions = negate_measures(
            aggregate_measures(previous.union(snapshot_orders), _CATEGORY)
        )
        totals = aggregate_measures(
            self.totals.read()
            .union(retractions)
            .union(aggregate_measures(latest, _CATEGORY)),
            _CATEGORY,
        )
        self.totals.replace(totals.filter(col("orders") > 0), label)
        self.scorecard.replace(category_scorecard(self.totals.read()), label)

    def result(self) -> DataFrame:
        return self.scorecard.read()

    def _store_start(self) -> None:
        """Initialize the snapshot, totals and scorecard tables, skipping any that a previous run already wrote."""
        if self.start_copy.current() is None:
            self.start_copy.replace(_range_partition_by_id(self.starting_orders))
        if self.totals.current() is None:
            self.totals.replace(aggregate_measures(self.start_copy.read(), _CATEGORY))
        if self.scorecard.current() is None:
            self.scorecard.replace(category_scorecard(self.totals.read()))
