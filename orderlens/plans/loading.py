"""Jobs that load rows into the order table.

Each job stages its companion table writes first, then commits them atomically with the orders. A failed job
therefore leaves the previous store intact, and a retry neither loses nor duplicates rows.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderlens.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    get_invalid_changes,
    get_upserted_orders,
)
from orderlens.operators.joins import KeySet, materialize_with_keys
from orderlens.operators.validation import (
    RAW_FIELDS,
    accepted_orders,
    validate_rows,
    rejected_rows,
    flag_duplicates,
)
from orderlens.plans.store import OrderStore, fingerprint, row_hash, replace_orders
from orderlens.schema import ORDER_FIELDS
from orderlens.sources.scratch import Scratch
from orderlens.sources.versioned import VersionedTable
from orderlens.sources.workbooks import decode_workbooks, intake_log, sheet_rows

_LOG = logging.getLogger(__name__)


def ingest_workbooks(
    uploads: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Decode the uploads once, and return their raw rows and the per-file ingestion log."""
    decoded_df = scratch.keep(decode_workbooks(uploads))
    if (
        unreadable_count := intake_log(decoded_df)
        .filter(col("status") == "unreadable")
        .count()
    ):
        _LOG.warning(
            "%d workbooks are unreadable; the workbook log says why", unreadable_count
        )
    return sheet_rows(decoded_df), intake_log(decoded_df)


def load_workbooks(uploads: DataFrame, store: OrderStore) -> None:
    """Overwrite the stored orders with the valid workbook rows, keeping the first row per order id.

    Every file is recorded in the workbook log, and every rejected row is quarantined. If the store already holds
    exactly these uploads, they are not decoded again. The overwrite also clears the history of appended rows and
    applied changes, so they can be ingested again.
    """
    label = "workbooks-" + fingerprint(
        uploads.select("workbook_id", "file_name", "content")
    )
    if store.orders.has_label(label):
        store.orders.repoint_views()
        return
    with Scratch(store.spark) as scratch:
        raw_df, log_df = ingest_workbooks(uploads, scratch)
        flagged_df = scratch.keep(
            flag_duplicates(validate_rows(raw_df), ["workbook_id", "sheet_row"])
        )
        staged_versions = {
            table.name: None
            for table in (
                store.received_rows,
                store.rejected_rows,
                store.applied_changes,
            )
        }
        staged_versions |= store.workbook_log.stage(log_df, replacing=True)
        staged_versions |= store.rejected_workbook_rows.stage(
            rejected_rows(flagged_df), replacing=True
        )
        store.orders.replace(accepted_orders(flagged_df), label, staged_versions)


def _filter_new_rows(
    validated_df: DataFrame, store: OrderStore, scratch: Scratch
) -> DataFrame:
    """Return the rows not yet ingested, matching on ``row_id`` and a hash of all raw values."""
    if store.received_rows.current() is None:
        return validated_df
    received_df = KeySet(validated_df, "row_id").rows_in(store.received_rows.read())
    hashed_df = validated_df.withColumn("cells", row_hash(*RAW_FIELDS))
    return scratch.keep(
        hashed_df.join(received_df, ["row_id", "cells"], "left_anti").select(
            *validated_df.columns
        )
    )


def append_rows(incoming_df: DataFrame, store: OrderStore) -> None:
    """Append raw string rows with a unique ``row_id`` to the order table without modifying existing orders.

    Invalid rows, later duplicates of an order id and ids that are already stored are quarantined. Rows ingested in
    any earlier batch are skipped, so each row is either stored or quarantined exactly once.
    """
    with Scratch(store.spark) as scratch:
        validated_df = _filter_new_rows(
            scratch.keep(validate_rows(incoming_df.select("row_id", *ORDER_FIELDS))),
            store,
            scratch,
        )
        if store.received_rows.current() and validated_df.isEmpty():
            store.orders.repoint_views()
            return
        is_first_valid = col("reason").isNull()
        flagged_df, incoming_keys = materialize_with_keys(
            flag_duplicates(validated_df, ["row_id"]),
            "order_id",
            scratch,
            is_first_valid,
        )
        deduped_df = flagged_df.filter(is_first_valid)
        _, existing_keys = materialize_with_keys(
            incoming_keys.rows_in(store.orders.read().select("order_id")),
            "order_id",
            scratch,
        )
        already_stored_df = existing_keys.rows_in(deduped_df).withColumn(
            "reason", lit("already_stored")
        )
        staged_versions = store.rejected_rows.stage(
            rejected_rows(flagged_df.union(already_stored_df))
        )
        staged_versions |= store.received_rows.stage(
            validated_df.select("row_id", row_hash(*RAW_FIELDS).alias("cells"))
        )
        accepted_df = accepted_orders(existing_keys.other_rows_in(deduped_df))
        store.orders.append(
            accepted_df,
            along_with=staged_versions,
            size=incoming_keys.size - existing_keys.size,
        )


def quarantine_changes(changes: DataFrame, quarantine: VersionedTable) -> None:
    """Append invalid changes to the quarantine table, skipping those already in it."""
    invalid_df = get_invalid_changes(changes)
    quarantined_df = quarantine.create(invalid_df.schema).read()
    quarantine.append(
        invalid_df.join(quarantined_df, "change_id", "left_anti").select(
            *invalid_df.columns
        )
    )


def merge_changes(changes: DataFrame, store: OrderStore) -> None:
    """Merge inserts, updates and deletes into the stored orders, applying the latest valid change per order.

    Applied changes, including deletes, are tracked so that a late-arriving change never overwrites a newer one.
    Replaying the same changes writes no orders.
    """
    quarantine_changes(changes, store.rejected_changes)
    with Scratch(store.spark) as scratch:
        latest_changes = get_latest_changes(changes)
        applied_changes = (
            store.applied_changes.read()
            if store.applied_changes.current()
            else latest_changes.limit(0)
        )
        pending_changes = scratch.keep(
            filter_newer_changes(latest_changes, applied_changes)
        )
        changed_keys = KeySet(pending_changes, "order_id")
        if not changed_keys.size:
            store.orders.repoint_views()
            return
        staged_versions = store.applied_changes.stage(pending_changes)
        replace_orders(
            store.orders,
            changed_keys,
            get_upserted_orders(pending_changes),
            along_with=staged_versions,
        )
