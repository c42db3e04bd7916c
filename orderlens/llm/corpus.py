"""Shared column expressions and helpers for operators on document tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from orderlens.operators.joins import broadcast_if_small
from orderlens.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_SUMMARY_PARTITIONS_PER_FILE = 32


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Return a composite key that identifies documents with null or duplicate ids. Only duplicate rows share a key."""
    return struct(document_id(), xxhash64("text").alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def coalesce_summary(summary: DataFrame) -> DataFrame:
    """Coalesce a shuffled DataFrame that is much smaller than the corpus, to avoid writing many small files.

    The session's shuffle partition count is sized for the corpus. Keeps at least one task per core.
    """
    spark = summary.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return summary.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            shuffle_partitions // _SUMMARY_PARTITIONS_PER_FILE,
        )
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Coalesce and materialize a shuffled DataFrame that is much smaller than the corpus."""
    return materialize(coalesce_summary(summary))


def materialize_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float]:
    """Materialize ``df`` and observe an aggregate metric in the same pass. The metric is 0 for empty input."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("figure")))
    return materialized, observation.get["figure"] or 0


def filter_selected_documents(
    docs: DataFrame, selection: DataFrame, key_fn: Callable[[], Column] = document_key
) -> DataFrame:
    """Return the selected rows of ``docs``, deduplicated and with all columns preserved.

    ``selection`` has one row per row of ``docs``, with its ``document`` key and a ``stays`` flag. Only rejected and
    duplicate keys are joined, so the text is not shuffled as long as they are few enough to broadcast.
    """
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "copy")
    key_counts = selection.groupBy(col("document").alias(key_col), "stays").count()
    flagged_keys, duplicate_key_count = materialize_with_metric(
        coalesce_summary(key_counts.filter("count > 1 OR NOT stays")), count_if("stays")
    )
    keyed_docs = docs.withColumn(key_col, key_fn())
    selected_docs = keyed_docs.join(
        broadcast_if_small(flagged_keys.select(key_col)), key_col, "left_anti"
    )
    if duplicate_key_count:
        duplicates = keyed_docs.join(
            broadcast_if_small(flagged_keys.filter("stays").select(key_col)),
            key_col,
            "left_semi",
        )
        dedup_window = Window.partitionBy(key_col).orderBy(struct("*").cast("string"))
        deduplicated = duplicates.withColumn(
            row_num_col, row_number().over(dedup_window)
        ).filter(col(row_num_col) == 1)
        selected_docs = selected_docs.union(deduplicated.drop(row_num_col))
    return selected_docs.drop(key_col)
