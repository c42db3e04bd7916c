"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import DataType, StructType

from orderlens.operators.shuffles import repartition_by_size
from orderlens.sources.scratch import Scratch

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 1000
_BYTES_PER_FIELD = 16


def _count_nested_fields(kind: DataType) -> int:
    return (
        sum(1 + _count_nested_fields(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 0
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's estimated size is within ``BROADCAST_BYTES``.

    The estimate supports only primitive columns and structs of numeric fields.
    """
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        byte_lengths, lit(_BYTES_PER_FIELD * _count_nested_fields(table.schema))
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Larger tables use shuffle joins."""
    return broadcast(df) if fits_broadcast(df) else df


def _key_stats(ids: Column) -> list[Column]:
    return [
        count(ids).alias("size"),
        F.min(ids).alias("lowest"),
        F.max(ids).alias("highest"),
    ]


class KeySet:
    """IDs from one column of a materialized table, used to filter much larger tables. The IDs must be unique.

    Key statistics are computed once. Small key sets are broadcast, so the large table is never shuffled. Larger sets
    are split into bounded partitions for a shuffle hash join, which avoids sorting the large table.
    """

    def __init__(self, rows: DataFrame, key: str, stats: dict | None = None):
        """Pass ``stats`` to reuse precomputed key statistics: ``size``, ``lowest`` and ``highest``."""
        self.key = key
        stats = stats or rows.agg(*_key_stats(col(key))).first().asDict()
        self.size = stats["size"]
        self._lowest = stats["lowest"]
        self._highest = stats["highest"]
        can_broadcast = self.size * _BYTES_PER_FIELD <= BROADCAST_BYTES
        ids = rows.select(key)
        self._ids = (
            broadcast(ids)
            if can_broadcast
            else repartition_by_size(ids, self.size, key).hint("shuffle_hash")
        )

    def rows_in(self, table: DataFrame) -> DataFrame:
        """Return rows whose key is in the set. The key range filter is pushed down for Parquet data skipping."""
        in_range_df = table.filter(col(self.key).between(self._lowest, self._highest))
        return in_range_df.join(self._ids, self.key, "left_semi").select(*table.columns)

    def other_rows_in(self, table: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return table.join(self._ids, self.key, "left_anti").select(*table.columns)


def materialize_with_keys(
    rows: DataFrame, key: str, scratch: Scratch, where: Column | None = None
) -> tuple[DataFrame, KeySet]:
    """Materialize the rows and return them with a ``KeySet``, collecting key statistics during the write.

    If ``where`` is given, the key set contains only the keys of matching rows.
    """
    where = lit(True) if where is None else where
    observation = Observation()
    materialized_df = scratch.keep(
        rows.observe(observation, *_key_stats(when(where, col(key))))
    )
    return materialized_df, KeySet(materialized_df.filter(where), key, observation.get)


def get_hot_keys(key_counts_df: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Return the top ``HOT_KEYS`` rows by ``size``. Any other key accounts for less than 0.1% of the total."""
    return key_counts_df.orderBy(desc(size), *keys).limit(HOT_KEYS)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a large table to a materialized lookup table with one row per join key.

    ``size`` names the lookup column that holds each key's row count. A small lookup is broadcast in full. Otherwise
    only its hot keys are broadcast, and the remaining, evenly distributed rows use a shuffle join.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    hot_keys_df = broadcast(get_hot_keys(lookup_df, keys, size))
    return (
        rows.join(hot_keys_df, keys, "left_anti")
        .join(lookup_df, keys, how)
        .unionByName(rows.join(hot_keys_df, keys))
    )
