"""Data profiling for any table: row previews, summary statistics, duplicates and missing values."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnan,
    lit,
    stddev_samp,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from orderlens.functions.dates import SECONDS_PER_DAY, seconds_between
from orderlens.operators.joins import join_lookup
from orderlens.operators.selection import ValueRange, Target, order_statistics
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import create_small_dataframe

_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)
_STATISTICS_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double,"
    " max double"
)


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def _is_missing(field: StructField) -> Column:
    value = _quoted_column(field.name)
    return (
        value.isNull() | isnan(value)
        if isinstance(field.dataType, FloatType | DoubleType)
        else value.isNull()
    )


def preview(table: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, so the result is independent of file order."""
    return table.orderBy(
        *[_quoted_column(name).asc_nulls_last() for name in table.columns]
    ).limit(rows)


def missing_counts(table: DataFrame) -> Column:
    """Build an aggregate array of each column's missing (null or NaN) count, followed by the total row count."""
    return array(
        *[count_if(_is_missing(field)) for field in table.schema], F.count("*")
    )


def null_counts(table: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Return each column's data type and missing value count, along with the table's shape.

    Pass ``groups`` to reuse precomputed per-group ``missing_counts``, held in a column named ``missing``.
    """
    groups = (
        table.agg(missing_counts(table).alias("missing")) if groups is None else groups
    )
    *missing_totals, total_rows = (
        coalesce(F.sum(col("missing")[i]), lit(0))
        for i in range(len(table.columns) + 1)
    )
    column_structs = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count.alias("null_count"),
        )
        for field, count in zip(table.schema, missing_totals, strict=True)
    ]
    counts_df = groups.agg(
        array(*column_structs).alias("columns"), total_rows.alias("total_rows")
    )
    return counts_df.select(
        inline("columns"), "total_rows", lit(len(table.columns)).alias("total_columns")
    )


def _distinct_rows_with_counts(table: DataFrame) -> DataFrame:
    return table.groupBy(*map(_quoted_column, table.columns)).agg(
        F.count("*").alias("_copies")
    )


def duplicate_count(table: DataFrame) -> DataFrame:
    """Return the exact-duplicate row count, excluding first occurrences, and the table's shape. Nulls compare equal."""
    total_rows = coalesce(F.sum("_copies"), lit(0))
    return _distinct_rows_with_counts(table).agg(
        (total_rows - F.count("*")).alias("duplicate_rows"),
        total_rows.alias("total_rows"),
        lit(len(table.columns)).alias("total_columns"),
    )


def find_duplicate_keys(table: DataFrame, key: str = "order_id") -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and the columns with conflicting values."""

    def name_if_conflicting(name: str) -> Column:
        value = _quoted_column(name)
        partly_null = F.count(value).between(1, F.count("*") - 1)
        return when(partly_null | (F.min(value) != F.max(value)), name)

    key_counts_df = (
        table.filter(col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    )
    duplicate_keys_df = materialize(key_counts_df.filter(col("_rows") > 1))
    return (
        _distinct_rows_with_counts(
            join_lookup(table, duplicate_keys_df, [key], "_rows").drop("_rows")
        )
        .groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_versions"),
            concat_ws(
                ",",
                *[name_if_conflicting(name) for name in table.columns if name != key],
            ).alias("differing_columns"),
        )
    )


def _as_double(field: StructField) -> Column:
    """Cast a column to double. Dates and timestamps become days since 1970-01-01, and missing values become null."""
    value = _quoted_column(field.name)
    if isinstance(field.dataType, DateType):
        return unix_date(value).cast("double")
    if isinstance(field.dataType, TimestampType):
        return value.cast("double") / SECONDS_PER_DAY
    if isinstance(field.dataType, TimestampNTZType):
        return (
            seconds_between(lit("1970-01-01"), value).cast("double") / SECONDS_PER_DAY
        )
    return when(~_is_missing(field), value.cast("double"))


def _quartiles(
    numeric_df: DataFrame, column_stats: dict[str, Row]
) -> dict[str, list[float]]:
    """Compute the three interpolated quartiles of each column that has non-null values."""
    positions = {
        name: [divmod((stats.n - 1) * quartile, 4) for quartile in (1, 2, 3)]
        for name, stats in column_stats.items()
        if stats.n
    }
    targets = {
        (name, rank): Target(
            ValueRange(name, column_stats[name].min, column_stats[name].max), rank
        )
        for name in positions
        for index, remainder in positions[name]
        for rank in (index, index + bool(remainder))
    }
    values = order_statistics(numeric_df, targets)

    def interpolate(name: str, index: int, remainder: int) -> float:
        lower = values[name, index]
        upper = values[name, index + bool(remainder)]
        return lower if lower == upper else lower + (upper - lower) * remainder / 4

    return {
        name: [interpolate(name, *position) for position in positions[name]]
        for name in positions
    }


def summary_statistics(table: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for each numeric, date and timestamp column.

    Dates and timestamps are measured in days since 1970-01-01, and their standard deviation is null.
    """
    supported_fields = [
        field
        for field in table.schema
        if isinstance(field.dataType, (NumericType, *_TIME_TYPES))
    ]
    if not supported_fields:
        raise ValueError("the table has no numeric, date or timestamp column")
    fields = {f"column_{i}": field for i, field in enumerate(supported_fields)}
    numeric_df = table.select(
        *[_as_double(field).alias(name) for name, field in fields.items()]
    )
    aggregates = {
        "n": F.count,
        "mean": avg,
        "std": stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    column_structs = [
        struct(
            *[agg_fn(name).alias(label) for label, agg_fn in aggregates.items()]
        ).alias(name)
        for name in fields
    ]
    column_stats = numeric_df.agg(*column_structs).first().asDict()
    quartiles = _quartiles(numeric_df, column_stats)

    def build_summary_row(name: str) -> tuple:
        field, stats = fields[name], column_stats[name]
        std = None if isinstance(field.dataType, _TIME_TYPES) else stats.std
        return (
            field.name,
            stats.n,
            stats.mean,
            std,
            stats.min,
            *quartiles.get(name, [None] * 3),
            stats.max,
        )

    return create_small_dataframe(
        table.sparkSession,
        [build_summary_row(name) for name in fields],
        _STATISTICS_SCHEMA,
    )
