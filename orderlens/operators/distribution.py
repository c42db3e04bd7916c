"""Exact percentiles and running totals, computed without moving all values to a single partition.

Spark's ``percentile`` holds all distinct values of a group in one task, and an unpartitioned window does the same
with its rows. Here rows are first counted per distinct value, which removes skew from ties. The values are then
grouped into narrow buckets: a small table of bucket totals gives each bucket its offset, and running totals are
computed within the buckets in parallel.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from orderlens.functions.bands import Bands
from orderlens.functions.money import as_column, ceil_div, truncating_div

# Each bucket is 0.1% wider than the previous one, so fewer than 90,000 buckets cover the bigint range.
BUCKETS_PER_LOG_UNIT = 1024


def value_counts(
    df: DataFrame, value: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct ``value`` per group, as ``copies``. Values must be non-null integers."""
    return df.groupBy(*by, as_column(value).alias("value")).agg(
        count("*").alias("copies")
    )


def running_totals(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add per-group running totals to the output of ``value_counts``.

    ``below`` and ``sum_below`` are the count and sum of all smaller values. ``population`` and ``sum_all`` are the
    count and sum for the whole group.
    """
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    # A non-nullable join key avoids an inferred null filter, so both sides of the join reuse one scan and shuffle.
    bucketed_df = counts_df.withColumns(
        {"bracket": coalesce(bucket, lit(0)), "amount": value * col("copies")}
    )

    def sum_preceding(column: str, window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(column)

    group_window = Window.partitionBy(*by)
    offsets_df = (
        bucketed_df.groupBy(*by, "bracket")
        .agg(F.sum("copies").alias("copies"), F.sum("amount").alias("amount"))
        .select(
            *by,
            "bracket",
            sum_preceding("copies", group_window.orderBy("bracket")).alias(
                "copies_offset"
            ),
            sum_preceding("amount", group_window.orderBy("bracket")).alias(
                "amount_offset"
            ),
            F.sum("copies").over(group_window).alias("population"),
            F.sum("amount").over(group_window).alias("sum_all"),
        )
    )
    bucket_window = Window.partitionBy(*by, "bracket").orderBy("value")
    # Ungrouped offsets are bounded by the bucket count and safe to broadcast. Otherwise Spark decides by runtime size.
    return bucketed_df.join(
        offsets_df if by else broadcast(offsets_df), [*by, "bracket"]
    ).select(
        *counts_df.columns,
        (col("copies_offset") + sum_preceding("copies", bucket_window)).alias("below"),
        (col("amount_offset") + sum_preceding("amount", bucket_window)).alias(
            "sum_below"
        ),
        "population",
        "sum_all",
    )


def value_at(index: Column) -> Column:
    """Aggregate ``running_totals`` to the value at a zero-based index of the sorted group."""
    return F.max(when(col("below") <= index, col("value")))


def lowest_reaching(fraction: Fraction) -> Column:
    """Aggregate ``running_totals`` to the group's lowest value at or above an interpolated percentile."""
    return value_at(
        ceil_div((col("population") - 1) * fraction.numerator, fraction.denominator)
    )


def percentile(fraction: Fraction) -> Column:
    """Aggregate ``running_totals`` to a linearly interpolated percentile, as a decimal."""
    scaled_index = (col("population") - 1) * fraction.numerator
    lower = value_at(truncating_div(scaled_index, fraction.denominator))
    scaled_delta = (lowest_reaching(fraction) - lower).cast("decimal(19,0)") * F.max(
        scaled_index % fraction.denominator
    )
    return (lower + scaled_delta / fraction.denominator).cast("decimal(25,6)")


def with_band(
    df: DataFrame, value: Column | str, bands: Bands, counts_df: DataFrame | None = None
) -> DataFrame:
    """Add ``band``, the index of each row's percentile band across all rows. Equal values share a band.

    Pass ``counts_df`` to reuse precomputed ``value_counts`` for ``value``.
    """
    counts_df = value_counts(df, value) if counts_df is None else counts_df
    lower_bounds_df = running_totals(counts_df).agg(
        array(*map(lowest_reaching, bands.cuts))
    )
    return (
        df.withColumn("band_floors", lower_bounds_df.scalar())
        .withColumn("band", bands.number(as_column(value), col("band_floors")))
        .drop("band_floors")
    )
