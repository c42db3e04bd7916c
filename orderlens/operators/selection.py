"""Exact order statistics for high-cardinality columns, such as IDs and timestamps.

Counting each distinct value would shuffle the whole column. Instead, each pass over the table builds a histogram
of the range containing a target value and narrows that range to one bin. Only per-bin aggregates are shuffled, and
two or three passes are usually enough.
"""

import sys
from collections import defaultdict
from collections.abc import Collection, Hashable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BINS = 4096
_BINS_PER_RANGE = NUM_BINS + 3


class ValueRange(NamedTuple):
    """An inclusive range of a double column. Both ``low`` and ``high`` occur in the data."""

    column: str
    low: float
    high: float


class Target(NamedTuple):
    """An order statistic to find, given as a zero-based index into the sorted values of a range."""

    span: ValueRange
    index: int


def _sql_double_literal(value: float) -> str:
    return f"double('{value!r}')"


def _bin_case_sql(value_range: ValueRange, first_bin: int) -> str:
    """Build SQL CASE branches that bin a range. Each endpoint gets its own bin, so every pass makes progress."""
    # Clamp the bounds to finite values and halve them so that the range width cannot overflow.
    low = max(value_range.low, -sys.float_info.max) / 2
    high = min(value_range.high, sys.float_info.max) / 2
    inner_bin = f"int(({value_range.column} / 2 - {_sql_double_literal(low)}) / {_sql_double_literal(high - low or 1.0)} * {NUM_BINS})"
    return f"""
        WHEN {value_range.column} < {_sql_double_literal(value_range.low)} THEN NULL
        WHEN {value_range.column} = {_sql_double_literal(value_range.low)} THEN {first_bin}
        WHEN {value_range.column} < {_sql_double_literal(value_range.high)} THEN {first_bin + 1} + {inner_bin}
        WHEN {value_range.column} = {_sql_double_literal(value_range.high)} THEN {first_bin + _BINS_PER_RANGE - 1}
    """


def _compute_histograms(
    df: DataFrame, ranges: Collection[ValueRange]
) -> dict[ValueRange, list[tuple]]:
    """Return the count, min and max of each range's non-empty bins, in ascending order. Ranges must not overlap."""
    ranges, cases = sorted(ranges), defaultdict(str)
    for index, value_range in enumerate(ranges):
        cases[value_range.column] += _bin_case_sql(value_range, index * _BINS_PER_RANGE)
    bin_exprs = [
        f"struct(CASE {branches} END AS bin, {column} AS value) AS {column}"
        for column, branches in cases.items()
    ]
    bins_df = (
        df.selectExpr(*bin_exprs)
        .unpivot([], None, "column", "pair")
        .groupBy("pair.bin")
        .agg(F.count("*"), F.min("pair.value"), F.max("pair.value"))
    )
    histograms = defaultdict(list)
    for index, *bin_stats in zip(
        *bins_df.toArrow().drop_null().sort_by("bin").to_pydict().values(), strict=True
    ):
        histograms[ranges[index // _BINS_PER_RANGE]].append(bin_stats)
    return histograms


def _narrow_target(target: Target, histogram: list[tuple]) -> Target:
    index = target.index
    for count, low, high in histogram:
        if index < count:
            return Target(ValueRange(target.span.column, low, high), index)
        index -= count
    raise RuntimeError(f"column {target.span.column} changed between two passes")


def order_statistics(
    df: DataFrame, targets: dict[Hashable, Target]
) -> dict[Hashable, float]:
    """Return the value of each target. All targets share the same passes over ``df``."""
    while unresolved_ranges := {
        target.span for target in targets.values() if target.span.low < target.span.high
    }:
        histograms = _compute_histograms(df, unresolved_ranges)
        targets = {
            key: (
                _narrow_target(target, histograms[target.span])
                if target.span in unresolved_ranges
                else target
            )
            for key, target in targets.items()
        }
    return {key: target.span.low for key, target in targets.items()}
