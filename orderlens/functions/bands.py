"""Labeled bands for bucketing values by percentile."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from orderlens.functions.money import as_column


@dataclass(frozen=True)
class Bands:
    """Band labels in ascending order, and the percentile cut points between them."""

    labels: tuple[str, ...]
    cuts: tuple[Fraction, ...]

    def __post_init__(self):
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("bands need one more label than cuts")
        if [0, *self.cuts, 1] != sorted([0, *self.cuts, 1]):
            raise ValueError("cuts must rise from 0 to 1")

    def number(self, value: Column, lower_bounds: Column) -> Column:
        """Return a value's zero-based band index, given an array of inclusive lower bounds, one per cut point."""
        return sum(
            ((value >= lower_bounds[i]).cast("int") for i in range(len(self.cuts))),
            lit(0),
        )

    def label(self, band_index: Column | str) -> Column:
        """Return the label for a band index."""
        return get(lit(list(self.labels)), as_column(band_index))


# Band labels shown on dashboards, with their percentile cut points.
ORDER_VALUE_BANDS = Bands(
    labels=(
        "Q1 — Low Value",
        "Q2 — Below Average",
        "Q3 — Average",
        "Q4 — Above Average",
        "Top 10% — High Value",
    ),
    cuts=(Fraction(1, 4), Fraction(1, 2), Fraction(3, 4), Fraction(9, 10)),
)
CUSTOMER_VALUE_BANDS = Bands(
    labels=("4 — Below Median", "3 — Above Median", "2 — Top 25%", "1 — Top 10%"),
    cuts=(Fraction(1, 2), Fraction(3, 4), Fraction(9, 10)),
)
SPEND_TIERS = Bands(
    labels=("low", "mid", "high"), cuts=(Fraction(1, 3), Fraction(2, 3))
)
