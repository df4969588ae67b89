"""Expressions for summing and comparing published values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def or_zero(amount: Column | str) -> Column:
    """Return the amount, replacing null with 0."""
    return coalesce(amount, lit(0))


def sum_where(condition: Column, value_col: str = "obs_value") -> Column:
    """Sum a column over the rows that match a condition. Returns null if no matching row has a value."""
    return F.sum(when(condition, col(value_col)))


@dataclass(frozen=True)
class Tolerance:
    """Allowed difference between a published total and the sum of its parts. The relative term scales with that sum."""

    absolute: float = 1e-6
    relative: float = 1e-5

    def accepts(self, published_total: Column, parts_sum: Column) -> Column:
        return F.abs(
            published_total - parts_sum
        ) <= self.absolute + self.relative * F.abs(parts_sum)


DEFAULT_TOLERANCE = Tolerance()
ZERO_TOLERANCE = Tolerance(absolute=0.0, relative=0.0)
