"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative numbers, doubling the offset each step (Hillis-Steele scan)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind_once(numbers, scan)
