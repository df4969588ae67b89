"""Period label expressions. Months (``MM/yyyy``) and years (``yyyy``) share one column; malformed labels never raise."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    get,
    last_day,
    lit,
    octet_length,
    substring,
    when,
)

FIRST_YEAR, LAST_YEAR = 1900, 2099
MONTH_PREFIXES = tuple(f"{month:02}/" for month in range(1, 13))


def _byte_substring(column: str, start: int, length: int) -> Column:
    """Return a substring by byte position, which avoids UTF-8 decoding on every row of a cube."""
    return substring(col(column).cast("binary"), start, length).cast("string")


def is_valid_period(column: str = "time_period") -> Column:
    """Check for a well-formed month or year from 1900 to 2099. Only four digits can cast to a number in that range."""
    has_valid_format = (octet_length(column) == len("yyyy")) | (
        is_monthly_period(column) & _byte_substring(column, 1, 3).isin(*MONTH_PREFIXES)
    )
    return has_valid_format & coalesce(period_year(column), lit(0)).between(
        FIRST_YEAR, LAST_YEAR
    )


def is_monthly_period(column: str = "time_period") -> Column:
    """Return true for a month and false for a year. Assumes a well-formed label."""
    return octet_length(column) == len("MM/yyyy")


def period_grain(column: str = "time_period") -> Column:
    """Classify a period label as ``month``, ``year`` or ``invalid``."""
    return when(
        is_valid_period(column),
        when(is_monthly_period(column), "month").otherwise("year"),
    ).otherwise("invalid")


def year_label(column: str = "time_period") -> Column:
    """Extract the ``yyyy`` label from a well-formed period."""
    return _byte_substring(column, -4, 4)


def period_year(column: str = "time_period") -> Column:
    """Extract the year of a well-formed period as an integer."""
    return year_label(column).try_cast("int")


def period_month(column: str = "time_period") -> Column:
    """Extract the calendar month (1 to 12) from a well-formed monthly label."""
    return _byte_substring(column, 1, 2).try_cast("int")


def parse_month_prefix(column: str = "time_period") -> Column:
    """Parse the calendar month from a label's ``MM/`` prefix, or return 0 if it has no valid prefix."""
    return when(
        _byte_substring(column, 1, 3).isin(*MONTH_PREFIXES), period_month(column)
    ).otherwise(0)


def period_number(column: str = "time_period") -> Column:
    """Encode a well-formed period as the integer ``yyyyMM``, using month 0 for annual periods."""
    return period_year(column) * 100 + parse_month_prefix(column)


def period_from_number(number: Column) -> Column:
    """Convert a :func:`period_number` back to its period label."""
    return concat(
        get(lit(["", *MONTH_PREFIXES]), number % 100),
        floor(number / 100).cast("string"),
    )


def month_number(column: str = "time_period") -> Column:
    """Convert a monthly label to months since year 0, so that subtraction gives the months between two periods."""
    return period_year(column) * 12 + period_month(column) - 1


def month_number_from_date(day: date) -> int:
    """Return the :func:`month_number` of a date."""
    return day.year * 12 + day.month - 1


def month_start(number: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    reference_date = date(2000, 1, 1)
    return add_months(
        lit(reference_date), number - month_number_from_date(reference_date)
    )


def year_from_month_number(number: Column) -> Column:
    """Return the year of a :func:`month_number`."""
    return floor(number / 12).cast("int")


def month_bit(column: str = "time_period") -> Column:
    """Encode the month as a bitmask, so ``bit_or`` can collect a year's distinct months without a second shuffle."""
    return call_function("shiftleft", lit(1), period_month(column) - 1)


def period_bounds(column: str = "time_period") -> tuple[Column, Column]:
    """Return the first and last day of a period. Both are null for a malformed label."""
    january = period_year(column) * 12
    first_month = when(is_monthly_period(column), month_number(column)).otherwise(
        january
    )
    last_month = when(is_monthly_period(column), month_number(column)).otherwise(
        january + 11
    )
    return when(is_valid_period(column), month_start(first_month)), when(
        is_valid_period(column), last_day(month_start(last_month))
    )
