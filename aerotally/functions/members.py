"""Static members of the movement, service and measure dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

TOTAL_MOVEMENT = "TOTAL"
TOTAL_SERVICE = "COMMERCIAL"
DIRECTIONS = ("ARRIVAL", "DEPARTURE")
SERVICE_PARTS = ("NON_REGULAR", "OTHER", "REGULAR")

# Sorted by code. A member's index is its surrogate key.
MOVEMENTS = (*DIRECTIONS, TOTAL_MOVEMENT)
SERVICES = (TOTAL_SERVICE, *SERVICE_PARTS)

MEASURES = ("PASSENGERS", "GOODS", "MAIL", "OPERATIONS")

# Values are published as unsigned 32-bit integers.
MAX_MEASURE_VALUE = 2**32 - 1


def member_id(code: Column, members: Sequence[str]) -> Column:
    """Return the fixed surrogate key for a member code, or null if the code is not in ``members``."""
    return coalesce(
        *[when(code == member, i) for i, member in enumerate(members)]
    ).cast("smallint")


def member_code(key: Column, members: Sequence[str]) -> Column:
    """Return the member code for a surrogate key. This is the inverse of :func:`member_id`."""
    return get(lit(list(members)), key)
