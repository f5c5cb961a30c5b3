"""Small helpers for writing array logic as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Inside a lambda a plain column expression would be computed again per element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def longs(start: int | Column, stop: Column) -> Column:
    """The integers from ``start`` up to but not including ``stop``."""
    start = F.lit(start) if isinstance(start, int) else start
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>"))


def total(values: Column) -> Column:
    """Sum of an array of longs; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: a + x)
