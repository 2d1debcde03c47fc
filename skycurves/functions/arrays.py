"""Expressions over array columns that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column, of: Callable[..., Column]) -> Column:
    """Sum of ``of(element)`` or ``of(element, position)`` in double precision; nulls add nothing."""
    return F.aggregate(F.transform(values, of), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
