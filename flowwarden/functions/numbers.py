"""Numeric helper expressions that behave the same with ANSI mode on or off."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def all_finite(values: Column | str) -> Column:
    """Check that all elements are finite. NaN sorts as the array maximum, and nulls propagate."""
    return (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf)


def is_missing(value: Column | str) -> Column:
    """Return true for null or NaN."""
    return F.isnull(value) | F.isnan(value)


def is_infinite(value: Column | str) -> Column:
    """Return true for positive or negative infinity."""
    return F.abs(value) == math.inf


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def double_array(values: Iterable[float]) -> Column:
    """Build a full-precision ``array<double>`` literal, sent to the JVM as a single expression."""
    literals = ", ".join(f"'{float(value)!r}'" for value in values)
    return F.expr(f"CAST(array({literals}) AS array<double>)")


def uniform(seed: int, salt: str, *keys: str) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), deterministic on retry and independent across salts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt} {seed}"), *keys), 11) / float(
        2**53
    )
