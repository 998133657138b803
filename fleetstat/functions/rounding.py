"""Exact rounding to cents, halves away from zero.

Sums of money are kept as exact decimals and sums of durations as whole
seconds; rounding happens once, on the exact value, so the result does not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(total: Column) -> Column:
    """An exact decimal rounded to 2 places (HALF_UP on decimals is away from zero)."""
    return F.round(total, 2).cast("double")


def half_up_cents(numerator: Column, denominator: Column) -> Column:
    """``round(numerator / denominator, 0)`` halves away from zero, as a LONG.

    Both arguments are exact (integers or decimals); the quotient is taken
    with integral division, so no intermediate rounding can move a value
    that sits just below a half. NULL when the denominator is 0 or NULL.
    """
    doubled = F.abs(numerator) * 2 + denominator
    quotient = F.call_function("div", doubled, denominator * 2)
    return F.when(denominator != 0, F.signum(numerator).cast("long") * quotient)


def cents_to_double(cents: Column) -> Column:
    return (cents.cast("double") / 100.0)


def mean_money(total: Column, count: Column) -> Column:
    """Exact mean of decimal money values, rounded to cents, as DOUBLE.

    Totals up to 900 million are divided as whole ten-billionths in LONGs, about ten times faster than decimals.
    Above that, whole units are divided first and the rest after them, so neither leaves its type.
    """
    return F.when(
        (F.abs(total) <= 900_000_000) & count.between(1, 1_000_000_000), _mean_of_small(total, count),
    ).otherwise(_mean_of_large(total, count))


def _mean_of_small(total: Column, count: Column) -> Column:
    tiny = (total.cast("decimal(19,10)") * F.lit(10**10).cast("decimal(11,0)")).cast("long")
    half = count.cast("long") * (10**8 // 2)
    return cents_to_double(F.call_function("div", tiny + F.when(tiny < 0, -half).otherwise(half), half * 2))


def _mean_of_large(total: Column, count: Column) -> Column:
    size, count = F.abs(total).cast("decimal(37,10)"), count.cast("decimal(18,0)")
    units = F.call_function("div", size, F.nullif(count, F.lit(0).cast("decimal(18,0)")))
    rest = size - (units.cast("decimal(18,0)") * count).cast("decimal(27,0)")
    cents = half_up_cents(rest.cast("decimal(28,10)") * 100, count)
    mean = units.cast("decimal(20,0)") + (cents.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
    return (F.signum(total).cast("int") * mean).cast("double")


def hours_from_seconds(seconds: Column) -> Column:
    """A sum of whole seconds as hours, rounded to 2 places."""
    return cents_to_double(half_up_cents(seconds, F.lit(36)))


def mean_hours(seconds: Column, count: Column) -> Column:
    """Mean duration in hours from a sum of seconds, rounded to 2 places."""
    return cents_to_double(half_up_cents(seconds, count * 36))
