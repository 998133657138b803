"""Shared measure definitions for rental metrics.

Metrics are computed in two steps so that they can be pre-aggregated below
a join and combined later without losing exactness:

1. ``partial_measures`` turns typed rentals into decomposable partial state
   (row count, exact decimal sum, counts of non-NULL values, max, min, whole
   seconds).
2. ``merge_measures`` sums such states, optionally multiplied by a weight
   (the number of matching dimension rows, which the left joins multiply
   rentals by).
3. ``final_measures`` turns merged state into the published, rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetstat.functions.rounding import (
    hours_from_seconds,
    mean_hours,
    mean_money,
    round_money,
)

STATE_COLUMNS = [
    "n_rows",
    "n_amount",
    "sum_amount",
    "max_amount",
    "min_amount",
    "n_seconds",
    "sum_seconds",
]


def weighted_amount(amount: Column | str, weight: Column | str) -> Column:
    """An exact sum of money times a row count, with all its places.

    Whole units and fractions are multiplied apart: Spark rounds the product of decimals as wide as
    sums of money to six places.
    """
    amount, weight = (F.col(c) if isinstance(c, str) else c for c in (amount, weight))
    amount, weight = amount.cast("decimal(37,10)"), weight.cast("decimal(10,0)")
    units = F.floor(amount).cast("decimal(27,0)")
    fraction = (amount - units).cast("decimal(11,10)")
    return (units * weight).cast("decimal(27,0)") + (fraction * weight).cast("decimal(20,10)")


def partial_measures() -> list[Column]:
    """Aggregate expressions over typed rentals producing the measure state."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount").alias("n_amount"),
        F.sum("amount").alias("sum_amount"),
        F.max("total_amount").alias("max_amount"),
        F.min("total_amount").alias("min_amount"),
        F.count("duration_seconds").alias("n_seconds"),
        F.sum("duration_seconds").alias("sum_seconds"),
    ]


def merge_measures(weight: Column | None = None) -> list[Column]:
    """Aggregate expressions that combine measure states, weighted by ``weight``."""

    def w(name: str) -> Column:
        c = F.col(name)
        return c if weight is None else c * weight

    return [
        F.sum(w("n_rows")).alias("n_rows"),
        F.sum(w("n_amount")).alias("n_amount"),
        F.sum("sum_amount" if weight is None else weighted_amount("sum_amount", weight)).alias("sum_amount"),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        F.sum(w("n_seconds")).alias("n_seconds"),
        F.sum(w("sum_seconds")).alias("sum_seconds"),
    ]


def final_measures() -> dict[str, Column]:
    """Published metric columns from a merged state, by output name."""
    return {
        "total_revenue": round_money(F.col("sum_amount")),
        "total_transactions": F.col("n_rows"),
        "avg_transaction": mean_money(F.col("sum_amount"), F.col("n_amount")),
        "max_transaction": F.col("max_amount"),
        "min_transaction": F.col("min_amount"),
        "avg_rental_duration_hours": mean_hours(F.col("sum_seconds"), F.col("n_seconds")),
        "total_rental_hours": hours_from_seconds(F.col("sum_seconds")),
    }


def sum_cents(c: Column | str) -> Column:
    """Exact sum of values already rounded to cents (re-aggregation of metrics)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(28,2)")).cast("double")
