"""Approximate aggregates with bounded error.

Both sketches are mergeable aggregate buffers: each task builds one sketch
per group and only sketches are shuffled, so a group holding a large share
of all rows costs no more network than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.operators.dimensions import bounded_size

# Base-2 logarithm of a distinct-count sketch's registers. 2^14 give a standard error of 0.8%, and
# groups far smaller than that are counted almost exactly.
SKETCH_LOG_SIZE = 14

# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, log_size: int) -> Column:
    """Estimated number of distinct values that are not NULL; 0 for a group without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, log_size)), F.lit(0))


def approx_unique_vehicles(rentals: DataFrame, vehicles: DataFrame,
                           log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct vehicles per (pickup_location, vehicle_type).

    Repeated vehicles rows do not change a distinct count, so the vehicle
    types are reduced to distinct (vehicle_id, vehicle_type) pairs. When
    those are proven small they are broadcast and rentals are never
    shuffled; otherwise rentals are first reduced to distinct
    (pickup_location, vehicle_id) pairs before the shuffle join.
    """
    types = vehicles.select("vehicle_id", "vehicle_type").distinct()
    pairs = rentals.select("pickup_location", "vehicle_id")
    if bounded_size(types):
        joined = pairs.join(F.broadcast(types), "vehicle_id", "left")
    else:
        joined = pairs.distinct().join(types, "vehicle_id", "left")
    return joined.groupBy("pickup_location", "vehicle_type").agg(
        approx_distinct("vehicle_id", log_size).alias("approx_unique_vehicles")
    )


def approx_amount_quantiles(rentals: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile amount per pickup location."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        rentals.where(F.col("total_amount").isNotNull())
        .groupBy("pickup_location")
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
        .select(
            "pickup_location", "amounts",
            F.col("q")[0].alias("amount_p50"),
            F.col("q")[1].alias("amount_p90"),
            F.col("q")[2].alias("amount_p99"),
        )
    )


def approx_daily_active_users(rentals: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Estimated distinct renter ids per start date."""
    return rentals.groupBy("rental_date").agg(
        approx_distinct("user_id", log_size).alias("approx_active_users")
    )


def daily_renter_sketches(rentals: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """(rental_date, renters): a mergeable sketch of the renters who start a rental on each day.

    A few kilobytes a day, worth storing: longer periods are merged from it without reading rentals again.
    """
    dated = rentals.where(F.col("rental_date").isNotNull() & F.col("user_id").isNotNull())
    return dated.groupBy("rental_date").agg(F.hll_sketch_agg("user_id", log_size).alias("renters"))


def rolling_active_renters(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimated distinct renters in the ``days`` days up to each day, from daily sketches.

    Every day from the first to the last has a row. The window goes over one row per calendar day.
    """
    span = sketches.agg(F.min("rental_date").alias("first"), F.max("rental_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("rental_date"))
    recent = Window.orderBy("rental_date").rowsBetween(1 - days, 0)
    merged = calendar.join(sketches, "rental_date", "left").withColumn("recent", F.hll_union_agg("renters").over(recent))
    return merged.select("rental_date", F.hll_sketch_estimate("recent").alias("active_renters"))
