"""Daily rental demand forecast per pickup location.

A seasonal weekly mean: the forecast for a future day at a location is the
average number of rentals on the same weekday over the last
``history_weeks`` weeks before the forecast origin (days without rentals
count as zero). It needs no model fitting, is robust to the sparse,
skewed per-location series of the rental data, and is computed entirely
with grouped aggregation: per (location, day) counts, per (location,
weekday) means, and one small explode of future dates per location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.operators.dimensions import attach_location_labels

FORECAST_COLUMNS = [
    "pickup_location", "location_name", "city", "state", "forecast_date",
    "forecast_rentals", "history_weeks",
]


def daily_location_counts(rentals: DataFrame) -> DataFrame:
    """(pickup_location, rental_date, rentals) over rows with both keys."""
    return (
        rentals.where(F.col("pickup_location").isNotNull() & F.col("rental_date").isNotNull())
        .groupBy("pickup_location", "rental_date")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def last_rental_date(rentals: DataFrame) -> dt.date | None:
    """The latest start date in the history (one scalar)."""
    return rentals.agg(F.max("rental_date")).first()[0]


def daily_demand_forecast(rentals: DataFrame, locations: DataFrame, horizon_days: int = 7,
                          history_weeks: int = 8, origin: dt.date | None = None) -> DataFrame:
    """Forecast rentals per location for the ``horizon_days`` days after ``origin``.

    ``origin`` defaults to the last start date in the history; only days up
    to and including it are used, so a past origin gives a held-out
    forecast that can be scored against what happened.
    """
    if origin is None:
        origin = last_rental_date(rentals)
    if origin is None:
        raise ValueError("no rental has a start date to forecast from")
    first = origin - dt.timedelta(days=7 * history_weeks - 1)
    counts = daily_location_counts(rentals)
    window = counts.where((F.col("rental_date") >= F.lit(first)) & (F.col("rental_date") <= F.lit(origin)))
    seasonal = window.groupBy("pickup_location", F.dayofweek("rental_date").alias("dow")).agg(
        (F.sum("rentals") / F.lit(float(history_weeks))).alias("mean_rentals")
    )
    sites = counts.where(F.col("rental_date") <= F.lit(origin)).select("pickup_location").distinct()
    future = sites.select(
        "pickup_location",
        F.explode(F.sequence(F.lit(origin + dt.timedelta(days=1)),
                             F.lit(origin + dt.timedelta(days=horizon_days)))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    forecast = future.join(seasonal, ["pickup_location", "dow"], "left").select(
        "pickup_location", "forecast_date",
        F.round(F.coalesce(F.col("mean_rentals"), F.lit(0.0)), 2).alias("forecast_rentals"),
        F.lit(history_weeks).alias("history_weeks"),
    )
    return attach_location_labels(forecast, locations).select(*FORECAST_COLUMNS)
