"""Reports over the metric tables.

Reports read metric DataFrames (or catalog tables), never raw rentals. Money
that is summed again is summed exactly in cents. Rankings carry explicit
tie keys so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.functions.measures import sum_cents
from fleetstat.operators.ranking import first_within, numbered_within, sort_ascending, top_k

LOCATION_KEYS = ["pickup_location", "location_name", "city", "state"]
USER_KEYS = ["user_id", "first_name", "last_name", "email"]


def top_locations_by_revenue(vlm: DataFrame, k: int = 5) -> DataFrame:
    """Locations (with labels) earning the most revenue across all types."""
    agg = vlm.groupBy(*LOCATION_KEYS).agg(sum_cents("total_revenue").alias("total_revenue"))
    return top_k(agg, "total_revenue", k, LOCATION_KEYS)


def revenue_summary(vlm: DataFrame, k: int = 5) -> DataFrame:
    """The scheduled summary: location ids with the most revenue, by id alone."""
    agg = vlm.groupBy("pickup_location").agg(sum_cents("total_revenue").alias("total_rev"))
    return top_k(agg, "total_rev", k, ["pickup_location"])


def top_vehicle_type_per_location(vlm: DataFrame) -> DataFrame:
    """For each location, the metric row of the most rented vehicle type."""
    rows = vlm.select("pickup_location", "location_name", "vehicle_type", "total_transactions")
    return first_within(rows, ["pickup_location"], "total_transactions",
                        ["vehicle_type", "location_name"])


def vehicle_type_rank_per_location(vlm: DataFrame) -> DataFrame:
    """Every metric row numbered by rentals within its location."""
    rows = vlm.select("pickup_location", "location_name", "vehicle_type", "total_transactions")
    return numbered_within(rows, ["pickup_location"], "total_transactions",
                           ["vehicle_type", "location_name"])


def most_active_users(um: DataFrame, k: int = 5) -> DataFrame:
    """Renters with the most rentals."""
    return top_k(um, "total_transactions", k, USER_KEYS).select(
        "user_id", "first_name", "last_name", "total_transactions",
        "total_rental_hours", "total_spent",
    )


def top_spending_users(um: DataFrame, k: int = 5) -> DataFrame:
    """Renters who spent the most."""
    return top_k(um, "total_spent", k, USER_KEYS).select(
        "user_id", "first_name", "last_name", "total_spent",
        "total_transactions", "total_rental_hours",
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """The daily series in date order, the NULL date last."""
    return sort_ascending(
        daily.select("rental_date", "daily_transaction_count", "daily_revenue"), "rental_date"
    )


def peak_revenue_day(daily: DataFrame, k: int = 1) -> DataFrame:
    """The day(s) with the most revenue; ties to the earlier date."""
    return top_k(daily, "daily_revenue", k, ["rental_date"]).select("rental_date", "daily_revenue")


def top_rental_hours(vlm: DataFrame, k: int = 5) -> DataFrame:
    """Location and vehicle type pairs with the most rental hours."""
    return top_k(vlm, "total_rental_hours", k,
                 ["pickup_location", "vehicle_type", "location_name"]).select(
        "pickup_location", "location_name", "vehicle_type", "total_rental_hours"
    )


def revenue_by_city(vlm: DataFrame) -> DataFrame:
    """Revenue for every city text (same-named cities in different states merge)."""
    return vlm.groupBy("city").agg(sum_cents("total_revenue").alias("revenue"))


def top_cities_by_revenue(vlm: DataFrame, k: int = 5) -> DataFrame:
    """The cities with the most revenue."""
    return top_k(revenue_by_city(vlm), "revenue", k, ["city"])


def revenue_by_state(vlm: DataFrame) -> DataFrame:
    """Revenue and rentals for every state (unknown locations in the NULL state)."""
    return vlm.groupBy("state").agg(
        sum_cents("total_revenue").alias("revenue"),
        F.sum("total_transactions").alias("total_transactions"),
    )


def revenue_by_vehicle_type(vlm: DataFrame) -> DataFrame:
    """Revenue and rentals for every vehicle type across all locations."""
    return vlm.groupBy("vehicle_type").agg(
        sum_cents("total_revenue").alias("revenue"),
        F.sum("total_transactions").alias("total_transactions"),
    )


def most_rented_vehicle_type(vlm: DataFrame, k: int = 1, by: str = "locations") -> DataFrame:
    """Vehicle types ranked by metric rows (``by="locations"``, the number of
    locations renting the type) or by summed rentals (``by="rentals"``)."""
    if by == "locations":
        measure = F.count(F.lit(1))
    elif by == "rentals":
        measure = F.sum("total_transactions")
    else:
        raise ValueError(f"by must be 'locations' or 'rentals', not {by!r}")
    agg = vlm.groupBy("vehicle_type").agg(measure.cast("long").alias("rental_count"))
    return top_k(agg, "rental_count", k, ["vehicle_type"])


def top_spenders_by_id(um: DataFrame, k: int = 10) -> DataFrame:
    """Renter ids with the most spend, summing every profile of an id."""
    agg = um.groupBy("user_id").agg(sum_cents("total_spent").alias("total_spent"))
    return top_k(agg, "total_spent", k, ["user_id"])
