"""The metric tables.

All functions take *typed* rentals (``operators.prepare.typed_rentals``) and
raw dimension tables, and return lazy DataFrames. Aggregation always happens
below the dimension joins (see ``operators.dimensions``), so shuffles carry
pre-aggregated state rather than raw rentals and skewed keys are absorbed by
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.functions.measures import (
    final_measures,
    merge_measures,
    partial_measures,
    weighted_amount,
)
from fleetstat.functions.rounding import hours_from_seconds, mean_hours, round_money
from fleetstat.functions.parse import location_id
from fleetstat.operators.dimensions import (
    attach_location_labels,
    bounded_size,
    broadcast_if_small,
    location_labels,
    user_key_copies,
    user_profile_copies,
    vehicle_type_copies,
)

VEHICLE_LOCATION_COLUMNS = [
    "pickup_location", "location_name", "city", "state", "vehicle_type",
    "total_revenue", "total_transactions", "avg_transaction", "max_transaction",
    "min_transaction", "unique_vehicles_used", "avg_rental_duration_hours",
    "total_rental_hours",
]

LOCATION_COLUMNS = [
    "pickup_location", "location_name", "city", "state", "total_revenue",
    "total_transactions", "avg_transaction", "max_transaction", "min_transaction",
    "unique_vehicles_used", "avg_rental_duration_hours", "total_rental_hours",
]

DAILY_COLUMNS = ["rental_date", "daily_transaction_count", "daily_revenue"]

USER_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "total_transactions",
    "total_spent", "avg_transaction_value", "max_transaction", "min_transaction",
    "total_rental_hours",
]


def _per_vehicle_state(rentals: DataFrame, keys: list[str]) -> DataFrame:
    """Measure state per ``keys`` + vehicle_id: the pre-aggregate below joins."""
    return rentals.groupBy(*keys, "vehicle_id").agg(*partial_measures())


def per_vehicle_state(rentals: DataFrame) -> DataFrame:
    """Measure state per (pickup_location, vehicle_id): the pre-aggregate that
    the vehicle-location table is built from (also kept by the streaming job)."""
    return _per_vehicle_state(rentals, ["pickup_location"])


def vehicle_location_state(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Measure state per (pickup_location, vehicle_type), before labels."""
    return vehicle_location_state_from(per_vehicle_state(rentals), vehicles)


def vehicle_location_state_from(state: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Merge per-(pickup_location, vehicle_id) state into per-type state.

    The state is joined to the distinct (vehicle_id, vehicle_type) pairs
    carrying their copy count, and merged per type. Because each state row
    holds one vehicle id, counting non-NULL ids per group is the exact
    distinct-vehicle count, with no separate distinct aggregation.
    """
    types = vehicle_type_copies(vehicles)
    joined = state.join(types, "vehicle_id", "left")
    weight = F.coalesce(F.col("copies"), F.lit(1))
    return joined.groupBy("pickup_location", "vehicle_type").agg(
        *merge_measures(weight),
        F.count("vehicle_id").alias("unique_vehicles_used"),
    )


def grown_vehicle_location_state(totals: DataFrame, new: DataFrame, pairs: DataFrame,
                                 vehicles: DataFrame) -> DataFrame:
    """Per-type state ``totals`` with the per-vehicle state of ``new`` rentals added.

    ``pairs`` holds the (pickup_location, vehicle_id) of all rentals so far; ``landed`` marks the new ones. A
    vehicle counts for its location when none of its earlier rentals started there, so distinct counts stay exact
    and earlier rentals take part with their two keys only.
    """
    first = pairs.where("vehicle_id IS NOT NULL").groupBy("pickup_location", "vehicle_id").agg(
        F.min("landed").alias("first")).where("first")
    counts = first.join(vehicle_type_copies(vehicles), "vehicle_id", "left").groupBy(
        "pickup_location", "vehicle_type").agg(F.count(F.lit(1)).alias("unique_vehicles_used"))
    added = vehicle_location_state_from(new, vehicles).drop("unique_vehicles_used")
    rows = totals.unionByName(added, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
    return rows.groupBy("pickup_location", "vehicle_type").agg(
        *merge_measures(), F.coalesce(F.sum("unique_vehicles_used"), F.lit(0)).alias("unique_vehicles_used"))


def vehicle_location_metrics(rentals: DataFrame, vehicles: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """Per pickup location and vehicle type: revenue, rentals, amount
    statistics, distinct vehicles and durations, with location labels.

    Rentals are first reduced to one state row per (pickup_location,
    vehicle_id), so the vehicle join and the per-type merge never see raw
    rentals."""
    return vehicle_location_metrics_from(per_vehicle_state(rentals), vehicles, locations)


def vehicle_location_metrics_from(state: DataFrame, vehicles: DataFrame,
                                  locations: DataFrame) -> DataFrame:
    """The published vehicle-location table from per-vehicle state."""
    return labelled_vehicle_locations(vehicle_location_state_from(state, vehicles), locations)


def labelled_vehicle_locations(merged: DataFrame, locations: DataFrame) -> DataFrame:
    """The published vehicle-location table from per-type state."""
    measures = final_measures()
    metrics = merged.select(
        "pickup_location", "vehicle_type", "unique_vehicles_used",
        *[c.alias(n) for n, c in measures.items()],
    )
    labelled = attach_location_labels(metrics, locations)
    return labelled.select(*VEHICLE_LOCATION_COLUMNS)


def location_metrics(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """The same measures per pickup location alone, from the rentals."""
    state = _per_vehicle_state(rentals, ["pickup_location"]).groupBy("pickup_location").agg(
        *merge_measures(), F.count("vehicle_id").alias("unique_vehicles_used")
    )
    measures = final_measures()
    metrics = state.select(
        "pickup_location", "unique_vehicles_used",
        *[c.alias(n) for n, c in measures.items()],
    )
    return attach_location_labels(metrics, locations).select(*LOCATION_COLUMNS)


def repeated_user_ids(users: DataFrame) -> DataFrame:
    """(user_id, extra): user ids the users table holds ``1 + extra`` times, extra > 0.

    Computed once and checkpointed to the shared folder, so that a size check
    and a join can both read it."""
    from fleetstat.session import checkpointed

    return checkpointed(
        user_key_copies(users)
        .where(F.col("copies") > 1)
        .select("user_id", (F.col("copies") - 1).alias("extra"))
    )


def daily_state(rentals: DataFrame, users: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """(rental_date, *keys, n_rows, sum_amount) with exact decimal sums.

    With users, each rental counts once per users row holding its user id (or
    once if none). Only user ids that the users table repeats need a weight.
    They are few as a rule: proven small, they are broadcast, and the rentals
    are read once and never shuffled by user id. Otherwise rentals are summed
    per user and date before they meet the repeated ids.
    """
    group = ["rental_date", *keys]
    rows = rentals.select(*group, "user_id", F.lit(1).alias("n_rows"), F.col("amount").alias("sum_amount"))
    if users is not None:
        extra = repeated_user_ids(users)
        if bounded_size(extra):
            extra = F.broadcast(extra)
        else:
            rows = rows.groupBy(*group, "user_id").agg(
                F.sum("n_rows").alias("n_rows"), F.sum("sum_amount").alias("sum_amount"))
        weight = F.col("extra") + 1
        rows = rows.join(extra, "user_id", "left").select(
            *group, F.when(weight.isNull(), F.col("n_rows")).otherwise(F.col("n_rows") * weight).alias("n_rows"),
            F.when(weight.isNull(), F.col("sum_amount")).otherwise(weighted_amount("sum_amount", weight))
            .alias("sum_amount"),
        )
    return rows.groupBy(*group).agg(F.sum("n_rows").alias("n_rows"), F.sum("sum_amount").alias("sum_amount"))


def daily_metrics(rentals: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per start date: rentals and unrounded revenue.

    With ``users`` the rentals are counted after pairing with user rows, so
    repeated user rows multiply them; without it, straight from the rentals
    (identical when user ids are unique, and cheaper).
    """
    return daily_state(rentals, users).select(
        "rental_date",
        F.col("n_rows").alias("daily_transaction_count"),
        F.col("sum_amount").cast("double").alias("daily_revenue"),
    )


def user_state(rentals: DataFrame) -> DataFrame:
    """Measure state per user id (the pre-aggregate below the profile join)."""
    return rentals.groupBy("user_id").agg(*partial_measures())


def user_metrics(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Per renter profile: rentals, spend statistics and hours.

    Rentals are reduced to one state row per user id first; each profile of
    that id then receives the state weighted by its copy count. Unknown and
    NULL user ids keep their id with a NULL profile.
    """
    return user_metrics_from(user_state(rentals), users)


def user_metrics_from(state: DataFrame, users: DataFrame) -> DataFrame:
    """The published per-renter table from per-user-id state."""
    profiles = user_profile_copies(users)
    joined = state.join(profiles, "user_id", "left")
    weight = F.coalesce(F.col("copies"), F.lit(1))
    m = final_measures()
    return joined.select(
        "user_id", "first_name", "last_name", "email",
        (F.col("n_rows") * weight).alias("total_transactions"),
        round_money(weighted_amount("sum_amount", weight)).alias("total_spent"),
        m["avg_transaction"].alias("avg_transaction_value"),
        F.col("max_amount").alias("max_transaction"),
        F.col("min_amount").alias("min_transaction"),
        hours_from_seconds(F.col("sum_seconds") * weight).alias("total_rental_hours"),
    )


def vehicle_type_duration(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Average and total duration per vehicle type, in hours and calendar days."""
    state = rentals.groupBy("vehicle_id").agg(
        F.count("duration_seconds").alias("n_seconds"),
        F.sum("duration_seconds").alias("sum_seconds"),
        F.count("rental_duration_days").alias("n_days"),
        F.sum("rental_duration_days").alias("sum_days"),
    )
    joined = state.join(vehicle_type_copies(vehicles), "vehicle_id", "left")
    weight = F.coalesce(F.col("copies"), F.lit(1))
    merged = joined.groupBy("vehicle_type").agg(
        F.sum(F.col("n_seconds") * weight).alias("n_seconds"),
        F.sum(F.col("sum_seconds") * weight).alias("sum_seconds"),
        F.sum(F.col("n_days") * weight).alias("n_days"),
        F.sum(F.col("sum_days") * weight).alias("sum_days"),
    )
    from fleetstat.functions.rounding import cents_to_double, half_up_cents

    return merged.select(
        "vehicle_type",
        mean_hours(F.col("sum_seconds"), F.col("n_seconds")).alias("avg_rental_duration_hours"),
        hours_from_seconds(F.col("sum_seconds")).alias("total_rental_hours"),
        cents_to_double(half_up_cents(F.col("sum_days") * 100, F.col("n_days"))).alias(
            "avg_rental_duration_days"
        ),
        F.col("sum_days").cast("long").alias("total_rental_days"),
    )


def vehicle_usage_metrics(rentals: DataFrame) -> DataFrame:
    """Per vehicle id seen in rentals: rentals, revenue, hours, first and last date."""
    return rentals.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        round_money(F.sum("amount")).alias("total_revenue"),
        hours_from_seconds(F.sum("duration_seconds")).alias("total_rental_hours"),
        F.min("rental_date").alias("first_rental_date"),
        F.max("rental_date").alias("last_rental_date"),
    )


def daily_location_revenue(rentals: DataFrame) -> DataFrame:
    """Rentals and revenue per start date and pickup location."""
    return rentals.groupBy("rental_date", "pickup_location").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        round_money(F.sum("amount")).alias("revenue"),
    )


def dropoff_flows(rentals: DataFrame) -> DataFrame:
    """Rentals and revenue per (pickup, drop-off) pair and whether it is one-way.

    ``rentals`` must carry the raw ``dropoff_location`` text
    (``typed_rentals(raw, keep=("dropoff_location",))``).
    """
    flows = rentals.withColumn("dropoff_location", location_id("dropoff_location"))
    return flows.groupBy("pickup_location", "dropoff_location").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        round_money(F.sum("amount")).alias("revenue"),
    ).withColumn("one_way", F.col("pickup_location") != F.col("dropoff_location"))


def rental_duration_days(rentals: DataFrame) -> DataFrame:
    """Per rental row, calendar days between start date and end date."""
    return rentals.select("transaction_id", F.col("rental_duration_days").cast("int"))


def enriched_rentals(rentals: DataFrame, vehicles: DataFrame, users: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """Every typed rental with vehicle type, renter profile and location labels.

    This is a row-level output, so it joins the fact rows themselves; Spark
    chooses broadcast or shuffle per join from run-time sizes, and adaptive
    skew handling splits hot keys. Locations are broadcast after a size check.
    """
    veh = vehicles.select("vehicle_id", "vehicle_type")
    usr = users.select("user_id", "first_name", "last_name", "email")
    labels = broadcast_if_small(location_labels(locations).where(F.col("location_id").isNotNull()))
    out = (
        rentals.join(veh, "vehicle_id", "left")
        .join(usr, "user_id", "left")
        .join(labels, F.col("pickup_location") == labels["location_id"], "left")
    )
    return out.select(
        "transaction_id", "user_id", "vehicle_id", "pickup_location", "total_amount",
        "rental_duration_hours", "rental_date", "rental_start", "vehicle_type",
        "first_name", "last_name", "email", "location_name", "city", "state",
    )


def matched_rentals(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Rentals with both a matching pickup location and vehicle (inner joins)."""
    labels = broadcast_if_small(
        location_labels(locations).where(F.col("location_id").isNotNull())
        .select("location_id", "city", "location_name")
    )
    veh = vehicles.select("vehicle_id", "vehicle_type")
    out = rentals.join(labels, F.col("pickup_location") == labels["location_id"]).join(
        veh, "vehicle_id"
    )
    return out.select(
        "transaction_id", "vehicle_id", "pickup_location", "city", "location_name",
        "vehicle_type", "total_amount", "rental_start", "rental_duration_hours",
    )


def revenue_subtotals(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, rentals and distinct vehicles per site, city, state and overall, in one table.

    ``level`` says what a row sums up; columns below that level are NULL. A vehicle seen at several sites of a city
    counts once for the city. Sites with several names or cities take the first in text order, so no
    rental counts twice. Only sums per site are rolled up, so no task holds a vehicle once for every level.
    """
    state = rentals.groupBy("pickup_location", "vehicle_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("sum_amount"))
    sites = location_labels(locations).where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.min(F.struct("state", "city")).alias("at"))
    placed = state.join(broadcast_if_small(sites), F.col("pickup_location") == F.col("location_id"), "left").select(
        F.col("at.state").alias("state"), F.col("at.city").alias("city"), "pickup_location", "vehicle_id", "n_rows", "sum_amount")
    # A vehicle counts for a city, a state or the whole at the first of its sites there.
    before = F.lag(F.struct("state", "city")).over(Window.partitionBy("vehicle_id").orderBy("state", "city", "pickup_location"))
    first = before.isNull()
    first_in_state = first | ~before["state"].eqNullSafe(F.col("state"))
    first_in_city = first_in_state | ~before["city"].eqNullSafe(F.col("city"))
    marked = placed.select("*", first.alias("in_all"), first_in_state.alias("in_state"), first_in_city.alias("in_city"))
    keys = ["state", "city", "pickup_location"]
    per_site = marked.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("sum_amount").alias("sum_amount"), F.count("vehicle_id").alias("site"),
        *[F.count(F.when(F.col(f"in_{name}"), F.col("vehicle_id"))).alias(f"new_{name}") for name in ("city", "state", "all")])
    vehicles = {0: ("site", "site"), 1: ("city", "new_city"), 3: ("state", "new_state"), 7: ("all", "new_all")}
    sums = per_site.groupingSets([[F.col(k) for k in keys[:n]] for n in (3, 2, 1, 0)], *keys).agg(
        F.grouping_id().cast("int").alias("set"), round_money(F.sum("sum_amount")).alias("total_revenue"),
        F.sum("n_rows").alias("total_transactions"), *[F.sum(count).alias(count) for _, count in vehicles.values()])
    pick = lambda column: F.coalesce(*[F.when(F.col("set") == n, column(*v)) for n, v in vehicles.items()])
    return sums.select(
        pick(lambda level, _: F.lit(level)).alias("level"), *keys, "total_revenue", "total_transactions",
        pick(lambda _, count: F.col(count)).alias("unique_vehicles"))


def city_vehicle_metrics(rentals: DataFrame, vehicles: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """Per pickup location, city and vehicle type over fully matched rentals.

    Rentals are pre-aggregated per (pickup_location, vehicle_id) and only then
    paired with vehicle types and with the (broadcast, size-checked) location
    cities, each weighted by copy count; measures are unrounded.
    """
    state = rentals.where(
        F.col("pickup_location").isNotNull() & F.col("vehicle_id").isNotNull()
    ).groupBy("pickup_location", "vehicle_id").agg(
        F.count("transaction_id").alias("n_ids"),
        F.count("amount").alias("n_amount"),
        F.sum("amount").alias("sum_amount"),
        F.max("total_amount").alias("max_amount"),
        F.min("total_amount").alias("min_amount"),
    )
    cities = (
        location_labels(locations).where(F.col("location_id").isNotNull())
        .groupBy("location_id", "city").agg(F.count(F.lit(1)).alias("loc_copies"))
    )
    cities = broadcast_if_small(cities)
    types = vehicle_type_copies(vehicles)
    joined = state.join(types, "vehicle_id").join(
        cities, F.col("pickup_location") == cities["location_id"]
    )
    weight = F.col("copies") * F.col("loc_copies")
    merged = joined.groupBy("pickup_location", "city", "vehicle_type").agg(
        F.sum(F.col("n_ids") * weight).alias("total_transactions"),
        F.sum(F.col("n_amount") * weight).alias("n_amount"),
        F.sum(weighted_amount("sum_amount", weight)).alias("sum_amount"),
        F.max("max_amount").alias("max_transaction"),
        F.min("min_amount").alias("min_transaction"),
    )
    return merged.select(
        "pickup_location", "city", "vehicle_type",
        F.col("sum_amount").cast("double").alias("total_revenue"),
        "total_transactions",
        F.when(F.col("n_amount") > 0, F.col("sum_amount").cast("double") / F.col("n_amount"))
        .alias("avg_transaction"),
        "max_transaction", "min_transaction",
    )


def hourly_completions(rentals: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Completed rentals and revenue per pickup location and end hour.

    ``rentals`` must carry ``loaded_at``. A row counts when its end time
    parses and it landed no later than its hour's end plus
    ``lateness_hours``; this is the batch form of the streaming job, with
    the same result over the same rows.
    """
    from fleetstat.functions.parse import hour_start

    hour = hour_start("rental_end")
    rows = rentals.where(F.col("rental_end").isNotNull()).select(
        "pickup_location", "amount", "loaded_at", hour.alias("window_start")
    )
    kept = rows.where(
        F.col("loaded_at").cast("timestamp_ntz")
        <= F.col("window_start") + F.make_dt_interval(hours=F.lit(lateness_hours + 1))
    )
    return kept.groupBy("pickup_location", "window_start").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        round_money(F.sum("amount")).alias("revenue"),
    )
