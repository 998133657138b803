"""Pairing rentals with the vehicle, user and location dimensions.

The raw dimension tables may repeat a key. A left join then pairs a rental
with every matching row, multiplying it. Instead of joining raw rentals, the
library pre-aggregates rentals below the join and joins each aggregate to the
dimension grouped by its key and payload, carrying the number of identical
rows (``copies``) as a weight. The result is the same as joining every raw
rental, but the join input no longer grows with hot keys (one pickup site or
one corporate account holding a large share of all rentals collapses to a
single pre-aggregated row per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.functions.parse import location_id

# Default bounds for broadcasting a dimension or key set. Above either bound
# the join is left to a shuffle (sort-merge or shuffled hash, adaptive
# execution deciding at run time).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def bounded_size(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                 max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of text.

    Runs one small job that stops reading after ``max_rows + 1`` rows, so the
    check itself is bounded.
    """
    sized = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    total = sum(sized[1:], sized[0]) if sized else F.lit(0)
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("b")).first()
    n, b = row["n"], row["b"] or 0
    return n <= max_rows and b <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if bounded_size(df, max_rows, max_bytes) else df


def vehicle_type_copies(vehicles: DataFrame) -> DataFrame:
    """(vehicle_id, vehicle_type, copies): one row per distinct pair."""
    return vehicles.groupBy("vehicle_id", "vehicle_type").agg(F.count(F.lit(1)).alias("copies"))


def user_profile_copies(users: DataFrame) -> DataFrame:
    """(user_id, first_name, last_name, email, copies): one row per distinct profile."""
    return users.groupBy("user_id", "first_name", "last_name", "email").agg(
        F.count(F.lit(1)).alias("copies")
    )


def user_key_copies(users: DataFrame) -> DataFrame:
    """(user_id, copies): how many users rows hold each user id."""
    return users.groupBy("user_id").agg(F.count(F.lit(1)).alias("copies"))


def location_labels(locations: DataFrame) -> DataFrame:
    """Locations with the parsed integer id; repeated rows are kept."""
    return locations.select(
        location_id("location_id").alias("location_id"),
        "location_name",
        "city",
        "state",
    )


def attach_location_labels(metrics: DataFrame, locations: DataFrame,
                           key: str = "pickup_location") -> DataFrame:
    """Left-join location labels onto metric rows by parsed location id.

    A repeated locations row repeats the metric row; no match gives NULLs.
    The label table is broadcast after a size check (sites number in the
    thousands, not the billions).
    """
    labels = location_labels(locations).where(F.col("location_id").isNotNull())
    labels = broadcast_if_small(labels)
    joined = metrics.join(labels, metrics[key] == labels["location_id"], "left")
    return joined.drop(labels["location_id"])
