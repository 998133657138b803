"""Current version per rental id.

Rentals can be delivered again, sometimes with a changed amount. The current
version of an id is the row with the greatest ``loaded_at``; among differing
rows landed at the same time the greatest amount text wins (NULL lowest),
and the remaining columns break any further tie. Picking that row is a
``max`` over a struct, which Spark aggregates map-side, so an id with a huge
number of deliveries never gathers its rows in one place. The merge is
associative, commutative and idempotent: applying rows in any batches, in any
order, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.functions.parse import amount_double

CURRENT_COLUMNS = [
    "transaction_id", "user_id", "vehicle_id", "pickup_location", "dropoff_location",
    "rental_start_time", "rental_end_time", "total_amount", "loaded_at",
]

# Precedence of the columns when choosing the current version.
_PRECEDENCE = [
    "loaded_at", "total_amount", "user_id", "vehicle_id", "pickup_location",
    "dropoff_location", "rental_start_time", "rental_end_time",
]


def current_versions(rentals: DataFrame) -> DataFrame:
    """One current row per non-NULL transaction id; NULL-id rows kept as they are."""
    rows = rentals.select(
        *[c for c in CURRENT_COLUMNS if c != "loaded_at"],
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    keyed = (
        rows.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*_PRECEDENCE)).alias("v"))
        .select("transaction_id", *[F.col(f"v.{c}").alias(c) for c in _PRECEDENCE])
        .select(*CURRENT_COLUMNS)
    )
    unkeyed = rows.where(F.col("transaction_id").isNull()).select(*CURRENT_COLUMNS)
    return keyed.unionByName(unkeyed)


def deliveries_with_previous(deliveries: DataFrame) -> DataFrame:
    """Adds to each delivery its amount and that of the same rental's delivery before it.

    ``deliveries`` holds one row per transaction_id and loaded_at, with the amount text. ``old_amount`` and ``new_amount``
    are numbers; ``changed`` tells whether they differ (NULL equals only NULL) and is false for a first delivery.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("loaded_at")
    amounts = deliveries.withColumn("new_amount", amount_double("total_amount"))
    before = amounts.select("*", F.lag("new_amount").over(in_order).alias("old_amount"), (F.row_number().over(in_order) > 1).alias("again"))
    return before.withColumn("changed", F.col("again") & ~F.col("old_amount").eqNullSafe(F.col("new_amount")))
