"""Typing of raw rentals.

``typed_rentals`` keeps every raw row and adds the parsed values; it is the
single place where rental text is interpreted, so every metric sees the same
rules. Nothing is filtered or deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.functions.parse import (
    amount_decimal,
    amount_double,
    calendar_days_between,
    epoch_seconds,
    location_id,
    zone_free_timestamp,
)
from fleetstat.operators.versions import current_versions

# Columns of the typed rental table, in order.
PREPARED_COLUMNS = [
    "transaction_id",
    "user_id",
    "vehicle_id",
    "pickup_location",
    "start_epoch",
    "end_epoch",
    "total_amount",
    "rental_duration_hours",
    "rental_date",
]


def typed_rentals(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rentals with parsed values.

    Empty ids count as NULL. Adds ``pickup_location`` (INT), ``amount`` (exact DECIMAL(28,10)),
    ``total_amount`` (DOUBLE), ``rental_start`` / ``rental_end``
    (TIMESTAMP_NTZ), ``start_epoch`` / ``end_epoch`` (BIGINT seconds),
    ``duration_seconds`` (BIGINT), ``rental_duration_hours`` (DOUBLE,
    unrounded) and ``rental_date`` (DATE). Columns named in ``keep`` are
    carried through untouched (for example ``loaded_at`` or
    ``dropoff_location``). Only the columns the caller later selects are
    read from storage: Catalyst prunes the rest.
    """
    start = zone_free_timestamp("rental_start_time")
    end = zone_free_timestamp("rental_end_time")
    amount = amount_decimal("total_amount")
    base = raw.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("transaction_id", "user_id", "vehicle_id")],
        location_id("pickup_location").alias("pickup_location"),
        amount.alias("amount"),
        amount_double("total_amount").alias("total_amount"),
        start.alias("rental_start"),
        end.alias("rental_end"),
        *keep,
    )
    start_epoch = epoch_seconds("rental_start")
    end_epoch = epoch_seconds("rental_end")
    return base.select(
        "*",
        start_epoch.alias("start_epoch"),
        end_epoch.alias("end_epoch"),
        (end_epoch - start_epoch).alias("duration_seconds"),
        ((end_epoch - start_epoch) / 3600.0).alias("rental_duration_hours"),
        F.col("rental_start").cast("date").alias("rental_date"),
        calendar_days_between("rental_start", "rental_end").alias("rental_duration_days"),
    )


def prepare_rentals(raw: DataFrame) -> DataFrame:
    """The typed rental table: one row per raw row, nine columns."""
    return typed_rentals(raw).select(*PREPARED_COLUMNS)


def typed_current_rentals(raw: DataFrame) -> DataFrame:
    """The current version of each rental, typed, with its raw ``dropoff_location``."""
    return typed_rentals(current_versions(raw), keep=("dropoff_location",))
