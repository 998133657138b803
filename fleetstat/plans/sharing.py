"""A copy of the rentals that outsiders may have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstat.functions.parse import location_id
from fleetstat.sources.sinks import write_parquet

SHARED_COLUMNS = ("renter", "vehicle_id", "pickup_location", "dropoff_location", "rental_date", "rental_duration_hours", "total_amount")
_BLOCK = 64  # bytes that SHA-256 reads at once


def keyed_hash(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as lowercase hex; NULL for NULL."""
    if len(secret) > _BLOCK:
        raise ValueError(f"the secret may have {_BLOCK} bytes at most")
    key = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def share_rentals(rentals: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Write typed current rentals without anything that names a renter, replacing earlier output; return them, read back.

    ``renter`` stands in for the user id: the same for equal ids and the same ``secret``, and of no use to anyone
    without it. Exact times, rental ids and landing times are left out, as they lead back to the raw
    rows. The secret needs at least 16 random bytes and is stored nowhere.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    shared = rentals.withColumn("renter", keyed_hash(F.col("user_id"), secret)).withColumn("dropoff_location", location_id("dropoff_location"))
    write_parquet(shared.select(*SHARED_COLUMNS), path)
    return rentals.sparkSession.read.parquet(path)
