"""Column expressions used across the library."""

from fleetstat.functions.parse import (
    amount_decimal,
    calendar_days_between,
    epoch_seconds,
    location_id,
    zone_free_timestamp,
)
from fleetstat.functions.rounding import half_up_cents, round_money

__all__ = [
    "amount_decimal",
    "calendar_days_between",
    "epoch_seconds",
    "half_up_cents",
    "location_id",
    "round_money",
    "zone_free_timestamp",
]
