"""Parsing of raw rental text into typed values.

Every parser is a plain Catalyst expression (regex guard plus ``try_cast``),
so it stays inside whole-stage code generation and never fails a job on bad
text: anything that does not parse becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Location ids: optional surrounding white space, an optional sign, digits and
# an optional fraction that is dropped ("007" -> 7, "12.7" -> 12, " 12 " -> 12).
LOCATION_ID_PATTERN = r"^\s*([+-]?\d+)(?:\.\d+)?\s*$"

# Times must be exactly this shape; the cast below then rejects impossible
# calendar values (2023-02-29, hour 24, second 60).
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Amounts are held as exact decimals: 18 digits before the point, 10 after it. Sums of them fit
# the widest decimal without losing places, for ten billion amounts of the largest size.
AMOUNT_TYPE = DecimalType(28, 10)

EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_id(c: Column | str) -> Column:
    """Integer location id from text; NULL for junk or values outside 32 bits."""
    return F.regexp_extract(_col(c), LOCATION_ID_PATTERN, 1).try_cast("int")


def amount_decimal(c: Column | str) -> Column:
    """Exact decimal amount from text (trimmed); NULL when it is not a number."""
    return F.trim(_col(c)).try_cast(AMOUNT_TYPE)


def amount_double(c: Column | str) -> Column:
    """The amount as the nearest DOUBLE to its text (trimmed); NULL where ``amount_decimal`` is."""
    return F.when(amount_decimal(c).isNotNull(), F.trim(_col(c)).try_cast("double"))


def zone_free_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ, else NULL.

    Times carry no zone, so they are never shifted by the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def either_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` text as a DATE; NULL when it is not a real date."""
    c = _col(c)
    iso = F.regexp_replace(c, r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}\z"), iso.try_cast("date"))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp.

    Interval arithmetic on TIMESTAMP_NTZ is independent of the session zone,
    unlike ``unix_timestamp`` which reads the value in that zone.
    """
    return (_col(ts) - F.lit(EPOCH_TEXT).cast("timestamp_ntz")).cast("long")


def calendar_days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """End date minus start date in whole days (23:50 to 00:10 next day is 1)."""
    return F.datediff(_col(end_ts).cast("date"), _col(start_ts).cast("date"))


def hour_start(ts: Column | str) -> Column:
    """A zone-free timestamp truncated to its hour.

    Done with interval arithmetic on the TIMESTAMP_NTZ value: ``date_trunc``
    would pass through the session time zone and move times that fall in a
    daylight-saving gap.
    """
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts).cast("decimal(18,6)"))
