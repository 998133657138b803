"""Parsing and rounding rules on odd raw values."""

import datetime as dt

from pyspark.sql import functions as F

from fleetstat.functions.parse import (
    amount_decimal,
    epoch_seconds,
    hour_start,
    location_id,
    zone_free_timestamp,
)
from fleetstat.functions.rounding import half_up_cents, mean_money


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_location_ids(spark):
    got = _one(spark, location_id("s"), ["7", "007", "7.0", " 12 ", "12.7", "+3", "-0", "x", "LOC-7",
                                         "12.", "-", "n/a", None, "99999999999", ""])
    assert got == [7, 7, 7, 12, 12, 3, 0, None, None, None, None, None, None, None, None]


def test_amounts(spark):
    got = _one(spark, amount_decimal("s").cast("string"),
               ["12.50", " 15.02 ", "219.035", "-13.22", "12", "abc", "N/A", "", "12,50", "$45.00",
                "45.1000000000", "NaN", None])
    assert got == ["12.5000000000", "15.0200000000", "219.0350000000", "-13.2200000000", "12.0000000000", None, None, None,
                   None, None, "45.1000000000", None, None]


def test_times_are_zone_free_and_strict(spark):
    values = ["2024-03-10 02:30:00", "2024-02-30 10:00:00", "2024-03-05T10:00:00", "2024-3-5 10:00:00",
              "05/03/2024 10:00:00", "2024-03-05 10:00:00.5", "2023-02-29 00:00:00", "", None]
    got = _one(spark, zone_free_timestamp("s"), values)
    assert got[0] == dt.datetime(2024, 3, 10, 2, 30) and all(v is None for v in got[1:])
    # 02:30 on 2024-03-10 does not exist in New York; zone-free it keeps its value.
    assert _one(spark, epoch_seconds(zone_free_timestamp("s")), values[:1]) == [1710037800]
    assert _one(spark, hour_start(zone_free_timestamp("s")), values[:1]) == [dt.datetime(2024, 3, 10, 2)]


def test_half_up_is_away_from_zero_and_exact(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (4, 2), (7, 3), (-7, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_cents(F.col("n"), F.col("d"))).collect()]
    assert got == [3, -3, 2, 2, -2, None]
    avg = spark.createDataFrame([("109.510000", 2)], "s string, n long").select(
        mean_money(F.col("s").cast("decimal(18,6)"), F.col("n"))).first()[0]
    assert avg == 54.76
    totals = [("900000000", 7), ("900000000.0000000001", 7), ("-0.01", 2), ("0.0099999999", 2), ("-899999999.995", 1), ("5", 0)]
    means = spark.createDataFrame(totals, "s string, n long").select(mean_money(F.col("s").cast("decimal(38,10)"), F.col("n")))
    assert [r[0] for r in means.collect()] == [128571428.57, 128571428.57, -0.01, 0.0, -900000000.0, None]
