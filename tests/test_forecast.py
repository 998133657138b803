"""The demand forecast against a brute-force version and held-out days."""

import datetime as dt

import pandas as pd

from fleetstat.operators.prepare import typed_rentals
from fleetstat.plans.forecast import daily_demand_forecast
from fleetstat.sources import tables
from tests.conftest import data_root


def _brute_force(counts: pd.DataFrame, origin: dt.date, horizon: int, weeks: int) -> dict:
    first = origin - dt.timedelta(days=7 * weeks - 1)
    window = counts[(counts.rental_date >= first) & (counts.rental_date <= origin)]
    out = {}
    for loc in counts[counts.rental_date <= origin].pickup_location.unique():
        for h in range(1, horizon + 1):
            day = origin + dt.timedelta(days=h)
            same = window[(window.pickup_location == loc)
                          & (window.rental_date.map(lambda d: d.weekday()) == day.weekday())]
            out[(int(loc), day)] = same.rentals.sum() / weeks
    return out


def test_forecast_matches_brute_force_and_beats_no_demand_on_holdout(spark):
    root = data_root("sf0.01")
    typed = typed_rentals(tables.rentals(spark, root))
    counts = (typed.where("pickup_location IS NOT NULL AND rental_date IS NOT NULL")
              .groupBy("pickup_location", "rental_date").count()
              .withColumnRenamed("count", "rentals").toPandas())
    last = counts.rental_date.max()
    origin = last - dt.timedelta(days=28)
    got = {(r.pickup_location, r.forecast_date): r.forecast_rentals
           for r in daily_demand_forecast(typed, tables.locations(spark, root),
                                          horizon_days=7, history_weeks=8, origin=origin).collect()}
    expected = _brute_force(counts, origin, 7, 8)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) <= 0.005 + 1e-9 for k in got)
    actual = {(int(r.pickup_location), r.rental_date): r.rentals for r in counts.itertuples()}
    # A mean forecast minimises squared error; it must beat forecasting no demand.
    err = sum((got[k] - actual.get(k, 0)) ** 2 for k in got)
    zero_err = sum(actual.get(k, 0) ** 2 for k in got)
    assert err < zero_err
