"""Sketch-based queries stay within their stated error of the exact answers."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetstat import queries as q
from fleetstat.operators.prepare import typed_rentals
from fleetstat.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_vehicles_within_five_percent(spark, scale):
    root = data_root(scale)
    approx = {(r[0], r[1]): r[2] for r in q.approx_unique_vehicles(spark, root).collect()}
    exact = {}
    for r in q.vehicle_location_metrics(spark, root).collect():
        exact[(r.pickup_location, r.vehicle_type)] = r.unique_vehicles_used
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_active_users_within_five_percent(spark, scale):
    root = data_root(scale)
    typed = typed_rentals(tables.rentals(spark, root))
    exact = {r[0]: r[1] for r in typed.groupBy("rental_date")
             .agg(F.count_distinct("user_id")).collect()}
    approx = {r[0]: r[1] for r in q.approx_daily_active_users(spark, root).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert (approx[d] == 0) if n == 0 else abs(approx[d] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark):
    root = data_root("sf0.01")
    typed = typed_rentals(tables.rentals(spark, root)).where(F.col("total_amount").isNotNull())
    values = {}
    for r in typed.select("pickup_location", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in q.approx_amount_quantiles(spark, root).collect():
        amounts = sorted(values[row.pickup_location])
        n = len(amounts)
        assert row.amounts == n
        for qv, est in ((0.5, row.amount_p50), (0.9, row.amount_p90), (0.99, row.amount_p99)):
            lo_rank = bisect.bisect_left(amounts, est) + 1
            hi_rank = bisect.bisect_right(amounts, est)
            assert hi_rank >= lo_rank, "estimate must be one of the amounts"
            assert hi_rank >= (qv - 0.01) * n and lo_rank <= (qv + 0.01) * n + 1


@pytest.mark.parametrize("days", [1, 28])
def test_rolling_active_renters_within_five_percent(spark, days):
    root = data_root("sf0.01")
    got = {r[0]: r[1] for r in q.rolling_active_renters(spark, root, days).collect()}
    seen = {}
    for r in typed_rentals(tables.rentals(spark, root)).where("rental_date IS NOT NULL").select("rental_date", "user_id").distinct().collect():
        seen.setdefault(r[0], set()).add(r[1])
    first, last = min(seen), max(seen)
    assert len(got) == (last - first).days + 1
    for day, n in got.items():
        exact = len(set().union(*(seen.get(day - dt.timedelta(days=i), ()) for i in range(days))) - {None})
        assert abs(n - exact) <= 0.05 * exact, day
