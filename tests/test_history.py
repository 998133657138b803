"""As-of, restatement and incremental refresh of the daily table."""

import datetime as dt
import os

from fleetstat import queries as q
from fleetstat.operators.prepare import typed_rentals
from fleetstat.plans.history import (
    IncrementalDailyTable,
    landed_by,
    replay_daily_refresh,
    zone_free_literal,
)
from fleetstat.sources import tables
from tests.conftest import data_root
from tests.support import assert_same_rows

SCALE = "sf0.001"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_replay_equals_full_daily_table(spark, scratch):
    root = data_root(SCALE)
    typed = typed_rentals(tables.rentals(spark, root), keep=("loaded_at",))
    out = replay_daily_refresh(spark, typed, tables.users(spark, root), scratch,
                               dt.datetime(2024, 7, 1), batch_days=120)
    assert_same_rows(_rows(out), _rows(q.daily_metrics(spark, root)))


def test_reapplying_a_batch_changes_nothing(spark, scratch):
    root = data_root(SCALE)
    typed = typed_rentals(tables.rentals(spark, root), keep=("loaded_at",))
    users = tables.users(spark, root)
    table = IncrementalDailyTable(spark, os.path.join(scratch, "daily"), users)
    first = landed_by(typed, dt.datetime(2024, 1, 1))
    rest = typed.where(typed["loaded_at"] > zone_free_literal(dt.datetime(2024, 1, 1)))
    table.apply(0, first)
    table.apply(1, rest)
    before = sorted(_rows(table.read()), key=repr)
    table.apply(1, rest)
    assert sorted(_rows(table.read()), key=repr) == before


def test_restated_days_are_exactly_the_changed_days(spark):
    root = data_root(SCALE)
    restated = {r.rental_date for r in q.restated_days(spark, root).collect()}
    before = {r.rental_date: tuple(r)[1:] for r in q.daily_metrics_as_of(spark, root).collect()}
    after = {r.rental_date: tuple(r)[1:] for r in q.daily_metrics(spark, root).collect()}
    changed = {d for d in set(before) | set(after) if before.get(d) != after.get(d)}
    assert restated == changed
