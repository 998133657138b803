"""Streaming jobs: final tables equal the batch tables, across a stop and restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fleetstat import queries as q
from fleetstat.operators.quality_sql import AMOUNT_CORRECTIONS_SQL
from fleetstat.sources import tables
from fleetstat.sources.changes import ChangeTable, newest_by
from tests.conftest import data_root
from tests.support import duckdb_rows

SCALE = "sf0.001"


def _land(root: str, landing: str, parts: int) -> list[str]:
    """Split the raw rentals into ``parts`` files in loaded_at order (not yet landed)."""
    table = pq.read_table(os.path.join(root, "rental_transactions.parquet"))
    table = table.sort_by("loaded_at")
    os.makedirs(landing, exist_ok=True)
    staged = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(landing, "..", f"staged-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(os.path.abspath(path))
    return staged


def _move(staged: list[str], landing: str) -> None:
    for p in staged:
        os.replace(p, os.path.join(landing, os.path.basename(p)))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def landing(scratch):
    root = data_root(SCALE)
    land = os.path.join(scratch, "landing")
    staged = _land(root, land, 4)
    return root, land, staged


def _corrections_sql(spark, root):
    rows = duckdb_rows(root, AMOUNT_CORRECTIONS_SQL)[1]
    return spark.createDataFrame(rows, "id string, at timestamp_ntz, old double, new double")


def test_change_table_applies_batches_once_and_keeps_the_newest(spark, scratch):
    table = ChangeTable(spark, os.path.join(scratch, "t"), newest_by("k"), full_every=2)

    def rows(*values):
        return spark.createDataFrame(list(values), "k int, v string")

    assert table.read() is None
    assert table.add(0, rows((1, "a"), (2, "b"), (None, "c")))
    assert not table.add(0, rows((1, "x")))
    for batch, value in enumerate("defg", 1):
        assert table.add(batch, rows((2, value), (2, value), (None, value)))
    assert sorted(_rows(table.read()), key=str) == [(1, "a"), (2, "g"), (2, "g"), (None, "g")]
    assert sorted(_rows(table.read(2)), key=str) == [(1, "a"), (2, "e"), (2, "e"), (None, "e")]
    assert sorted(_rows(table.changes(1)), key=str) == [(2, "d"), (2, "d"), (None, "d")]


def test_late_rows_are_dropped(spark):
    root = data_root(SCALE)
    raw = pq.read_table(os.path.join(root, "rental_transactions.parquet"))
    assert pc.sum(pc.is_valid(raw["loaded_at"])).as_py() == raw.num_rows
    strict = {(r[0], r[1]) for r in _rows(q.hourly_completions(spark, root, lateness_hours=0))}
    loose = {(r[0], r[1]) for r in _rows(q.hourly_completions(spark, root, lateness_hours=24 * 365))}
    assert strict < loose
