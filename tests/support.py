"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("rental_transactions", "vehicles", "users", "locations")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def _rows_close(a, b) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def _sort_key(row) -> str:
    return repr(tuple(round(v, 2) if isinstance(v, float) else v for v in row))


def assert_same_rows(actual, expected, ordered: bool = False, places: int = 6) -> None:
    """Rows equal as multisets (or lists), floats compared with a tolerance."""
    a = normalise(actual, places)
    e = normalise(expected, places)
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = [i for i, (x, y) in enumerate(zip(a, e)) if not _rows_close(x, y)]
    if len(a) != len(e) or bad:
        ca, ce = Counter(a), Counter(e)
        raise AssertionError(
            f"{len(a)} vs {len(e)} rows, {len(bad)} differ"
            + _diff(sorted(ca - ce, key=repr)[:10], sorted(ce - ca, key=repr)[:10])
        )


def _diff(a, e) -> str:
    return f"\nonly in actual ({len(a)}): {list(a)[:10]}\nonly in expected ({len(e)}): {list(e)[:10]}"
