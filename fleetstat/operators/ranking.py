"""Sorting, top-k and numbering within groups.

Every ordering is total: the measure first, then tie keys, with NULLs placed
explicitly, so the same input always gives the same rows. A sort followed by
a limit plans as ``TakeOrderedAndProject`` (per-partition top-k, then a
merge of k rows per partition), never a full sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties ascending."""
    return df.orderBy(F.desc_nulls_last(measure), *_asc(ties)).limit(k)


def sort_ascending(df: DataFrame, *keys: str) -> DataFrame:
    """Whole-table ascending sort with NULLs last (a range-partitioned sort)."""
    return df.orderBy(*_asc(keys))


def numbered_within(df: DataFrame, partition: Sequence[str], measure: str,
                    ties: Sequence[str] = (), name: str = "rn") -> DataFrame:
    """Add ``name``: 1, 2, ... within each partition by descending ``measure``."""
    w = Window.partitionBy(*partition).orderBy(F.desc_nulls_last(measure), *_asc(ties))
    return df.withColumn(name, F.row_number().over(w))


def first_within(df: DataFrame, partition: Sequence[str], measure: str,
                 ties: Sequence[str] = ()) -> DataFrame:
    """The top row per partition (row number filtered to 1).

    Catalyst turns the filter on the row number into a ``WindowGroupLimit``
    applied before and after the shuffle, so only one candidate row per
    partition key and task crosses the network.
    """
    return numbered_within(df, partition, measure, ties, "_rn").where(F.col("_rn") == 1).drop("_rn")
