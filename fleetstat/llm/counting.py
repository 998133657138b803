"""Corpus counts: partial counts per task, summed by Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct keys a task counts before it passes them on and starts afresh.
FLUSH_KEYS = 1_000_000


def held_out(id_col: str, fold: int, folds: int = 5) -> Column:
    """Whether a row belongs to ``fold``, by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def most_frequent(counts: DataFrame, limit: int, by: str = "n") -> DataFrame:
    """The rows of ``counts`` with the highest ``by``: all above one threshold, ``limit`` at most.

    Rows with the same count stay or go together, so the choice doesn't depend on their order.
    """
    # Steps of a sixteenth of a power of two: a few hundred groups for any size of input.
    step = F.floor(F.log2(by) * 16)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).orderBy(F.desc("step")).collect()
    total, lowest = 0, math.inf
    for size in sizes:
        total += size["rows"]
        if total > limit:
            break
        lowest = size["step"]
    return counts.where(step >= lowest)
