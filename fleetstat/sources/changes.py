"""Tables updated batch by batch, where a batch writes only the rows it changes.

A ``ChangeTable`` appends each batch's rows as ``<root>/changes=<id>``. Reading
puts the batches together and keeps what is current. Now and then the current
rows are written out as ``<root>/full=<id>``, so that a read needs few batches.

A folder counts only once Spark's commit marker (``_SUCCESS``) is present: a
write cut short by a stop is redone, and adding a committed batch again changes
nothing. Streaming ``foreachBatch`` sinks pass the epoch id, which Structured
Streaming replays with the same data after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstat.functions.measures import merge_measures
from fleetstat.sources import files

BATCH = "_batch"


def newest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps, per key (NULL included), all rows of the last batch that holds the key."""

    def newest(rows: DataFrame) -> DataFrame:
        last = F.max(BATCH).over(Window.partitionBy(*keys))
        return rows.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop("_last")

    return newest


def summed_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up, per key (NULL included), the measure states that each batch brought."""
    return lambda rows: rows.groupBy(*keys).agg(*merge_measures())


class ChangeTable:
    def __init__(self, spark: SparkSession, root: str, current: Callable[[DataFrame], DataFrame],
                 full_every: int = 16):
        """``current`` reduces the rows of several batches, numbered in ``_batch``, to the table's rows."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = current
        self.full_every = full_every

    def _committed(self, kind: str, upto: int | None) -> list[int]:
        names = [n for n in files.list_names(self.spark, self.root) if n.startswith(f"{kind}=")]
        ids = sorted(int(n.split("=")[1]) for n in names if files.exists(self.spark, f"{self.root}/{n}/_SUCCESS"))
        return [i for i in ids if upto is None or i <= upto]

    def _sources(self, upto: int | None) -> tuple[list[int], list[int]]:
        """The last full copy, if any, and the batches after it."""
        full = self._committed("full", upto)[-1:]
        return full, [i for i in self._committed("changes", upto) if not full or i > full[0]]

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.parquet(f"{self.root}/changes={batch_id}").drop(BATCH)

    def stored(self, upto: int | None = None) -> DataFrame | None:
        """The rows of the last full copy and the batches after it, up to batch ``upto``, as they were written."""
        full, later = self._sources(upto)
        paths = [f"{self.root}/full={i}" for i in full] + [f"{self.root}/changes={i}" for i in later]
        return self.spark.read.parquet(*paths) if paths else None

    def stored_with(self, batch_id: int) -> DataFrame:
        """The rows stored up to a batch; ``landed`` tells those of the batch itself from earlier ones."""
        new = self.changes(batch_id).withColumn("landed", F.lit(True))
        earlier = self.stored(batch_id - 1)
        return new if earlier is None else new.unionByName(earlier.drop(BATCH).withColumn("landed", F.lit(False)))

    def read(self, upto: int | None = None) -> DataFrame | None:
        """The table after batch ``upto`` (the last one by default), or None before any batch."""
        rows = self.stored(upto)
        return None if rows is None else self.current(rows).drop(BATCH)

    def add(self, batch_id: int, rows: DataFrame) -> bool:
        """Append a batch; returns False, writing nothing, when it is already committed."""
        path = f"{self.root}/changes={batch_id}"
        if files.exists(self.spark, f"{path}/_SUCCESS"):
            return False
        number = F.lit(batch_id).cast("long").alias(BATCH)
        rows.select("*", number).write.mode("overwrite").parquet(path)
        if len(self._sources(batch_id)[1]) >= self.full_every:
            self.read(batch_id).select("*", number).write.mode("overwrite").parquet(f"{self.root}/full={batch_id}")
        return True
