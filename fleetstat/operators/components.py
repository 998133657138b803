"""Connected components of a large edge list, by randomised contraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstat.session import checkpointed


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs below ``size`` that connect all that links connect; a group of n gives n - 1 pairs.

    ``near(at, rest)`` tells which of ``rest`` are linked to ``at``. Walks each group breadth
    first and asks only about those not reached yet.
    """
    rest, queue = np.arange(size), []
    while len(rest):
        if queue:
            at = queue.pop()
        else:
            at, rest = int(rest[0]), rest[1:]
        linked = near(at, rest)
        if linked.any():
            found = rest[linked].tolist()
            rest = rest[~linked]
            queue += found
            yield from ((at, x) for x in found)


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Each pass maps a node to the neighbour (or itself) that comes first in an order drawn
    anew for that pass, then relabels the edges; what is left shrinks geometrically in
    expectation. Every join reads two written tables, so Spark can split a hub's rows over
    tasks. Self-links and repeated edges are harmless; edges with a null end are ignored.
    An empty edge list gives an empty result.
    """
    live = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    labels = checkpointed(
        live.select(F.col("a").alias("node")).union(live.select("b")).distinct().withColumn("root", F.col("node"))
    )
    salt = 0
    while not live.isEmpty():
        salt += 1
        both = live.union(live.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(salt), c).alias("draw"), c.alias("to"))
        step = checkpointed(
            both.groupBy(F.col("a").alias("at"))
            .agg(F.min(F.least(order(F.col("a")), order(F.col("b")))).alias("first"))
            .select("at", F.col("first.to").alias("to"))
        )
        left = live.join(step, F.col("a") == F.col("at")).select(F.col("to").alias("a"), "b")
        live = checkpointed(
            left.join(step, F.col("b") == F.col("at"))
            .select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        labels = checkpointed(
            labels.join(step, F.col("root") == F.col("at"), "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        )
    smallest = checkpointed(labels.groupBy("root").agg(F.min("node").alias("component")))
    return labels.join(smallest, "root").select("node", "component")
