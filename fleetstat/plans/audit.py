"""Samples of rentals for auditors, in which large amounts are likelier."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.session import checkpointed


def audit_sample(rentals: DataFrame, interval: Decimal = Decimal(10000), first: Decimal = Decimal(5000)) -> DataFrame:
    """Rentals that hold every ``interval``-th unit of money of their pickup location, from the ``first`` on.

    Amounts are added up by location in the order of rental ids, so the sample can be drawn again from the same
    rentals. ``picks`` says how many of the chosen units a rental holds; only amounts above 0 count.

    Sorted ranges of rentals are summed first. Each range then starts from the sum of the ranges before it, so a
    location with a large share of all rentals is spread over many tasks.
    """
    order = [F.col("transaction_id").isNull(), F.col("transaction_id"), F.col("amount")]
    rows = rentals.where("amount > 0").select("pickup_location", "transaction_id", "amount", "total_amount")
    ranged = checkpointed(rows.repartitionByRange("pickup_location", *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("pickup_location").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("pickup_location", "part").agg(F.sum("amount").alias("sum")).select(
        F.col("pickup_location").alias("place"), F.col("part").alias("of"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("pickup_location", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("upto", F.sum("amount").over(within)).join(
        starts, F.col("pickup_location").eqNullSafe(F.col("place")) & (F.col("part") == F.col("of")))
    total = (F.col("start") + F.col("upto")).cast("decimal(38,10)")

    def points(upto: Column) -> Column:
        """How many of the chosen units lie within the first ``upto``."""
        whole = F.call_function("div", upto - F.lit(first), F.lit(interval))
        return F.when(upto >= F.lit(first), whole + 1).otherwise(0)

    picks = points(total) - points((total - F.col("amount")).cast("decimal(38,10)"))
    return summed.select("pickup_location", "transaction_id", "total_amount", picks.cast("long").alias("picks")).where("picks > 0")
