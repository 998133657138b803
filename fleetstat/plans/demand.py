"""Days on which a site had far more or fewer rentals than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """The median of an array of numbers; the mean of the middle two if it has an even size."""
    half = lambda size: F.floor(size / 2).cast("int")
    middle = lambda ordered: (F.get(ordered, half(F.size(ordered) - 1)) + F.get(ordered, half(F.size(ordered)))) / 2.0
    return F.get(F.transform(F.array(F.array_sort(values)), middle), F.lit(0))  # sorts once


def demand_anomalies(rentals: DataFrame, window: int = 28, factor: float = 5.0) -> DataFrame:
    """Days whose rentals differ from the site's ``window`` days before by more than ``factor`` times their spread.

    ``usual`` is the median of those days and ``spread`` the median distance from it, at least 1 for the test, so
    single odd days don't move the measure. Days without rentals count as 0; a site's first ``window`` days are
    not judged. Rentals are reduced to one row per site and day before any window.
    """
    started = rentals.where(F.col("pickup_location").isNotNull() & (F.col("duration_seconds") > 0))
    counts = started.groupBy("pickup_location", F.col("rental_date").alias("date")).agg(F.count(F.lit(1)).alias("rentals"))
    latest = started.agg(F.max("rental_date")).scalar()
    first = started.groupBy("pickup_location").agg(F.min("rental_date").alias("first"))
    days = first.select("pickup_location", F.explode(F.sequence("first", latest)).alias("date"))
    series = days.join(counts, ["pickup_location", "date"], "left").fillna(0, "rentals")
    before = Window.partitionBy("pickup_location").orderBy("date").rowsBetween(-window, -1)
    known = series.withColumn("earlier", F.collect_list("rentals").over(before)).where(F.size("earlier") == window)
    spread = known.select("*", F.inline(F.transform(F.array(_median(F.col("earlier"))), lambda usual: F.struct(
        usual.alias("usual"), _median(F.transform("earlier", lambda n: F.abs(n - usual))).alias("spread")))))
    odd = F.abs(F.col("rentals") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))
    return spread.where(odd).select("pickup_location", "date", "rentals", "usual", "spread")
