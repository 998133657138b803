"""Renter behaviour: who comes back, and how renters compare with each other.

All functions take typed current rentals, one row per rental id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.functions.parse import either_date
from fleetstat.functions.rounding import round_money
from fleetstat.session import checkpointed

DAY_SECONDS = 86400
RETURN_DAYS = (30, 90)
SCORES = 5

# Split points per measure when order statistics are searched; they only spread the work.
_SPLITS = 200


def repeat_renters(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup month, the share of renters who rent again within 30 and 90 days.

    Only a renter's two earliest start times matter. Renters without a known
    signup date share the NULL month.
    """
    starts = rentals.where(F.col("user_id").isNotNull() & F.col("start_epoch").isNotNull()).select(
        "user_id", "start_epoch").distinct()
    in_order = Window.partitionBy("user_id").orderBy("start_epoch")
    first_two = starts.withColumn("nth", F.row_number().over(in_order)).where(F.col("nth") <= 2)
    gaps = first_two.groupBy("user_id").agg(
        F.nullif(F.max("start_epoch") - F.min("start_epoch"), F.lit(0)).alias("gap"))
    signups = users.groupBy("user_id").agg(F.min(either_date("signup_date")).alias("signup_date"))
    months = gaps.join(signups, "user_id", "left").groupBy(F.trunc("signup_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("renters"),
        *[F.count_if(F.col("gap") <= d * DAY_SECONDS).alias(f"again_{d}d") for d in RETURN_DAYS],
    )
    return months.select("*", *[(F.col(f"again_{d}d") / F.col("renters")).alias(f"share_{d}d") for d in RETURN_DAYS])


def return_curve(rentals: DataFrame) -> DataFrame:
    """How long renters take to rent again, fair to those who joined too recently to have returned.

    One row per day since the first rental on which anyone returned. ``at_risk`` counts the renters who had
    neither returned before that day nor been followed for less; ``share_returned`` multiplies the chances
    to stay away over the days so far (the Kaplan-Meier estimate). Renters are reduced to
    counts per day, so the running sums go over one row per day of the calendar.
    """
    known = rentals.where(F.col("user_id").isNotNull() & (F.col("duration_seconds") > 0)).select("user_id", "start_epoch")
    in_order = Window.partitionBy("user_id").orderBy("start_epoch")
    first_two = known.distinct().withColumn("nth", F.row_number().over(in_order)).where(F.col("nth") <= 2)
    renters = first_two.groupBy("user_id").agg(
        F.min("start_epoch").alias("first"), F.nullif(F.max("start_epoch"), F.min("start_epoch")).alias("second"))
    latest = known.agg(F.max("start_epoch")).scalar()
    day = F.floor((F.coalesce("second", latest) - F.col("first")) / DAY_SECONDS).cast("int")
    days = renters.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("renters"), F.count("second").alias("returned"))
    still_there = days.withColumn("at_risk", F.sum("renters").over(Window.orderBy(F.desc("day")))).where("returned > 0")
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return still_there.select("day", "at_risk", "returned", (1 - stayed_away).alias("share_returned"))


def renter_trips(rentals: DataFrame) -> DataFrame:
    """Rentals of one renter that belong together: each starts less than a day after those before it ended.

    A rental opens a session that lasts until a day after its end, and sessions that overlap are one
    trip. Rentals without a renter, or that don't end after their start, belong to no trip.
    """
    known = rentals.where(F.col("user_id").isNotNull() & (F.col("duration_seconds") > 0))
    # Sessions that only touch are merged too, so this one ends a second early.
    lasts = F.concat((F.col("duration_seconds") + DAY_SECONDS - 1).cast("string"), F.lit(" seconds"))
    return known.groupBy("user_id", F.session_window(F.timestamp_seconds("start_epoch"), lasts)).agg(
        F.min("rental_start").alias("trip_start"), F.max("rental_end").alias("trip_end"),
        F.count(F.lit(1)).alias("rentals"), round_money(F.sum("amount")).alias("total_amount"),
    ).drop("session_window")


def renter_scores(rentals: DataFrame) -> DataFrame:
    """Each renter's recency, frequency and spend, scored from 1 to 5 against all renters.

    A score is 1 plus the whole part of five times the share of renters who
    are strictly worse. It depends only on four values per measure, which
    are found exactly; no step sorts all renters in one task.
    """
    dated = rentals.where(F.col("user_id").isNotNull() & F.col("rental_date").isNotNull())
    renters = checkpointed(dated.groupBy("user_id").agg(
        F.max("rental_date").alias("last_date"), F.count(F.lit(1)).alias("rentals"),
        round_money(F.sum("amount")).alias("total_spent"),
    ))
    size = renters.agg(F.count(F.lit(1)).alias("n"), F.max("last_date").alias("latest")).first()
    worst = F.lit(float("-inf"))  # a renter without amounts ranks below every amount
    measures = {
        "recency_score": F.unix_date("last_date").cast("double"),
        "frequency_score": F.col("rentals").cast("double"),
        "spend_score": F.coalesce("total_spent", worst),
    }
    # At least k renters are worse exactly when the value exceeds the k-th smallest.
    ranks = sorted({-(-size["n"] * s // SCORES) for s in range(1, SCORES)} - {0})
    cuts = _order_statistics(renters, measures, ranks)

    def score(name: str) -> Column:
        passed = [F.when(measures[name] > cuts[name, -(-size["n"] * s // SCORES)], 1).otherwise(0)
                  for s in range(1, SCORES) if size["n"]]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return renters.select(
        "user_id", F.datediff(F.lit(size["latest"]), "last_date").alias("days_since_last"), "rentals", "total_spent",
        *[score(name) for name in measures],
    )


def _order_statistics(rows: DataFrame, measures: dict[str, Column], ranks: list[int]) -> dict[tuple[str, int], float]:
    """The exact k-th smallest value of each measure, for every k in ``ranks``.

    Equal values are counted first. The distinct values are then cut into
    ranges, and running counts are taken within each range.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    counts = checkpointed(rows.select(F.explode(pairs).alias("p")).groupBy("p.measure", "p.value").agg(
        F.count(F.lit(1)).alias("n")))
    points = F.percentile_approx("value", [i / _SPLITS for i in range(1, _SPLITS)], 10 * _SPLITS)
    splits = F.broadcast(counts.groupBy("measure").agg(points.alias("points")))
    ranged = counts.join(splits, "measure").select(
        "measure", "value", "n", F.size(F.filter("points", lambda p: p < F.col("value"))).alias("part"))
    before = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("measure", "part").agg(F.sum("n").alias("size")).select(
        "measure", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("below"))
    within = Window.partitionBy("measure", "part").orderBy("value")
    placed = ranged.withColumn("upto", F.sum("n").over(within)).join(F.broadcast(offsets), ["measure", "part"])
    last = F.col("below") + F.col("upto")
    wanted = F.filter(F.array(*[F.lit(k) for k in ranks]).cast("array<bigint>"),
                      lambda k: (k <= last) & (k > last - F.col("n")))
    found = placed.select("measure", "value", F.explode(wanted).alias("k"))
    return {(r["measure"], r["k"]): r["value"] for r in found.collect()}
