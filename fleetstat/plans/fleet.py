"""How the fleet is used: time on rent, moves between sites, and prices charged.

All functions take typed rentals. Those about single rentals expect current
ones, one row per rental id (``operators.prepare.typed_current_rentals``).
Work on one vehicle's rentals is split by calendar month, so that an id
holding a large share of all rentals is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.functions.measures import weighted_amount
from fleetstat.functions.parse import amount_decimal, epoch_seconds, location_id
from fleetstat.session import checkpointed

DAY_SECONDS = 86400
ROUNDS_PER_WRITE = 10


def _month(ts: Column | str) -> Column:
    return F.trunc(ts, "month")


def _day_epoch(day: Column) -> Column:
    return F.unix_date(day).cast("long") * DAY_SECONDS


def location_imbalance(rentals: DataFrame) -> DataFrame:
    """Pickups minus drop-offs per location and day.

    A rental counts as a pickup where and when it starts, and as a drop-off
    where and when it ends. Unknown places and days form groups of their own.
    """
    moves = rentals.select(F.explode(F.array(
        F.struct(F.col("pickup_location").alias("location_id"), F.col("rental_start").cast("date").alias("date"),
                 F.lit(1).alias("pickup")),
        F.struct(location_id("dropoff_location").alias("location_id"), F.col("rental_end").cast("date").alias("date"),
                 F.lit(0).alias("pickup")),
    )).alias("m")).select("m.*")
    pickups, dropoffs = F.sum("pickup"), F.sum(1 - F.col("pickup"))
    return moves.groupBy("location_id", "date").agg(
        pickups.alias("pickups"), dropoffs.alias("dropoffs"), (pickups - dropoffs).alias("imbalance"),
    )


def _completed(rentals: DataFrame) -> DataFrame:
    return rentals.where(F.col("vehicle_id").isNotNull() & (F.col("duration_seconds") > 0))


def _by_month(rentals: DataFrame, *columns: str) -> DataFrame:
    """Each rental, which must end after its start, cut at month ends: ``columns``, month, and begin and end in seconds."""
    last_second = F.col("rental_end") - F.make_dt_interval(secs=F.lit(1))
    months = F.explode(F.sequence(_month("rental_start"), _month(last_second), F.expr("interval 1 month")))
    return rentals.select(*columns, "start_epoch", "end_epoch", months.alias("month")).select(
        *columns, "month", F.greatest("start_epoch", _day_epoch(F.col("month"))).alias("begin"),
        F.least("end_epoch", _day_epoch(F.add_months("month", 1))).alias("end"),
    )


def fleet_peaks(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The most rentals under way at once per vehicle type and month, and when, beside the vehicles owned.

    Types are compared in lower case without surrounding white space. A vehicle listed with several types counts under
    each; one without a known type, or not listed at all, under NULL. Starts and ends are summed per
    second first, so a type and month never holds more rows than it has seconds.
    """
    name = F.nullif(F.lower(F.regexp_replace("vehicle_type", r"^\s+|\s+$", "")), F.lit(""))
    listed = vehicles.select("vehicle_id", name.alias("vehicle_type")).groupBy("vehicle_id").agg(
        F.collect_set("vehicle_type").alias("types"))  # a handful of types at most
    types = listed.select("vehicle_id", F.explode_outer("types").alias("vehicle_type"))
    owned = types.groupBy("vehicle_type").agg(F.count("vehicle_id").alias("vehicles"))
    pieces = _by_month(rentals.where("duration_seconds > 0"), "vehicle_id").join(types, "vehicle_id", "left")
    changes = pieces.select("vehicle_type", "month", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")),
    )).alias("c")).groupBy("vehicle_type", "month", "c.at").agg(F.sum("c.n").alias("n"))
    under_way = F.sum("n").over(Window.partitionBy("vehicle_type", "month").orderBy("at")).alias("under_way")
    peaks = changes.select("vehicle_type", "month", "at", under_way).groupBy("vehicle_type", "month").agg(
        F.max(F.struct("under_way", (-F.col("at")).alias("before"))).alias("peak"))
    moment = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.before"))
    # One row for each type on either side.
    return peaks.alias("p").join(owned.alias("o"), F.expr("p.vehicle_type <=> o.vehicle_type"), "left").select(
        "p.vehicle_type", "month", F.col("peak.under_way").alias("peak_rentals"), moment.alias("peak_at"),
        F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
    )


def earned_revenue(rentals: DataFrame) -> DataFrame:
    """Revenue per month and pickup location, as booked at the start of rentals and as earned while they run.

    Each amount is spread evenly over the time from start to end. A rental without such a time is earned in the
    month it starts; one without a start belongs to the NULL month. Over all months, both sums of a
    location are the same.
    """
    priced = rentals.where(F.col("amount").isNotNull())
    booked = priced.groupBy(_month("rental_start").alias("month"), "pickup_location").agg(
        F.sum("amount").alias("booked"), F.sum(F.when(F.coalesce(F.col("duration_seconds") > 0, F.lit(False)), 0).otherwise(F.col("amount"))).alias("at_once"))
    share = F.col("total_amount") * (F.col("end") - F.col("begin")) / F.col("duration_seconds")
    spread = _by_month(priced.where("duration_seconds > 0"), "pickup_location", "total_amount", "duration_seconds").groupBy(
        "month", "pickup_location").agg(F.sum(share).alias("over_time"))
    both = booked.unionByName(spread, allowMissingColumns=True).groupBy("month", "pickup_location")
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    return both.agg(total("booked").alias("booked"), (total("at_once") + total("over_time")).alias("earned"))


def vehicle_utilization(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Share of each month's hours that each vehicle was on rent.

    Overlapping rentals count once; the time in which at least two rentals
    with an id overlap is reported as double-booked. Each rental is cut at
    month ends, starts and ends are summed per second, and running sums give
    the number of rentals under way. Every vehicle has a row for each month
    in which any rental starts.
    """
    used = _completed(rentals)
    pieces = _by_month(used.withColumn("named", F.col("transaction_id").isNotNull().cast("int")), "vehicle_id", "named")
    changes = pieces.select("vehicle_id", "month", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("all"), F.col("named")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("all"), (-F.col("named")).alias("named")),
    )).alias("c")).groupBy("vehicle_id", "month", "c.at").agg(
        F.sum("c.all").alias("all"), F.sum("c.named").alias("named"))
    by_time = Window.partitionBy("vehicle_id", "month").orderBy("at")
    spans = changes.select(
        "vehicle_id", "month",
        (F.lead("at").over(by_time) - F.col("at")).alias("seconds"),
        F.sum("all").over(by_time).alias("under_way"),
        F.sum("named").over(by_time).alias("named_under_way"),
    )
    on_rent = spans.groupBy("vehicle_id", "month").agg(
        F.sum(F.when(F.col("under_way") > 0, F.col("seconds"))).alias("on_rent"),
        F.sum(F.when(F.col("named_under_way") > 1, F.col("seconds"))).alias("double_booked"),
    )
    # One array of months, bounded by the calendar, joins every vehicle as a scalar.
    months = used.agg(F.collect_set(_month("rental_start"))).scalar()
    ids = vehicles.select("vehicle_id").union(used.select("vehicle_id")).distinct()
    idle = ids.select("vehicle_id", F.explode(months).alias("month"))
    both = on_rent.unionByName(idle, allowMissingColumns=True).groupBy("vehicle_id", "month").agg(
        F.coalesce(F.max("on_rent"), F.lit(0)).alias("on_rent"),
        F.coalesce(F.max("double_booked"), F.lit(0)).alias("double_booked"),
    )
    return both.select(
        "vehicle_id", "month",
        (F.col("on_rent") / 3600.0).alias("on_rent_hours"),
        (F.col("double_booked") / 3600.0).alias("double_booked_hours"),
        (F.col("on_rent") / (F.dayofmonth(F.last_day("month")) * float(DAY_SECONDS))).alias("utilization"),
    )


def maintenance_due(rentals: DataFrame, vehicles: DataFrame, as_of: dt.datetime | None = None,
                    idle_hours: float = 24) -> DataFrame:
    """Hours on rent since each vehicle last stood idle for ``idle_hours``, up to ``as_of``.

    ``as_of`` defaults to the latest start of a rental. Overlapping rentals count once; a vehicle that is
    idle for that long at ``as_of``, or had no rental by then, has NULL and 0.

    A rental begins a busy stretch if all earlier ones ended ``idle_hours`` before it. Each vehicle's starts are
    walked week by week: the latest end and the hours since the last idle stretch are carried
    over. Rentals that start in the same second are merged first, so a week never holds more than
    its seconds, however many rentals an id has.
    """
    used = _completed(rentals).select("vehicle_id", "start_epoch", "end_epoch")
    now = used.agg(F.max("start_epoch")).scalar() if as_of is None else epoch_seconds(F.lit(as_of).cast("timestamp_ntz"))
    idle = int(idle_hours * 3600)
    spans = used.where(F.col("start_epoch") <= now).groupBy("vehicle_id", "start_epoch").agg(
        F.least(F.max("end_epoch"), now).alias("end_epoch")).withColumn("week", F.floor(F.col("start_epoch") / (7 * DAY_SECONDS)))
    earlier_weeks = Window.partitionBy("vehicle_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = spans.groupBy("vehicle_id", "week").agg(F.max("end_epoch").alias("last_end"))
    carried = weeks.select("vehicle_id", "week", F.max("last_end").over(earlier_weeks).alias("carried"))
    earlier = Window.partitionBy("vehicle_id", "week").orderBy("start_epoch").rowsBetween(Window.unboundedPreceding, -1)
    busy_until = F.greatest("carried", F.max("end_epoch").over(earlier))
    walked = spans.join(carried, ["vehicle_id", "week"]).select(
        "vehicle_id", "week", "start_epoch", "end_epoch", busy_until.alias("busy_until"))
    begins = F.col("busy_until").isNull() | (F.col("start_epoch") - F.col("busy_until") >= idle)
    added = F.greatest(F.col("end_epoch") - F.greatest("start_epoch", "busy_until"), F.lit(0))
    whole_week = Window.partitionBy("vehicle_id", "week")
    marked = walked.select("vehicle_id", "week", "start_epoch", "end_epoch", added.alias("added"),
                           F.max(F.when(begins, F.col("start_epoch"))).over(whole_week).alias("since"))
    counts = F.col("since").isNull() | (F.col("start_epoch") >= F.col("since"))
    per_week = marked.groupBy("vehicle_id", "week", "since").agg(
        F.sum(F.when(counts, F.col("added"))).alias("added"), F.max("end_epoch").alias("last_end"))
    later_weeks = Window.partitionBy("vehicle_id").orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, -1)
    last_stretch = per_week.withColumn("over", F.count("since").over(later_weeks) > 0)
    busy = last_stretch.groupBy("vehicle_id").agg(
        F.max("since").alias("since"), F.sum(F.when(~F.col("over"), F.col("added"))).alias("seconds"), F.max("last_end").alias("last_end"))
    still = busy.where(now - F.col("last_end") < idle)
    ids = vehicles.select("vehicle_id").union(used.select("vehicle_id")).distinct()
    return ids.join(still, "vehicle_id", "left").select(
        "vehicle_id", (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("since"))).alias("busy_since"),
        (F.coalesce("seconds", F.lit(0)) / 3600.0).alias("rental_hours"),
    )


def fleet_drift(rentals: DataFrame, rounds: int = 50) -> DataFrame:
    """Where vehicles stand now, and where they end up after ``rounds`` rentals each if nobody moves them.

    The drop-offs of past rentals give the share of vehicles that go from one site to another. These shares
    are applied to the expected vehicles per site, round by round. Both have one row per site or
    pair of sites, however many rentals there are; the rounds are written out every few steps.
    """
    moves = _completed(rentals).select(
        "vehicle_id", "transaction_id", "end_epoch", "pickup_location", location_id("dropoff_location").alias("dropoff")
    ).where(F.col("pickup_location").isNotNull() & F.col("dropoff").isNotNull())
    last = moves.groupBy("vehicle_id").agg(F.max(F.struct("end_epoch", "transaction_id", "dropoff")).alias("last"))
    parked = last.groupBy(F.col("last.dropoff").alias("location_id")).agg(F.count(F.lit(1)).alias("vehicles_now"))
    pairs = checkpointed(moves.groupBy("pickup_location", "dropoff").agg(F.count(F.lit(1)).alias("n")))
    sites = pairs.select(F.explode(F.array("pickup_location", "dropoff")).alias("location_id")).distinct()
    now = checkpointed(sites.join(parked, "location_id", "left").fillna(0, "vehicles_now"))
    totals = pairs.groupBy("pickup_location").agg(F.sum("n").alias("total"))
    shares = pairs.join(totals, "pickup_location").select("pickup_location", "dropoff", (F.col("n") / F.col("total")).alias("share"))
    # A site without pickups keeps its vehicles.
    stay = sites.join(totals, F.col("location_id") == F.col("pickup_location"), "left_anti").select(
        "location_id", "location_id", F.lit(1.0))
    shares = checkpointed(shares.union(stay))
    expected = now.select("location_id", F.col("vehicles_now").cast("double").alias("expected_vehicles"))
    for step in range(1, rounds + 1):
        moved = shares.join(expected, F.col("pickup_location") == F.col("location_id"))
        expected = moved.groupBy(F.col("dropoff").alias("location_id")).agg(
            F.sum(F.col("share") * F.col("expected_vehicles")).alias("expected_vehicles"))
        if step % ROUNDS_PER_WRITE == 0:
            expected = checkpointed(expected)
    return now.join(expected, "location_id", "left").fillna(0.0, "expected_vehicles")


def unrecorded_transfers(rentals: DataFrame) -> DataFrame:
    """Rentals that start elsewhere than the vehicle's previous rental ended.

    The previous rental is the one that ended last by the time this one
    starts. Starts and ends are put in one order per vehicle and month; the
    last end of earlier months is carried into each month.
    """
    used = _completed(rentals).withColumn("dropoff", location_id("dropoff_location"))
    left = F.struct(F.col("rental_end").alias("at"), "transaction_id", F.col("dropoff").alias("location"))
    start = F.struct(F.col("rental_start").alias("at"), "transaction_id", F.col("pickup_location").alias("location"))
    kinds = F.array(F.struct(left.alias("left"), F.lit(None).alias("start"), F.col("rental_end").alias("at")),
                    F.struct(F.lit(None).alias("left"), start.alias("start"), F.col("rental_start").alias("at")))
    events = used.select("vehicle_id", F.explode(kinds).alias("e")).select(
        "vehicle_id", _month("e.at").alias("month"), "e.*")
    earlier = Window.partitionBy("vehicle_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("vehicle_id", "month").agg(F.max("left").alias("left")).select(
        "vehicle_id", "month", F.max("left").over(earlier).alias("left"),
        F.lit(None).cast(events.schema["start"].dataType).alias("start"), F.col("month").cast("timestamp_ntz").alias("at"),
    ).where(F.col("left").isNotNull())
    # Ends come before starts of the same second, so a vehicle can be picked up as it comes back.
    so_far = Window.partitionBy("vehicle_id", "month").orderBy("at", F.col("start").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    paired = events.unionByName(carried).select("vehicle_id", "start", F.max("left").over(so_far).alias("left"))
    return paired.where(F.col("start.location") != F.col("left.location")).select(
        "vehicle_id", F.col("start.transaction_id").alias("transaction_id"),
        F.col("left.location").alias("from_location"), F.col("start.location").alias("to_location"),
        F.col("left.at").alias("left_at"), F.col("start.at").alias("picked_up_at"),
    )


def list_price_comparison(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Amounts charged beside the list price, per vehicle type.

    The list price of a rental is the vehicle's daily rate times its length
    in days, part days in proportion. Rentals are summed per vehicle before
    they meet the rates; repeated vehicle rows multiply them.
    """
    per_vehicle = rentals.where(F.col("amount").isNotNull() & (F.col("duration_seconds") > 0)).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("sum_amount"),
        F.sum("duration_seconds").alias("sum_seconds"),
    )
    rates = vehicles.select("vehicle_id", "vehicle_type", amount_decimal("daily_rate").alias("rate")).where(
        F.col("rate").isNotNull()).groupBy("vehicle_id", "vehicle_type", "rate").agg(F.count(F.lit(1)).alias("copies"))
    list_price = F.col("rate").cast("double") * F.col("sum_seconds") * F.col("copies")
    totals = per_vehicle.join(rates, "vehicle_id").groupBy("vehicle_type").agg(
        F.sum(F.col("n_rows") * F.col("copies")).alias("rentals"),
        F.sum(weighted_amount("sum_amount", "copies")).cast("double").alias("charged"),
        (F.sum(list_price) / DAY_SECONDS).alias("list_price"),
    )
    share = F.when(F.col("list_price") != 0, F.col("charged") / F.col("list_price"))
    return totals.withColumn("charged_share", share)
