"""The daily table over time: as of a cutoff, restatements, monthly roll-up.

Rental files land hours to months after a rental ends, so a daily figure
published at one time can change later. These functions take typed rentals
that carry ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstat.functions.rounding import round_money
from fleetstat.plans import metrics

# Revenue differences smaller than this are floating-point noise, not restatements.
REVENUE_TOLERANCE = 1e-6


def zone_free_literal(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal. Built from text, so the session and the
    Python process time zones cannot shift it."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def landed_by(rentals: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Rentals whose file had landed at or before ``cutoff``."""
    return rentals.where(F.col("loaded_at").cast("timestamp_ntz") <= zone_free_literal(cutoff))


def daily_metrics_as_of(rentals: DataFrame, users: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The daily table as it stood when built at ``cutoff``."""
    return metrics.daily_metrics(landed_by(rentals, cutoff), users)


def restated_days(rentals: DataFrame, users: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Dates whose count or revenue changed after ``cutoff``, before and after."""
    landed = F.col("loaded_at").cast("timestamp_ntz") <= zone_free_literal(cutoff)
    state = metrics.daily_state(rentals.withColumn("early", landed), users, keys=("early",))
    early_count = F.when(F.col("early"), F.col("n_rows")).otherwise(0)
    out = state.groupBy("rental_date").agg(
        F.sum(early_count).cast("long").alias("count_before"),
        F.sum("n_rows").cast("long").alias("count_after"),
        F.sum(F.when(F.col("early"), F.col("sum_amount"))).cast("double").alias("revenue_before"),
        F.sum("sum_amount").cast("double").alias("revenue_after"),
    )
    revenue_changed = (
        (F.col("revenue_before").isNull() != F.col("revenue_after").isNull())
        | (F.abs(F.col("revenue_before") - F.col("revenue_after")) >= REVENUE_TOLERANCE)
    )
    return out.where((F.col("count_before") != F.col("count_after")) | revenue_changed)


def monthly_revenue(rentals: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """The daily series rolled up to calendar months, from exact daily sums."""
    daily = metrics.daily_state(rentals, users)
    return (
        daily.groupBy(F.trunc("rental_date", "month").cast("date").alias("month"))
        .agg(
            F.sum("n_rows").alias("transaction_count"),
            round_money(F.sum("sum_amount")).alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def late_landing_report(rentals: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    """Per landing day, the rows landed more than ``lateness`` after their rental ended.

    Also lists the start dates of those rentals: the days whose published
    figures the landing changes.
    """
    landed = F.col("loaded_at").cast("timestamp_ntz")
    late = rentals.where(landed > F.col("rental_end") + F.lit(lateness))
    per_pair = late.groupBy(landed.cast("date").alias("landing_date"), "rental_date").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("landing_date").agg(
        F.sum("n").alias("late_rows"), F.array_sort(F.collect_list("rental_date")).alias("restated_days"))


DAILY_TABLE_SCHEMA = (
    "daily_transaction_count BIGINT, daily_revenue DOUBLE, exact_revenue DECIMAL(38,10), "
    "last_batch BIGINT, rental_date DATE"
)


class IncrementalDailyTable:
    """The daily table kept current as rental files land.

    Stored at ``root`` as Parquet partitioned by rental date. Each date's row
    carries its exact decimal revenue and the id of the last batch applied to
    it. Applying batch ``b`` aggregates only the batch's rows per date (with
    the same user pairing as the daily table), reads only the partitions of
    the dates it touches, adds the batch totals to them and replaces just
    those partitions. Counts and exact sums are additive, so the result
    equals recomputing those dates from every row landed so far, without
    re-reading history. A date whose ``last_batch`` is already ``b`` is left
    as it is, so re-applying a batch after a stop (even one cut short in the
    middle of the write) leaves the same table. Batches must be applied in
    increasing id order.
    """

    def __init__(self, spark, root: str, users: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.users = users

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(DAILY_TABLE_SCHEMA).parquet(self.root)

    def apply(self, batch_id: int, rentals: DataFrame) -> None:
        """Apply typed rentals (``amount``, ``user_id``, ``rental_date``)."""
        from fleetstat.sources import files
        from fleetstat.sources.sinks import replace_partitions

        delta = metrics.daily_state(rentals, self.users).select(
            "rental_date", F.col("n_rows").alias("d_count"), F.col("sum_amount").alias("d_sum")
        ).cache()
        try:
            # The dates of one batch are bounded by the calendar span it covers.
            touched = [r[0] for r in delta.select("rental_date").collect()]
            if not touched:
                return
            if files.exists(self.spark, self.root):
                known = [d for d in touched if d is not None]
                pruned = F.col("rental_date").isin(known) if known else F.lit(False)
                if None in touched:
                    pruned = pruned | F.col("rental_date").isNull()
                old = self._stored().where(pruned)
            else:
                old = self.spark.createDataFrame([], DAILY_TABLE_SCHEMA)
            merged = delta.join(old, delta["rental_date"].eqNullSafe(old["rental_date"]), "left")
            applied = F.coalesce(old["last_batch"], F.lit(-1)) >= batch_id
            count = F.when(applied, old["daily_transaction_count"]).otherwise(
                F.coalesce(old["daily_transaction_count"], F.lit(0)) + F.col("d_count"))
            exact = F.when(applied, old["exact_revenue"]).otherwise(
                F.when(old["exact_revenue"].isNull(), F.col("d_sum"))
                .when(F.col("d_sum").isNull(), old["exact_revenue"])
                .otherwise(old["exact_revenue"].cast("decimal(37,10)") + F.col("d_sum").cast("decimal(37,10)"))
            ).cast("decimal(38,10)")
            out = merged.select(
                count.cast("long").alias("daily_transaction_count"),
                exact.cast("double").alias("daily_revenue"),
                exact.alias("exact_revenue"),
                F.when(applied, old["last_batch"]).otherwise(F.lit(batch_id)).cast("long")
                .alias("last_batch"),
                delta["rental_date"].alias("rental_date"),
            )
            # The new rows are staged first: the write replaces the very
            # partitions they are computed from.
            staged = f"{self.root}_staging/batch={batch_id}"
            out.write.mode("overwrite").parquet(staged)
            replace_partitions(
                self.spark.read.schema(DAILY_TABLE_SCHEMA).parquet(staged),
                self.root, ["rental_date"],
            )
        finally:
            delta.unpersist()

    def read(self) -> DataFrame:
        return self._stored().select("rental_date", "daily_transaction_count", "daily_revenue")


def replay_daily_refresh(spark, rentals: DataFrame, users: DataFrame, root: str,
                         cutoff: dt.datetime | str, batch_days: int = 30) -> DataFrame:
    """Build the daily table at ``cutoff`` and apply later rows in loaded_at batches.

    Batch 0 holds every row landed by the cutoff; batch ``n`` the rows that
    landed in the ``n``-th period of ``batch_days`` after it. Returns the
    final table, equal to the daily table over all rows.
    """
    table = IncrementalDailyTable(spark, f"{root.rstrip('/')}/daily", users)
    landed, start = F.col("loaded_at").cast("timestamp_ntz"), zone_free_literal(cutoff)
    period = dt.timedelta(days=batch_days)
    # A plain range of loaded_at reaches the scan, so a batch reads only the row groups it needs.
    table.apply(0, rentals.where(landed <= start))
    late = rentals.agg(F.ceil((F.max(landed) - start).cast("long") / period.total_seconds())).first()[0]
    for b in range(1, (late or 0) + 2):
        table.apply(b, rentals.where((landed > start + F.lit(period * (b - 1))) & (landed <= start + F.lit(period * b))))
    return table.read()
