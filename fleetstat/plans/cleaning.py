"""A trusted rental table: typed current rentals that pass every value check.

Rentals that fail a check are set aside with their raw text and the names of
the checks, so they can be mended and delivered again. Both tables live under
one output root: ``accepted`` (partitioned by start month) and ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.functions.parse import location_id
from fleetstat.operators.dimensions import broadcast_if_small
from fleetstat.operators.prepare import typed_rentals
from fleetstat.operators.quality import REQUIRED_COLUMNS, require_columns
from fleetstat.operators.versions import CURRENT_COLUMNS, current_versions
from fleetstat.session import checkpointed, new_work_dir
from fleetstat.sources.sinks import write_parquet

CLEAN_COLUMNS = (
    "transaction_id", "user_id", "vehicle_id", "pickup_location", "dropoff_location", "rental_start", "rental_end",
    "total_amount",
)
_TEXT = {f"{c}_text": c for c in CURRENT_COLUMNS if c != "loaded_at"}


def _with_text(rentals: DataFrame) -> DataFrame:
    """Typed rentals that keep their raw text in ``<column>_text``."""
    raw = rentals.select("*", *[F.col(c).alias(text) for text, c in _TEXT.items()])
    typed = typed_rentals(raw, keep=("dropoff_location", "loaded_at", *_TEXT))
    return typed.withColumn("dropoff_location", location_id("dropoff_location"))


def _mark_unknown(rentals: DataFrame, key: str, known: DataFrame, check: str) -> DataFrame:
    """Adds the flag ``check``: the rental's key is in no row of ``known``.

    Unknown keys are few as a rule. They are found on distinct keys and
    broadcast when proven small, so rentals are not shuffled by a hot key.
    """
    unknown = checkpointed(
        rentals.select(key).where(F.col(key).isNotNull()).distinct().join(known, key, "left_anti"))
    return rentals.join(broadcast_if_small(unknown.withColumn(check, F.lit(True))), key, "left")


def failed_checks(rentals: DataFrame, vehicles: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    """``rentals`` from ``_with_text`` plus ``failed_checks``: names joined by commas, NULL if none failed."""
    places = locations.select(location_id("location_id").alias("pickup_location"))
    marked = _mark_unknown(rentals, "user_id", users.select("user_id"), "unknown_user")
    marked = _mark_unknown(marked, "vehicle_id", vehicles.select("vehicle_id"), "unknown_vehicle")
    marked = _mark_unknown(marked, "pickup_location", places, "unknown_location")

    def unparsed(text: str, value: str) -> Column:
        return (F.col(text) != "") & F.col(value).isNull()

    checks = {
        "amount_unparseable": unparsed("total_amount_text", "total_amount"),
        "end_unparseable": unparsed("rental_end_time_text", "rental_end"),
        "location_unparseable": unparsed("pickup_location_text", "pickup_location"),
        "missing_user": F.col("user_id").isNull(),
        "missing_vehicle": F.col("vehicle_id").isNull(),
        "negative_duration": F.col("duration_seconds") < 0,
        "start_unparseable": unparsed("rental_start_time_text", "rental_start"),
        "unknown_location": F.col("unknown_location"),
        "unknown_user": F.col("unknown_user"),
        "unknown_vehicle": F.col("unknown_vehicle"),
    }
    names = F.concat_ws(",", *[F.when(failed, F.lit(name)) for name, failed in checks.items()])
    return marked.withColumn("failed_checks", F.nullif(names, F.lit("")))


def clean_rentals_job(rentals: DataFrame, vehicles: DataFrame, users: DataFrame, locations: DataFrame,
                      output_root: str) -> DataFrame:
    """Write the accepted and the quarantined rentals, replacing earlier output; return both, read back.

    Fails before it writes anything when an input lacks a required column.
    """
    spark = rentals.sparkSession
    inputs = {"rental_transactions": rentals, "vehicles": vehicles, "users": users, "locations": locations}
    for name, df in inputs.items():
        extra = ("transaction_id", "dropoff_location", "loaded_at") if name == "rental_transactions" else ()
        require_columns(df, REQUIRED_COLUMNS[name] + extra, name)
    current = new_work_dir(spark, "current-rentals")
    write_parquet(_with_text(current_versions(rentals)), current, mode="errorifexists")
    checked = failed_checks(spark.read.parquet(current), vehicles, users, locations)
    root = output_root.rstrip("/")
    accepted = checked.where("failed_checks IS NULL").select(
        *CLEAN_COLUMNS, "loaded_at", F.trunc("rental_start", "month").alias("start_month"))
    # Gathers each month into few files and splits a month too large for one task.
    write_parquet(accepted.hint("rebalance", "start_month"), f"{root}/accepted", partition_by=("start_month",))
    set_aside = checked.where("failed_checks IS NOT NULL").select(
        *[F.col(text).alias(c) for text, c in _TEXT.items()], "loaded_at", "failed_checks")
    write_parquet(set_aside, f"{root}/quarantine")
    return read_clean_rentals(spark, root)


def read_clean_rentals(spark: SparkSession, output_root: str) -> DataFrame:
    """Accepted and quarantined rentals together, all typed, with ``accepted`` and ``failed_checks``."""
    root = output_root.rstrip("/")
    accepted = spark.read.parquet(f"{root}/accepted").select(
        *CLEAN_COLUMNS, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("failed_checks"))
    quarantine = spark.read.parquet(f"{root}/quarantine")
    typed = typed_rentals(quarantine, keep=("dropoff_location", "failed_checks"))
    return accepted.unionByName(
        typed.withColumn("dropoff_location", location_id("dropoff_location"))
        .select(*CLEAN_COLUMNS, F.lit(False).alias("accepted"), "failed_checks"))
