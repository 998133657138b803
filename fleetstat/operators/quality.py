"""Data-quality checks on the raw tables.

These make bad input visible before the metrics run: which required columns
a dataset lacks, how many rental rows fail each parse or referential check,
which dimension keys are repeated (and so multiply rentals in the left joins)
and which rental ids arrive more than once. All of them are aggregations
with map-side partial aggregation; referential checks pre-aggregate rentals by
key before the anti-join so that hot keys never reach the join unreduced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.functions.parse import location_id
from fleetstat.operators.dimensions import broadcast_if_small, location_labels
from fleetstat.operators.prepare import typed_rentals

# Columns each raw dataset must provide for the metric jobs.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "rental_transactions": (
        "user_id", "vehicle_id", "pickup_location", "rental_start_time",
        "rental_end_time", "total_amount",
    ),
    "vehicles": ("vehicle_id", "vehicle_type"),
    "locations": ("location_id", "location_name", "city", "state"),
    "users": ("user_id", "first_name", "last_name", "email"),
}


class MissingColumnsError(ValueError):
    """A dataset lacks columns that a job requires."""

    def __init__(self, dataset: str, missing: Sequence[str]):
        self.dataset = dataset
        self.missing = list(missing)
        super().__init__(f"{dataset} is missing required columns: {', '.join(self.missing)}")


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    """Required names absent from ``columns`` (exact, case-sensitive), in order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str], dataset: str) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing column. Runs no job."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(dataset, missing)
    return df


def required_column_report(spark: SparkSession, headers: Mapping[str, Sequence[str]],
                           required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """(dataset, column_name, present) for every required column of every dataset.

    ``headers`` maps a dataset name to its header (its column names); only
    headers are inspected, never data rows.
    """
    rows = [
        (dataset, column, column in set(headers.get(dataset, ())))
        for dataset, cols in required.items()
        for column in cols
    ]
    return spark.createDataFrame(rows, "dataset string, column_name string, present boolean")


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _unknown_key_count(keys: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose ``key`` matches no ``known`` key, counted.

    ``keys`` is reduced to one row per key (with its row count) before the
    anti-join, so the join sees distinct keys only.
    """
    per_key = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    unknown = per_key.join(known, key, "left_anti")
    return unknown.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failing_rows"))


def rental_value_checks(rentals: DataFrame, vehicles: DataFrame, users: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """(check_name, failing_rows) for ten parse and referential checks."""
    typed = typed_rentals(
        rentals.select(
            "transaction_id", "user_id", "vehicle_id", "pickup_location",
            "rental_start_time", "rental_end_time", "total_amount",
            F.col("pickup_location").alias("pickup_text"),
            F.col("total_amount").alias("amount_text"),
            F.col("rental_start_time").alias("start_text"),
            F.col("rental_end_time").alias("end_text"),
        ),
        keep=("pickup_text", "amount_text", "start_text", "end_text"),
    )

    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    row_checks = typed.agg(
        flag(_present(F.col("amount_text")) & F.col("amount").isNull()).alias("amount_unparseable"),
        flag(_present(F.col("start_text")) & F.col("rental_start").isNull()).alias("start_unparseable"),
        flag(_present(F.col("end_text")) & F.col("rental_end").isNull()).alias("end_unparseable"),
        flag(_present(F.col("pickup_text")) & F.col("pickup_location").isNull()).alias("location_unparseable"),
        flag(F.col("duration_seconds") < 0).alias("negative_duration"),
        flag(~_present(F.col("user_id"))).alias("missing_user"),
        flag(~_present(F.col("vehicle_id"))).alias("missing_vehicle"),
    )
    names = [
        "amount_unparseable", "start_unparseable", "end_unparseable", "location_unparseable",
        "negative_duration", "missing_user", "missing_vehicle",
    ]
    stacked = row_checks.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).alias("failing_rows")) for n in names])).alias("c")
    ).select("c.check_name", "c.failing_rows")

    unknown_user = _unknown_key_count(
        rentals.select("user_id").where(_present(F.col("user_id"))), "user_id",
        users.select("user_id").distinct(),
    ).select(F.lit("unknown_user").alias("check_name"), "failing_rows")
    unknown_vehicle = _unknown_key_count(
        rentals.select("vehicle_id").where(_present(F.col("vehicle_id"))), "vehicle_id",
        vehicles.select("vehicle_id").distinct(),
    ).select(F.lit("unknown_vehicle").alias("check_name"), "failing_rows")
    known_locations = broadcast_if_small(
        location_labels(locations).select(F.col("location_id").alias("pickup_location"))
        .where(F.col("pickup_location").isNotNull()).distinct()
    )
    unknown_location = _unknown_key_count(
        rentals.select(location_id("pickup_location").alias("pickup_location"))
        .where(F.col("pickup_location").isNotNull()),
        "pickup_location", known_locations,
    ).select(F.lit("unknown_location").alias("check_name"), "failing_rows")
    return stacked.unionByName(unknown_user).unionByName(unknown_vehicle).unionByName(unknown_location)


def _repeated_keys(df: DataFrame, dataset: str, key: Column) -> DataFrame:
    """Keys held by more than one row, with row count and distinct full rows."""
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).select(
        key.alias("key_value"), "n"
    )
    return (
        versions.groupBy("key_value")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(F.lit(dataset).alias("dataset"), "key_value", "row_count", "distinct_rows")
    )


def duplicate_dimension_keys(vehicles: DataFrame, users: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """Dimension keys held by more than one row, and whether they are pure repeats.

    Locations are keyed by the parsed integer id written as plain text
    ('0012' and '12.0' both give '12'); an unparseable id keys by its text.
    """
    loc_key = F.coalesce(location_id("location_id").cast("string"), F.col("location_id"))
    return (
        _repeated_keys(vehicles, "vehicles", F.col("vehicle_id"))
        .unionByName(_repeated_keys(users, "users", F.col("user_id")))
        .unionByName(_repeated_keys(locations, "locations", loc_key))
    )


RAW_RENTAL_COLUMNS = [
    "transaction_id", "user_id", "vehicle_id", "pickup_location", "dropoff_location",
    "rental_start_time", "rental_end_time", "total_amount",
]


def repeated_rentals(rentals: DataFrame) -> DataFrame:
    """Rental ids delivered more than once: rows, distinct versions, landing span."""
    versions = (
        rentals.where(F.col("transaction_id").isNotNull())
        .groupBy(*RAW_RENTAL_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("row_count") > 1)
        .select(
            "transaction_id", "row_count", "versions",
            F.col("first_loaded_at").cast("timestamp_ntz").alias("first_loaded_at"),
            F.col("last_loaded_at").cast("timestamp_ntz").alias("last_loaded_at"),
        )
    )


def metric_reconciliation(rentals: DataFrame, vehicles: DataFrame, users: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """Rentals and revenue totals of the four metric tables, side by side.

    ``rentals`` are typed rentals. With unique dimension keys all four rows
    agree; repeated dimension rows make them differ.
    """
    from fleetstat.functions.measures import sum_cents
    from fleetstat.plans import metrics

    def total(df: DataFrame, name: str, count_col: str, revenue: Column) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.sum(count_col).cast("long").alias("total_transactions"),
            revenue.alias("total_revenue"),
        )

    vlm = metrics.vehicle_location_metrics(rentals, vehicles, locations)
    loc = metrics.location_metrics(rentals, locations)
    daily = metrics.daily_state(rentals, users)
    um = metrics.user_metrics(rentals, users)
    return (
        total(vlm, "vehicle_location_metrics", "total_transactions", sum_cents("total_revenue"))
        .unionByName(total(loc, "location_metrics", "total_transactions", sum_cents("total_revenue")))
        .unionByName(total(daily, "daily_metrics", "n_rows",
                           F.round(F.sum("sum_amount"), 2).cast("double")))
        .unionByName(total(um, "user_metrics", "total_transactions", sum_cents("total_spent")))
    )
