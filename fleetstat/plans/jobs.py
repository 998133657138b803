"""End-to-end batch jobs: raw CSV folders in, Parquet metric tables out.

Layout of an input root: one folder per raw dataset (``rental_transactions/``,
``vehicles/``, ``users/``, ``locations/``), each holding headered CSV files.
Every job checks all required columns of all its inputs before it writes
anything, and replaces earlier output, so a rerun (also after a failed or
stopped run) leaves only the new result.

Rentals are read from CSV once: the typed columns the metrics need are
staged as Parquet in a fresh folder under the shared checkpoint folder, and
every metric reads that columnar copy. This cuts the lineage back to the CSV
parse, so a lost executor recomputes from the staged files, and spares a
CSV parse per output table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.operators.prepare import typed_rentals
from fleetstat.operators.quality import REQUIRED_COLUMNS, MissingColumnsError
from fleetstat.plans import metrics, reports
from fleetstat.session import new_work_dir
from fleetstat.sources.catalog import METRIC_TABLE_NAMES, register_metric_tables
from fleetstat.sources.csv import read_csv_dataset, whole_header_checks, write_csv
from fleetstat.sources.sinks import write_parquet

RENTAL_OPTIONAL = (
    "transaction_id", "user_id", "vehicle_id", "pickup_location", "dropoff_location",
)

# Columns each job needs from the rentals.
VEHICLE_JOB_RENTAL_COLUMNS = (
    "pickup_location", "vehicle_id", "rental_start_time", "rental_end_time", "total_amount",
)
USER_JOB_RENTAL_COLUMNS = ("user_id", "rental_start_time", "rental_end_time", "total_amount")

# Typed rental columns the metric tables read.
STAGED_COLUMNS = (
    "transaction_id", "user_id", "vehicle_id", "pickup_location", "amount", "total_amount",
    "duration_seconds", "rental_date",
)


@dataclass
class RawInputs:
    rentals: DataFrame
    vehicles: DataFrame | None = None
    users: DataFrame | None = None
    locations: DataFrame | None = None


def read_inputs(spark: SparkSession, input_root: str, rental_columns: tuple[str, ...],
                vehicles: bool = False, users: bool = False,
                locations: bool = False) -> RawInputs:
    """Read and check the raw CSV folders a job needs.

    Raises before any write, once, naming the missing columns of all of them.
    """
    wanted = {"rental_transactions": rental_columns}
    wanted |= {name: REQUIRED_COLUMNS[name]
               for name, used in (("vehicles", vehicles), ("users", users), ("locations", locations)) if used}
    found, faults = {}, []
    for name, required in wanted.items():
        try:
            found[name] = read_csv_dataset(
                spark, f"{input_root.rstrip('/')}/{name}", name, required=required,
                optional=RENTAL_OPTIONAL if name == "rental_transactions" else (),
            )
        except MissingColumnsError as fault:
            faults.append(fault)
    if len(faults) == 1:
        raise faults[0]
    if faults:
        raise MissingColumnsError("input", [f"{f.dataset}.{c}" for f in faults for c in f.missing])
    return RawInputs(found.pop("rental_transactions"), **found)


def stage_typed_rentals(spark: SparkSession, rentals: DataFrame) -> DataFrame:
    """Type the rentals once and stage them as Parquet in a fresh shared folder."""
    path = new_work_dir(spark, "typed-rentals")
    write_parquet(typed_rentals(rentals).select(*STAGED_COLUMNS), path, mode="errorifexists")
    return spark.read.parquet(path)


def write_metric_tables(typed: DataFrame, vehicles: DataFrame, users: DataFrame,
                        locations: DataFrame, output_root: str) -> None:
    """Write the three metric tables under ``output_root``, replacing earlier output."""
    root = output_root.rstrip("/")
    write_parquet(metrics.vehicle_location_metrics(typed, vehicles, locations),
                  f"{root}/vehicle_location_metrics")
    write_parquet(metrics.daily_metrics(typed, users), f"{root}/daily_metrics")
    write_parquet(metrics.user_metrics(typed, users), f"{root}/user_metrics")


def write_city_vehicle_metrics(typed: DataFrame, vehicles: DataFrame, locations: DataFrame,
                               path: str, replace: bool = False) -> None:
    """Write ``city_vehicle_metrics`` partitioned by city, one folder per city.

    Fails when output exists unless ``replace`` is set.
    """
    # The metric rows are few: one task, and so one file, for each city.
    write_parquet(metrics.city_vehicle_metrics(typed, vehicles, locations).repartition("city"), path,
                  mode="overwrite" if replace else "errorifexists", partition_by=("city",))


def read_city_vehicle_metrics(spark: SparkSession, path: str, city: str | None = None) -> DataFrame:
    """Read the city-partitioned output, optionally for one city only.

    The schema is given, so city folder names are always read as text, and
    the equality filter on the partition column prunes the listing to one
    folder.
    """
    df = spark.read.schema(CITY_VEHICLE_SCHEMA).parquet(path)
    if city is not None:
        df = df.where(F.col("city") == F.lit(city))
    return df.select(*CITY_VEHICLE_COLUMNS)


CITY_VEHICLE_COLUMNS = (
    "pickup_location", "city", "vehicle_type", "total_revenue", "total_transactions",
    "avg_transaction", "max_transaction", "min_transaction",
)
CITY_VEHICLE_SCHEMA = (
    "pickup_location INT, vehicle_type STRING, total_revenue DOUBLE, total_transactions BIGINT, "
    "avg_transaction DOUBLE, max_transaction DOUBLE, min_transaction DOUBLE, city STRING"
)


def vehicle_location_job(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Write ``vehicle_location_metrics`` from raw rentals, vehicles and locations.

    Returns the written table, read back.
    """
    raw = read_inputs(spark, input_root, VEHICLE_JOB_RENTAL_COLUMNS, vehicles=True, locations=True)
    vlm = metrics.vehicle_location_metrics(typed_rentals(raw.rentals), raw.vehicles, raw.locations)
    path = f"{output_root.rstrip('/')}/vehicle_location_metrics"
    with whole_header_checks(spark):
        write_parquet(vlm, path)
    return spark.read.parquet(path)


def user_transaction_job(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Write ``daily_metrics`` and ``user_metrics`` from raw rentals and users.

    Returns the user table, read back.
    """
    raw = read_inputs(spark, input_root, USER_JOB_RENTAL_COLUMNS, users=True)
    root = output_root.rstrip("/")
    with whole_header_checks(spark):
        typed = stage_typed_rentals(spark, raw.rentals)
        write_parquet(metrics.daily_metrics(typed, raw.users), f"{root}/daily_metrics")
        write_parquet(metrics.user_metrics(typed, raw.users), f"{root}/user_metrics")
    return spark.read.parquet(f"{root}/user_metrics")


def full_refresh(spark: SparkSession, input_root: str, output_root: str, results_root: str,
                 database: str = "car_rental_analytics", k: int = 5,
                 database_location: str | None = None) -> DataFrame:
    """Rebuild the three metric tables, register them, save the revenue summary.

    Steps: check every input; stage typed rentals; write the three tables
    (replacing earlier output); register them in ``database`` only after all
    writes succeeded; query the registered location table for the top ``k``
    locations by revenue and save that summary as headered CSV under
    ``results_root``. Returns the summary.
    """
    all_rental_columns = tuple(dict.fromkeys(VEHICLE_JOB_RENTAL_COLUMNS + USER_JOB_RENTAL_COLUMNS))
    raw = read_inputs(spark, input_root, all_rental_columns,
                      vehicles=True, users=True, locations=True)
    root = output_root.rstrip("/")
    with whole_header_checks(spark):
        typed = stage_typed_rentals(spark, raw.rentals)
        write_metric_tables(typed, raw.vehicles, raw.users, raw.locations, root)
    register_metric_tables(spark, root, database, database_location=database_location).collect()
    vlm_table = spark.table(f"{database}.{METRIC_TABLE_NAMES['vehicle_location_metrics']}")
    summary = reports.revenue_summary(vlm_table, k)
    write_csv(summary, f"{results_root.rstrip('/')}/revenue_summary")
    return summary.select(F.col("pickup_location").cast("int"), F.col("total_rev").cast("double"))
