"""Reading the raw rental tables stored as Parquet.

A table root holds one Parquet dataset per raw table, named
``<table>.parquet``. Nothing is read eagerly: Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("rental_transactions", "vehicles", "users", "locations")

# Schemas of the raw exports: every column is text except the landing time.
RAW_SCHEMAS = {
    "rental_transactions": (
        "transaction_id STRING, user_id STRING, vehicle_id STRING, pickup_location STRING, "
        "dropoff_location STRING, rental_start_time STRING, rental_end_time STRING, "
        "total_amount STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "vehicles": (
        "vehicle_id STRING, vehicle_type STRING, make STRING, model STRING, year STRING, "
        "daily_rate STRING"
    ),
    "users": (
        "user_id STRING, first_name STRING, last_name STRING, email STRING, "
        "signup_date STRING, city STRING"
    ),
    "locations": (
        "location_id STRING, location_name STRING, city STRING, state STRING, "
        "country STRING, zip_code STRING"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from ``root``.

    The four raw tables are read with their declared schema, which spares
    the driver a footer read per query; other tables use the files' schema.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def file_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """The column names stored in a table's files (its header)."""
    return spark.read.parquet(table_path(root, name)).columns


def rentals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rental_transactions")


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicles")


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")
