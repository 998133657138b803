"""Naming metric tables in the Spark catalog.

Metric folders are registered as external Parquet tables so SQL reports can
read them by name. Registration drops and recreates the table, which picks
up schema changes, recovers partitions of partitioned folders and clears any
cached file listing, so a table never serves stale rows after its folder
was overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog names of the three metric tables, by metric folder name.
METRIC_TABLE_NAMES = {
    "vehicle_location_metrics": "vlm_vehicle_location_metrics",
    "daily_metrics": "daily_daily_metrics",
    "user_metrics": "user_user_metrics",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when absent (at ``location`` if given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def register_parquet_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """(Re)register the Parquet folder ``path`` as ``database.name``."""
    qualified = f"{_quote(database)}.{_quote(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
        spark.catalog.recoverPartitions(f"{database}.{name}")
    spark.catalog.refreshTable(f"{database}.{name}")
    return f"{database}.{name}"


def register_metric_tables(spark: SparkSession, metrics_root: str, database: str,
                           names: Mapping[str, str] = METRIC_TABLE_NAMES,
                           database_location: str | None = None) -> DataFrame:
    """Register the metric folders under ``metrics_root``; return row counts.

    Returns (table_name, row_count), the count being what a query of the
    freshly registered table returns.
    """
    ensure_database(spark, database, database_location)
    counts = None
    for folder, table in names.items():
        qualified = register_parquet_table(spark, database, table, f"{metrics_root}/{folder}")
        one = spark.table(qualified).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def adhoc_sql(spark: SparkSession, text: str, database: str) -> DataFrame:
    """Run a caller's SQL with ``database`` as the current database.

    The statement is analysed while the database is current; the previous
    current database is restored afterwards.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(previous)
