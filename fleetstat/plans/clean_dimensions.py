"""Trusted vehicle, renter and location tables with one row per id.

Repeated ids multiply rentals in joins. Here all rows of an id are merged column by column: a value that its rows
agree on stays, NULLs beside it don't matter, and differing values are set aside for review.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.functions.parse import either_date, location_id
from fleetstat.operators.quality import MissingColumnsError, missing_columns
from fleetstat.sources.sinks import write_parquet

#: The id of each dataset and the columns that describe it.
DATASETS = {
    "vehicles": ("vehicle_id", ("vehicle_type", "make", "model", "year", "daily_rate")),
    "users": ("user_id", ("first_name", "last_name", "email", "signup_date", "city")),
    "locations": ("location_id", ("location_name", "city", "state", "country", "zip_code")),
}
LONG_COLUMNS = ("dataset", "key_value", "column_name", "value", "conflicting")


def _clean(column: str) -> Column:
    """A column's text without surrounding white space, in its one spelling; NULL if nothing is left."""
    text = F.nullif(F.regexp_replace(column, r"^\s+|\s+$", ""), F.lit(""))
    if column in ("vehicle_type", "email"):
        return F.lower(text)
    return either_date(text).cast("string") if column == "signup_date" else text


def _cleaned(rows: DataFrame, dataset: str) -> DataFrame:
    key, columns = DATASETS[dataset]
    id_text = F.coalesce(location_id(key).cast("string"), F.col(key)) if dataset == "locations" else F.col(key)
    return rows.select(id_text.alias(key), *[_clean(c).alias(c) for c in columns])


def merged_rows(rows: DataFrame, dataset: str) -> DataFrame:
    """One row per id: its agreed values, and in ``conflicts`` the names of the columns its rows differ in.

    Only the least and the greatest value of each column are kept on the way, so an id with very many rows costs
    no more than others.
    """
    key, columns = DATASETS[dataset]
    ends = _cleaned(rows, dataset).groupBy(key).agg(*[f(c).alias(f"{c}_{n}") for c in columns for n, f in (("low", F.min), ("high", F.max))])
    differ = {c: F.col(f"{c}_low") != F.col(f"{c}_high") for c in columns}
    conflicts = F.filter(F.array(*[F.when(d, c) for c, d in differ.items()]), lambda c: c.isNotNull())
    return ends.select(key, *[F.when(~d, F.col(f"{c}_low")).alias(c) for c, d in differ.items()], conflicts.alias("conflicts"))


def conflicting_values(rows: DataFrame, merged: DataFrame, dataset: str) -> DataFrame:
    """(dataset, key_value, column_name, value): every known version of each value that an id's rows differ in."""
    key, columns = DATASETS[dataset]
    doubtful = merged.where(F.size("conflicts") > 0).select(F.col(key).alias("key_value"), "conflicts")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    versions = _cleaned(rows, dataset).join(doubtful, F.col(key).eqNullSafe(F.col("key_value"))).select(
        F.lit(dataset).alias("dataset"), "key_value", "conflicts", F.inline(values))
    return versions.where(F.array_contains("conflicts", F.col("column_name")) & F.col("value").isNotNull()).drop("conflicts").distinct()


def clean_dimensions_job(inputs: Mapping[str, DataFrame], output_root: str) -> DataFrame:
    """Write one trusted table per dataset and the ``conflicts`` table, replacing earlier output; return the tables in long form.

    Fails before it writes anything when an input lacks a column, naming all that are missing.
    """
    missing = {d: missing_columns(inputs[d].columns, (key, *columns)) for d, (key, columns) in DATASETS.items()}
    if any(missing.values()):
        raise MissingColumnsError("dimensions", [f"{d}.{c}" for d, names in missing.items() for c in names])
    root = output_root.rstrip("/")
    spark = next(iter(inputs.values())).sparkSession
    for dataset in DATASETS:
        write_parquet(merged_rows(inputs[dataset], dataset), f"{root}/{dataset}")
    conflicts = [conflicting_values(inputs[d], spark.read.parquet(f"{root}/{d}"), d) for d in DATASETS]
    write_parquet(reduce(DataFrame.unionByName, conflicts), f"{root}/conflicts")
    return read_clean_dimensions(spark, root)


def read_clean_dimensions(spark: SparkSession, output_root: str) -> DataFrame:
    """The trusted tables as one row per dataset, id and column."""
    parts = []
    for dataset, (key, columns) in DATASETS.items():
        values = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.array_contains("conflicts", c).alias("conflicting")) for c in columns
        ])
        table = spark.read.parquet(f"{output_root.rstrip('/')}/{dataset}")
        parts.append(table.select(F.lit(dataset).alias("dataset"), F.col(key).alias("key_value"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts).select(*LONG_COLUMNS)
