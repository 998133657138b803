"""Named queries over a folder of raw tables.

Each function takes ``(spark, root)``, where ``root`` holds the raw tables
as ``<table>.parquet`` (rental_transactions, vehicles, users, locations),
and returns a lazy DataFrame. Parameters with defaults can be overridden by
keyword.
"""

from __future__ import annotations

import datetime as dt
import secrets
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.operators import approx, quality
from fleetstat.operators.prepare import prepare_rentals as _prepare
from fleetstat.operators.prepare import typed_current_rentals, typed_rentals
from fleetstat.plans import accounts, audit, demand, fleet, history, metrics, renters, reports
from fleetstat.plans.jobs import stage_typed_rentals, write_metric_tables
from fleetstat.session import checkpointed, new_work_dir
from fleetstat.sources import tables


def _typed(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return typed_rentals(tables.rentals(spark, root), keep)


def _vlm(spark: SparkSession, root: str) -> DataFrame:
    return metrics.vehicle_location_metrics(
        _typed(spark, root), tables.vehicles(spark, root), tables.locations(spark, root)
    )


def _users_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.user_metrics(_typed(spark, root), tables.users(spark, root))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_metrics(_typed(spark, root), tables.users(spark, root))


# Typing and metric tables ---------------------------------------------------

def prepare_rentals(spark: SparkSession, root: str) -> DataFrame:
    return _prepare(tables.rentals(spark, root))


def vehicle_location_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _vlm(spark, root)


def location_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.location_metrics(_typed(spark, root), tables.locations(spark, root))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _daily(spark, root)


def daily_metrics_rentals_only(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_metrics(_typed(spark, root))


def user_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _users_metrics(spark, root)


def vehicle_type_duration(spark: SparkSession, root: str) -> DataFrame:
    return metrics.vehicle_type_duration(_typed(spark, root), tables.vehicles(spark, root))


def rental_duration_days(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rental_duration_days(_typed(spark, root))


def vehicle_usage_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.vehicle_usage_metrics(_typed(spark, root))


def daily_location_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_location_revenue(_typed(spark, root))


def dropoff_flows(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dropoff_flows(_typed(spark, root, keep=("dropoff_location",)))


def enriched_rentals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.enriched_rentals(
        _typed(spark, root), tables.vehicles(spark, root), tables.users(spark, root),
        tables.locations(spark, root),
    )


def matched_rentals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.matched_rentals(
        _typed(spark, root), tables.vehicles(spark, root), tables.locations(spark, root)
    )


def city_vehicle_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.city_vehicle_metrics(
        _typed(spark, root), tables.vehicles(spark, root), tables.locations(spark, root)
    )


def rentals_at_location(spark: SparkSession, root: str, location: int = 1) -> DataFrame:
    return _prepare(tables.rentals(spark, root)).where(F.col("pickup_location") == location)


# Reports --------------------------------------------------------------------

def top_locations_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_locations_by_revenue(_vlm(spark, root), k)


def top_vehicle_type_per_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_vehicle_type_per_location(_vlm(spark, root))


def vehicle_type_rank_per_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.vehicle_type_rank_per_location(_vlm(spark, root))


def most_active_users(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.most_active_users(_users_metrics(spark, root), k)


def top_spending_users(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_spending_users(_users_metrics(spark, root), k)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trend(_daily(spark, root))


def peak_revenue_day(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return reports.peak_revenue_day(_daily(spark, root), k)


def top_rental_hours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_rental_hours(_vlm(spark, root), k)


def revenue_summary(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.revenue_summary(_vlm(spark, root), k)


def top_cities_by_revenue(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_cities_by_revenue(_vlm(spark, root), k)


def most_rented_vehicle_type(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return reports.most_rented_vehicle_type(_vlm(spark, root), k, by="locations")


def most_rented_vehicle_type_by_rentals(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return reports.most_rented_vehicle_type(_vlm(spark, root), k, by="rentals")


def top_spenders_by_id(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_spenders_by_id(_users_metrics(spark, root), k)


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_city(_vlm(spark, root))


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_state(_vlm(spark, root))


def revenue_by_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_vehicle_type(_vlm(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_revenue(_typed(spark, root), tables.users(spark, root))


# Data quality ---------------------------------------------------------------

def rental_value_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.rental_value_checks(
        tables.rentals(spark, root), tables.vehicles(spark, root), tables.users(spark, root),
        tables.locations(spark, root),
    )


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    headers = {name: tables.file_columns(spark, root, name) for name in tables.RAW_TABLES}
    return quality.required_column_report(spark, headers)


def duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_dimension_keys(
        tables.vehicles(spark, root), tables.users(spark, root), tables.locations(spark, root)
    )


def repeated_rentals(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rentals(tables.rentals(spark, root))


def current_rentals(spark: SparkSession, root: str) -> DataFrame:
    from fleetstat.operators.versions import current_versions

    return current_versions(tables.rentals(spark, root))


def metric_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.metric_reconciliation(
        _typed(spark, root), tables.vehicles(spark, root), tables.users(spark, root),
        tables.locations(spark, root),
    )


# History ----------------------------------------------------------------------

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def daily_metrics_as_of(spark: SparkSession, root: str,
                        cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return history.daily_metrics_as_of(
        _typed(spark, root, keep=("loaded_at",)), tables.users(spark, root), cutoff
    )


def restated_days(spark: SparkSession, root: str,
                  cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return history.restated_days(
        _typed(spark, root, keep=("loaded_at",)), tables.users(spark, root), cutoff
    )


def late_landing_report(spark: SparkSession, root: str,
                        lateness: dt.timedelta = dt.timedelta(hours=48)) -> DataFrame:
    return history.late_landing_report(_typed(spark, root, keep=("loaded_at",)), lateness)


# Fleet and renters --------------------------------------------------------------

def _current(spark: SparkSession, root: str) -> DataFrame:
    return typed_current_rentals(tables.rentals(spark, root))


def vehicle_utilization(spark: SparkSession, root: str) -> DataFrame:
    return fleet.vehicle_utilization(_current(spark, root), tables.vehicles(spark, root))


def location_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return fleet.location_imbalance(_current(spark, root))


def maintenance_due(spark: SparkSession, root: str, as_of: dt.datetime | None = None, idle_hours: float = 24) -> DataFrame:
    return fleet.maintenance_due(_current(spark, root), tables.vehicles(spark, root), as_of, idle_hours)


def fleet_drift(spark: SparkSession, root: str, rounds: int = 50) -> DataFrame:
    return fleet.fleet_drift(_current(spark, root), rounds)


def demand_anomalies(spark: SparkSession, root: str, window: int = 28, factor: float = 5.0) -> DataFrame:
    return demand.demand_anomalies(_current(spark, root), window, factor)


def return_curve(spark: SparkSession, root: str) -> DataFrame:
    return renters.return_curve(_current(spark, root))


def duplicate_renters(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    return accounts.duplicate_renters(tables.users(spark, root), max_edits)


def audit_sample(spark: SparkSession, root: str, interval: Decimal = Decimal(10000), first: Decimal = Decimal(5000)) -> DataFrame:
    return audit.audit_sample(_current(spark, root), interval, first)


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_subtotals(_typed(spark, root), tables.locations(spark, root))


def rolling_active_renters(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    return approx.rolling_active_renters(checkpointed(approx.daily_renter_sketches(_typed(spark, root))), days)


def fleet_peaks(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_peaks(_current(spark, root), tables.vehicles(spark, root))


def earned_revenue(spark: SparkSession, root: str) -> DataFrame:
    return fleet.earned_revenue(_current(spark, root))


def unrecorded_transfers(spark: SparkSession, root: str) -> DataFrame:
    return fleet.unrecorded_transfers(_current(spark, root))


def list_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    return fleet.list_price_comparison(_typed(spark, root), tables.vehicles(spark, root))


def repeat_renters(spark: SparkSession, root: str) -> DataFrame:
    return renters.repeat_renters(_current(spark, root), tables.users(spark, root))


def renter_trips(spark: SparkSession, root: str) -> DataFrame:
    return renters.renter_trips(_current(spark, root))


def renter_scores(spark: SparkSession, root: str) -> DataFrame:
    return renters.renter_scores(_current(spark, root))


# Approximate ------------------------------------------------------------------

def approx_unique_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_vehicles(_typed(spark, root), tables.vehicles(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles(_typed(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(_typed(spark, root))


# Outputs, catalog and ad-hoc SQL ---------------------------------------------

ANALYTICS_DATABASE = "car_rental_analytics"


def _published_metrics(spark: SparkSession, root: str) -> str:
    """Write the three metric tables to a fresh shared folder; return it."""
    out = new_work_dir(spark, "processed")
    write_metric_tables(stage_typed_rentals(spark, tables.rentals(spark, root)), tables.vehicles(spark, root),
                        tables.users(spark, root), tables.locations(spark, root), out)
    return out


def register_metric_tables(spark: SparkSession, root: str,
                           database: str = ANALYTICS_DATABASE) -> DataFrame:
    from fleetstat.sources.catalog import register_metric_tables as register

    out = _published_metrics(spark, root)
    return register(spark, out, database, database_location=f"{out}/catalog")


DEFAULT_ADHOC_SQL = """
SELECT city, SUM(total_revenue) AS revenue
FROM vlm_vehicle_location_metrics
GROUP BY city
ORDER BY revenue DESC
LIMIT 5
"""


def adhoc_sql(spark: SparkSession, root: str, text: str = DEFAULT_ADHOC_SQL,
              database: str = ANALYTICS_DATABASE) -> DataFrame:
    from fleetstat.sources.catalog import adhoc_sql as run_sql

    register_metric_tables(spark, root, database).collect()
    return run_sql(spark, text, database)


def clean_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    from fleetstat.plans.cleaning import clean_rentals_job as clean

    # The files' own columns, so that a missing one is found and not read as NULLs.
    raw = [spark.read.parquet(tables.table_path(root, name)) for name in tables.RAW_TABLES]
    return clean(*raw, new_work_dir(spark, "clean-rentals"))


def clean_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    from fleetstat.plans.clean_dimensions import DATASETS
    from fleetstat.plans.clean_dimensions import clean_dimensions_job as clean

    return clean({d: spark.read.parquet(tables.table_path(root, d)) for d in DATASETS}, new_work_dir(spark, "clean-dimensions"))


def share_rentals_job(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Without a secret a new one is drawn, so that no later copy can be linked to this one."""
    from fleetstat.plans.sharing import share_rentals

    return share_rentals(_current(spark, root), secret or secrets.token_bytes(32), new_work_dir(spark, "shared-rentals"))


def city_partition_lookup(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    from fleetstat.functions.parse import location_id
    from fleetstat.plans.jobs import read_city_vehicle_metrics, write_city_vehicle_metrics

    path = f"{new_work_dir(spark, 'city-metrics')}/city_vehicle_metrics"
    write_city_vehicle_metrics(_typed(spark, root), tables.vehicles(spark, root),
                               tables.locations(spark, root), path)
    if city is None:
        row = (
            tables.locations(spark, root)
            .where(location_id("location_id") == 1)
            .agg(F.min("city").alias("city"))
            .first()
        )
        city = row["city"]
    if city is None:
        return read_city_vehicle_metrics(spark, path).limit(0)
    return read_city_vehicle_metrics(spark, path, city)


def incremental_daily_refresh(spark: SparkSession, root: str,
                              cutoff: dt.datetime = DEFAULT_CUTOFF, batch_days: int = 90) -> DataFrame:
    return history.replay_daily_refresh(
        spark, _typed(spark, root, keep=("loaded_at",)), tables.users(spark, root),
        new_work_dir(spark, "daily-refresh"), cutoff, batch_days,
    )


# Forecast ---------------------------------------------------------------------

def daily_demand_forecast(spark: SparkSession, root: str, horizon_days: int = 7,
                          history_weeks: int = 8) -> DataFrame:
    from fleetstat.plans.forecast import daily_demand_forecast as forecast

    return forecast(_typed(spark, root), tables.locations(spark, root), horizon_days, history_weeks)


def hourly_completions(spark: SparkSession, root: str, lateness_hours: int = 48) -> DataFrame:
    return metrics.hourly_completions(_typed(spark, root, keep=("loaded_at",)), lateness_hours)
