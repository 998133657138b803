"""Every query with a SQL statement of its result must match DuckDB exactly.

The Spark plans aggregate below joins and round on exact integers; the SQL
statements join raw rows first, so agreement checks the rewrite. Both the
regular tables and the odd tables (NULLs, repeated rows, repeated keys) are
used.
"""

import pytest

from fleetstat import queries as q
from fleetstat.operators import quality_sql as qs
from fleetstat.plans import fleet_sql as fs
from fleetstat.plans import metrics_sql as ms
from fleetstat.plans import reports_sql as rs
from tests.conftest import data_root
from tests.support import assert_same_rows, duckdb_rows

CASES = {
    "prepare_rentals": (q.prepare_rentals, ms.PREPARE_RENTALS_SQL),
    "rentals_at_location": (q.rentals_at_location, ms.RENTALS_AT_LOCATION_SQL),
    "vehicle_location_metrics": (q.vehicle_location_metrics, ms.VEHICLE_LOCATION_METRICS_SQL),
    "location_metrics": (q.location_metrics, ms.LOCATION_METRICS_SQL),
    "daily_metrics": (q.daily_metrics, ms.DAILY_METRICS_SQL),
    "daily_metrics_rentals_only": (q.daily_metrics_rentals_only, ms.DAILY_METRICS_RENTALS_ONLY_SQL),
    "user_metrics": (q.user_metrics, ms.USER_METRICS_SQL),
    "rental_duration_days": (q.rental_duration_days, ms.RENTAL_DURATION_DAYS_SQL),
    "vehicle_usage_metrics": (q.vehicle_usage_metrics, ms.VEHICLE_USAGE_METRICS_SQL),
    "daily_location_revenue": (q.daily_location_revenue, ms.DAILY_LOCATION_REVENUE_SQL),
    "dropoff_flows": (q.dropoff_flows, ms.DROPOFF_FLOWS_SQL),
    "vehicle_type_duration": (q.vehicle_type_duration, ms.VEHICLE_TYPE_DURATION_SQL),
    "city_vehicle_metrics": (q.city_vehicle_metrics, ms.CITY_VEHICLE_METRICS_SQL),
    "matched_rentals": (q.matched_rentals, ms.MATCHED_RENTALS_SQL),
    "enriched_rentals": (q.enriched_rentals, ms.ENRICHED_RENTALS_SQL),
    "monthly_revenue": (q.monthly_revenue, ms.MONTHLY_REVENUE_SQL),
    "daily_metrics_as_of": (q.daily_metrics_as_of, ms.DAILY_METRICS_AS_OF_SQL),
    "restated_days": (q.restated_days, ms.RESTATED_DAYS_SQL),
    "hourly_completions": (q.hourly_completions, ms.HOURLY_COMPLETIONS_SQL),
    "top_locations_by_revenue": (q.top_locations_by_revenue, rs.TOP_LOCATIONS_BY_REVENUE_SQL),
    "revenue_summary": (q.revenue_summary, rs.REVENUE_SUMMARY_SQL),
    "top_vehicle_type_per_location": (q.top_vehicle_type_per_location, rs.TOP_VEHICLE_TYPE_PER_LOCATION_SQL),
    "vehicle_type_rank_per_location": (q.vehicle_type_rank_per_location, rs.VEHICLE_TYPE_RANK_PER_LOCATION_SQL),
    "most_active_users": (q.most_active_users, rs.MOST_ACTIVE_USERS_SQL),
    "top_spending_users": (q.top_spending_users, rs.TOP_SPENDING_USERS_SQL),
    "daily_trend": (q.daily_trend, rs.DAILY_TREND_SQL),
    "peak_revenue_day": (q.peak_revenue_day, rs.PEAK_REVENUE_DAY_SQL),
    "top_rental_hours": (q.top_rental_hours, rs.TOP_RENTAL_HOURS_SQL),
    "revenue_by_city": (q.revenue_by_city, rs.REVENUE_BY_CITY_SQL),
    "top_cities_by_revenue": (q.top_cities_by_revenue, rs.TOP_CITIES_BY_REVENUE_SQL),
    "revenue_by_state": (q.revenue_by_state, rs.REVENUE_BY_STATE_SQL),
    "revenue_by_vehicle_type": (q.revenue_by_vehicle_type, rs.REVENUE_BY_VEHICLE_TYPE_SQL),
    "most_rented_vehicle_type": (q.most_rented_vehicle_type, rs.MOST_RENTED_VEHICLE_TYPE_SQL),
    "most_rented_vehicle_type_by_rentals": (
        q.most_rented_vehicle_type_by_rentals, rs.MOST_RENTED_VEHICLE_TYPE_BY_RENTALS_SQL),
    "top_spenders_by_id": (q.top_spenders_by_id, rs.TOP_SPENDERS_BY_ID_SQL),
    "rental_value_checks": (q.rental_value_checks, qs.RENTAL_VALUE_CHECKS_SQL),
    "duplicate_dimension_keys": (q.duplicate_dimension_keys, qs.DUPLICATE_DIMENSION_KEYS_SQL),
    "repeated_rentals": (q.repeated_rentals, qs.REPEATED_RENTALS_SQL),
    "current_rentals": (q.current_rentals, qs.CURRENT_RENTALS_SQL),
    "vehicle_utilization": (q.vehicle_utilization, fs.VEHICLE_UTILIZATION_SQL),
    "location_imbalance": (q.location_imbalance, fs.LOCATION_IMBALANCE_SQL),
    "unrecorded_transfers": (q.unrecorded_transfers, fs.UNRECORDED_TRANSFERS_SQL),
    "list_price_comparison": (q.list_price_comparison, fs.LIST_PRICE_COMPARISON_SQL),
    "repeat_renters": (q.repeat_renters, fs.REPEAT_RENTERS_SQL),
    "renter_trips": (q.renter_trips, fs.RENTER_TRIPS_SQL),
    "renter_scores": (q.renter_scores, fs.RENTER_SCORES_SQL),
    "clean_rentals_job": (q.clean_rentals_job, fs.CLEAN_RENTALS_SQL),
    "audit_sample": (q.audit_sample, fs.AUDIT_SAMPLE_SQL),
    "revenue_subtotals": (q.revenue_subtotals, ms.REVENUE_SUBTOTALS_SQL),
    "fleet_peaks": (q.fleet_peaks, fs.FLEET_PEAKS_SQL),
    "earned_revenue": (q.earned_revenue, fs.EARNED_REVENUE_SQL),
    "clean_dimensions_job": (q.clean_dimensions_job, qs.CLEAN_DIMENSIONS_SQL),
    "maintenance_due": (q.maintenance_due, fs.MAINTENANCE_DUE_SQL),
    "fleet_drift": (q.fleet_drift, fs.FLEET_DRIFT_SQL),
    "demand_anomalies": (q.demand_anomalies, fs.DEMAND_ANOMALIES_SQL),
    "return_curve": (q.return_curve, fs.RETURN_CURVE_SQL),
    "duplicate_renters": (q.duplicate_renters, fs.DUPLICATE_RENTERS_SQL),
    "late_landing_report": (q.late_landing_report, fs.LATE_LANDING_REPORT_SQL),
}

ORDERED = {"daily_trend", "monthly_revenue"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    root = data_root(scale)
    df = fn(spark, root)
    _, expected = duckdb_rows(root, sql)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
