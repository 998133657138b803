"""Physical plans have the intended shape at any scale."""

from fleetstat import queries as q
from tests.conftest import data_root

ROOT_SCALE = "sf0.001"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_any_metric_plan(spark):
    root = data_root(ROOT_SCALE)
    for fn in (q.vehicle_location_metrics, q.user_metrics, q.daily_metrics, q.location_metrics,
               q.rental_value_checks, q.current_rentals, q.enriched_rentals):
        plan = _plan(fn(spark, root))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_take_ordered(spark):
    plan = _plan(q.most_active_users(spark, data_root(ROOT_SCALE)))
    assert "TakeOrderedAndProject" in plan


def test_best_type_per_location_limits_window_groups(spark):
    df = q.top_vehicle_type_per_location(spark, data_root(ROOT_SCALE))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_distinct_vehicles_need_no_expand(spark):
    df = q.vehicle_location_metrics(spark, data_root(ROOT_SCALE))
    df.collect()
    plan = _plan(df)
    assert "Expand" not in plan


def test_subtotals_repeat_rows_per_site_not_per_vehicle(spark):
    df = q.revenue_subtotals(spark, data_root(ROOT_SCALE))
    expands = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert len(expands) == 1 and "vehicle_id" not in expands[0]


def test_scan_reads_only_needed_columns(spark):
    df = q.daily_metrics_rentals_only(spark, data_root(ROOT_SCALE))
    df.collect()
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "total_amount" in scan and "vehicle_id" not in scan and "user_id" not in scan


def test_daily_tables_scan_rentals_once(spark):
    for fn in (q.daily_metrics, q.restated_days):
        scans = [line for line in _plan(fn(spark, data_root(ROOT_SCALE))).splitlines() if "rental_start_time" in line and "FileScan" in line]
        assert len(scans) == 1
