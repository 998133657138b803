"""The batch jobs on hand-written edge cases, with expected values worked out by hand."""

import datetime as dt
import os

import pytest

from fleetstat.operators.quality import MissingColumnsError
from fleetstat.plans import jobs, reports
from tests import fixtures
from tests.support import assert_same_rows


def _dates(rows):
    return [tuple(dt.date.fromisoformat(v) if i == 0 and v else v for i, v in enumerate(r)) for r in rows]


def test_vehicle_location_job(spark, scratch):
    root = fixtures.write_raw_csv(os.path.join(scratch, "raw"))
    out = jobs.vehicle_location_job(spark, root, os.path.join(scratch, "out"))
    assert out.columns[:5] == ["pickup_location", "location_name", "city", "state", "vehicle_type"]
    assert_same_rows([tuple(r) for r in out.collect()], fixtures.EXPECTED_VEHICLE_LOCATION)
    top = reports.top_locations_by_revenue(out, 5).collect()
    assert [(r.pickup_location, r.total_revenue) for r in top] == [
        (1, 149.51), (2, 120.00), (7, 25.50), (None, 10.00)]
    best = {r.pickup_location: r.vehicle_type
            for r in reports.top_vehicle_type_per_location(out).collect()}
    assert best[2] == "van"  # NULL type loses the tie
    assert reports.most_rented_vehicle_type(out).first().vehicle_type == "van"
    assert reports.most_rented_vehicle_type(out, by="rentals").first().vehicle_type == "sedan"


def test_user_transaction_job(spark, scratch):
    root = fixtures.write_raw_csv(os.path.join(scratch, "raw"))
    out_root = os.path.join(scratch, "out")
    users = jobs.user_transaction_job(spark, root, out_root)
    assert_same_rows([tuple(r) for r in users.collect()], fixtures.EXPECTED_USERS)
    daily = spark.read.parquet(os.path.join(out_root, "daily_metrics"))
    assert_same_rows([tuple(r) for r in daily.collect()], _dates(fixtures.EXPECTED_DAILY))
    peak = reports.peak_revenue_day(daily).first()
    assert peak.rental_date == dt.date(2024, 3, 10)
    trend = [r.rental_date for r in reports.daily_trend(daily).collect()]
    assert trend[-1] is None and trend[:-1] == sorted(trend[:-1])


def test_repeated_user_row_multiplies_rentals(spark, scratch):
    users = fixtures.USERS_CSV + "u1,Ari,Lane,u1@example.com\n"
    root = fixtures.write_raw_csv(os.path.join(scratch, "raw"), {"users": users})
    out_root = os.path.join(scratch, "out")
    um = {r.user_id: r for r in jobs.user_transaction_job(spark, root, out_root).collect()}
    assert um["u1"].total_transactions == 4 and um["u1"].total_spent == 219.02
    daily = {r.rental_date: r for r in spark.read.parquet(os.path.join(out_root, "daily_metrics")).collect()}
    assert daily[dt.date(2024, 3, 1)].daily_transaction_count == 4
    assert daily[dt.date(2024, 3, 1)].daily_revenue == pytest.approx(219.02)


def test_repeated_location_row_repeats_metric_rows(spark, scratch):
    locations = fixtures.LOCATIONS_CSV + "1,Harbor,Alton,AA\n"
    root = fixtures.write_raw_csv(os.path.join(scratch, "raw"), {"locations": locations})
    out = jobs.vehicle_location_job(spark, root, os.path.join(scratch, "out"))
    assert out.where("pickup_location = 1").count() == 4
    top = reports.top_locations_by_revenue(out, 1).first()
    assert (top.pickup_location, top.total_revenue) == (1, 299.02)


def test_missing_column_fails_before_writing(spark, scratch):
    locations = "location_id,city,state\n1,Alton,AA\n"
    root = fixtures.write_raw_csv(os.path.join(scratch, "raw"), {"locations": locations})
    out_root = os.path.join(scratch, "out")
    with pytest.raises(MissingColumnsError, match="location_name"):
        jobs.vehicle_location_job(spark, root, out_root)
    assert not os.path.exists(out_root)


def test_files_with_different_headers_fail(spark, scratch):
    root = fixtures.write_raw_csv(
        os.path.join(scratch, "raw"),
        extra_files={"rental_transactions/part-1.csv": (
            "user_id,transaction_id,vehicle_id,pickup_location,rental_start_time,rental_end_time,total_amount\n"
            "u1,t9,v1,1,2024-03-01 08:00:00,2024-03-01 09:00:00,5.00\n")},
    )
    with pytest.raises(Exception, match="(?i)header|schema"):
        jobs.vehicle_location_job(spark, root, os.path.join(scratch, "out"))


def test_header_only_rentals_give_empty_tables(spark, scratch):
    header = fixtures.RENTALS_CSV.splitlines()[0] + "\n"
    root = fixtures.write_raw_csv(os.path.join(scratch, "raw"), {"rental_transactions": header})
    out_root = os.path.join(scratch, "out")
    vlm = jobs.vehicle_location_job(spark, root, out_root)
    users = jobs.user_transaction_job(spark, root, out_root)
    assert vlm.count() == 0 and users.count() == 0
    assert len(vlm.columns) == 13 and len(users.columns) == 10
    assert dict(users.dtypes)["total_spent"] == "double"


def test_rerun_replaces_output(spark, scratch):
    out_root = os.path.join(scratch, "out")
    root1 = fixtures.write_raw_csv(os.path.join(scratch, "raw1"))
    jobs.vehicle_location_job(spark, root1, out_root)
    one_row = fixtures.RENTALS_CSV.splitlines()[0] + "\n" + fixtures.RENTALS_CSV.splitlines()[1] + "\n"
    root2 = fixtures.write_raw_csv(os.path.join(scratch, "raw2"), {"rental_transactions": one_row})
    out = jobs.vehicle_location_job(spark, root2, out_root)
    assert [tuple(r)[:7] for r in out.collect()] == [(1, "Harbor", "Alton", "AA", "sedan", 100.0, 1)]


def test_full_refresh_twice_serves_new_data(spark, scratch):
    out_root = os.path.join(scratch, "out")
    results = os.path.join(scratch, "results")
    catalog = os.path.join(scratch, "catalog")
    root1 = fixtures.write_raw_csv(os.path.join(scratch, "raw1"))
    first = jobs.full_refresh(spark, root1, out_root, results, "golden_db", database_location=catalog)
    assert [(r.pickup_location, r.total_rev) for r in first.collect()] == [
        (1, 149.51), (2, 120.00), (7, 25.50), (None, 10.00)]
    one_row = fixtures.RENTALS_CSV.splitlines()[0] + "\n" + fixtures.RENTALS_CSV.splitlines()[5] + "\n"
    root2 = fixtures.write_raw_csv(os.path.join(scratch, "raw2"), {"rental_transactions": one_row})
    second = jobs.full_refresh(spark, root2, out_root, results, "golden_db", database_location=catalog)
    assert [(r.pickup_location, r.total_rev) for r in second.collect()] == [(2, 60.00)]
    assert spark.table("golden_db.user_user_metrics").count() == 1
    saved = spark.read.option("header", True).csv(os.path.join(results, "revenue_summary")).collect()
    assert [(r.pickup_location, r.total_rev) for r in saved] == [("2", "60")]
