"""Values that must keep their digits, and inputs that must be refused. All rows are made up."""

import datetime as dt
import os

import pytest

from fleetstat.operators.prepare import typed_rentals
from fleetstat.operators.quality import MissingColumnsError
from fleetstat.plans import jobs, metrics, reports

COLUMNS = ("transaction_id", "user_id", "vehicle_id", "pickup_location", "dropoff_location",
           "rental_start_time", "rental_end_time", "total_amount")


def raw(spark, amounts, end="2024-01-01 01:00:00"):
    rows = [(f"T{i}", "U1", "V1", "7", "8", "2024-01-01 00:00:00", end, a) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def write_csv(folder, header, *rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{len(os.listdir(folder))}.csv", "w") as file:
        file.write("\n".join([header, *rows]) + "\n")


def test_amounts_keep_all_digits(spark):
    typed = typed_rentals(raw(spark, ["1234567890123.5", "0.1234567891", "NaN", "12,50"]))
    assert [r[0] for r in typed.select("total_amount").collect()] == [1234567890123.5, 0.1234567891, None, None]


def test_time_with_a_line_feed_is_refused(spark):
    assert typed_rentals(raw(spark, ["1"], "2024-01-01 01:00:00\n")).first()["rental_end"] is None


def test_city_average_is_not_rounded(spark):
    vehicles = spark.createDataFrame([("V1", "suv")], "vehicle_id string, vehicle_type string")
    locations = spark.createDataFrame(
        [("7", "North", "Bonn", "NW", "DE", "01234")],
        "location_id string, location_name string, city string, state string, country string, zip_code string")
    got = metrics.city_vehicle_metrics(typed_rentals(raw(spark, ["985.6", "0", "0"])), vehicles, locations)
    assert got.first()["avg_transaction"] == 985.6 / 3


def test_user_job_needs_only_its_own_columns(spark, scratch):
    write_csv(f"{scratch}/in/rental_transactions", "user_id,rental_start_time,rental_end_time,total_amount",
              "U1,2024-01-01 00:00:00,2024-01-01 02:00:00,10.50")
    write_csv(f"{scratch}/in/users", "user_id,first_name,last_name,email", "U1,Ada,Example,ada@example.com")
    row = jobs.user_transaction_job(spark, f"{scratch}/in", f"{scratch}/out").first()
    assert (row["user_id"], row["total_spent"]) == ("U1", 10.5)


def test_missing_columns_of_all_inputs_are_named_at_once(spark, scratch):
    write_csv(f"{scratch}/rental_transactions", "user_id,rental_start_time,rental_end_time", "U1,x,y")
    write_csv(f"{scratch}/users", "user_id,first_name,last_name", "U1,Ada,Example")
    with pytest.raises(MissingColumnsError, match="total_amount.*users.email"):
        jobs.user_transaction_job(spark, scratch, f"{scratch}/out")


def dimensions(spark):
    vehicles = spark.createDataFrame([("V1", "suv")], "vehicle_id string, vehicle_type string")
    users = spark.createDataFrame([("U1", "Ada", "Example", "ada@example.com")], "user_id string, first_name string, last_name string, email string")
    locations = spark.createDataFrame(
        [("7", "North", "Bonn", "NW", "DE", "01234")],
        "location_id string, location_name string, city string, state string, country string, zip_code string")
    return vehicles, users, locations


@pytest.mark.parametrize("amounts, total, mean", [
    (["90000000000000000", "90000000000000000"], 1.8e17, 9e16),
    (["999999999999999999", "999999999999999999", "5"], 2000000000000000003.0, 666666666666666667.67),
    (["123456789012345678", "5"], 123456789012345683.0, 61728394506172841.5),
    (["-0.005", "-0.005"], -0.01, -0.01),
])
def test_large_amounts_count_in_every_table(spark, amounts, total, mean):
    vehicles, users, locations = dimensions(spark)
    typed = typed_rentals(raw(spark, amounts))
    by_vehicle = metrics.vehicle_location_metrics(typed, vehicles, locations).first()
    by_user = metrics.user_metrics(typed, users).first()
    by_place = metrics.location_metrics(typed, locations).first()
    assert [by_vehicle["total_revenue"], by_user["total_spent"], by_place["total_revenue"]] == [total] * 3
    assert [by_vehicle["avg_transaction"], by_user["avg_transaction_value"], by_place["avg_transaction"]] == [mean] * 3
    assert metrics.daily_metrics(typed, users).first()["daily_revenue"] == total
    assert metrics.daily_metrics(typed, users.union(users)).first()["daily_revenue"] == 2 * total
    assert metrics.city_vehicle_metrics(typed, vehicles, locations).first()["total_revenue"] == total
    assert reports.revenue_by_city(metrics.vehicle_location_metrics(typed, vehicles, locations)).first()[1] == total


def test_an_amount_counts_everywhere_or_nowhere(spark):
    """Nineteen digits before the point are more than any sum takes, so such a text is no amount."""
    from fleetstat.operators.quality import rental_value_checks

    vehicles, users, locations = dimensions(spark)
    rows = raw(spark, ["123456789012345678", "1234567890123456789", "x", None])
    assert [r["total_amount"] for r in typed_rentals(rows).collect()] == [123456789012345678.0, None, None, None]
    checks = {r["check_name"]: r["failing_rows"] for r in rental_value_checks(rows, vehicles, users, locations).collect()}
    assert checks["amount_unparseable"] == 2


def test_weights_keep_all_places(spark):
    from fleetstat.functions.measures import weighted_amount

    row = spark.sql("SELECT CAST('-12345678901234567.1234567891' AS DECIMAL(38,10)) AS a, 3 AS w").select(weighted_amount("a", "w"))
    assert str(row.first()[0]) == "-37037036703703701.3703703673"
