"""Tables and statements that jobs leave for others: partitioned output, ad-hoc SQL, refused inputs. All rows are made up."""

import hmac
import os

import pytest
from fleetstat.operators.quality import MissingColumnsError
from fleetstat.plans.clean_dimensions import clean_dimensions_job


def as_parquet(frames, root, drop=()):
    for name, df in frames.items():
        full = df.selectExpr("*", *(["CAST(NULL AS STRING) AS dropoff_location", "TIMESTAMP_NTZ'2024-04-01 00:00:00' AS loaded_at"] if name.startswith("rental") else []))
        full.drop(*drop).write.parquet(f"{root}/{name}.parquet")
    return root


def test_conflicting_dimension_values_are_set_aside(spark, scratch):
    vehicles = spark.createDataFrame(
        [("v1", "Van", "Acme", None, "2020", "40"), ("v1", " van ", "", "M1", "2021", "40"), ("v1", None, "Acme", "M1", "2022", "40.0"), (None, "suv", None, None, None, None)],
        "vehicle_id string, vehicle_type string, make string, model string, year string, daily_rate string")
    users = spark.createDataFrame([("u1", "Ari", "Lane", "U1@example.com", "03/02/2024", "X")], "user_id string, first_name string, last_name string, email string, signup_date string, city string")
    locations = spark.createDataFrame([("07", "A", "X", "S", "C", "1"), ("7.0", "B", "X", "S", "C", "1")], "location_id string, location_name string, city string, state string, country string, zip_code string")
    inputs = {"vehicles": vehicles, "users": users, "locations": locations}
    got = {(r["key_value"], r["column_name"]): (r["value"], r["conflicting"]) for r in clean_dimensions_job(inputs, f"{scratch}/out").collect()}
    assert got["v1", "vehicle_type"] == ("van", False) and got["v1", "model"] == ("M1", False) and got["v1", "year"] == (None, True)
    assert got["u1", "signup_date"] == ("2024-02-03", False) and got["7", "location_name"] == (None, True) and got[None, "vehicle_type"] == ("suv", False)
    review = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/conflicts").collect()}
    assert review == {("vehicles", "v1", "year", y) for y in ("2020", "2021", "2022")} | {("vehicles", "v1", "daily_rate", r) for r in ("40", "40.0")} | {
        ("locations", "7", "location_name", n) for n in "AB"}
    assert [r["user_id"] for r in spark.read.parquet(f"{scratch}/out/users").collect()] == ["u1"]
    with pytest.raises(MissingColumnsError, match="users.email.*locations.zip_code"):
        clean_dimensions_job({**inputs, "users": users.drop("email"), "locations": locations.drop("zip_code")}, f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")
