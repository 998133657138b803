"""Where one trip ends and the next begins."""

from fleetstat.plans.renters import renter_trips

RENTALS = "user_id string, start_epoch long, duration_seconds long, rental_start timestamp, rental_end timestamp, amount decimal(28,10)"


def test_a_full_day_ends_a_trip(spark):
    day, hour = 86400, 3600
    starts = {
        "just before a day": [0, hour + day - 1],
        "a full day": [0, hour + day],
        "repeated": [0, 0],
        None: [0],
    }
    rows = [(user, start, hour, None, None, None) for user, found in starts.items() for start in found]
    rows.append(("no duration", 0, 0, None, None, None))
    trips = renter_trips(spark.createDataFrame(rows, RENTALS)).collect()
    assert sorted((r["user_id"], r["rentals"]) for r in trips) == [
        ("a full day", 1), ("a full day", 1), ("just before a day", 2), ("repeated", 2)]
