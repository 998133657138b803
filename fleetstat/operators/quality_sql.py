"""Plain SQL statements of the data-quality queries (DuckDB, raw tables as views)."""

from fleetstat.plans.metrics_sql import TYPED_RENTALS_CTE

RENTAL_VALUE_CHECKS_SQL = "WITH " + TYPED_RENTALS_CTE + r"""
, raw AS (
  SELECT r.*, t.amount, t.rental_start, t.rental_end, t.pickup_location AS pid, t.secs
  FROM (SELECT row_number() OVER () AS rid, * FROM rental_transactions) r
  JOIN (SELECT row_number() OVER () AS rid, * FROM typed) t USING (rid)
),
known_loc AS (SELECT DISTINCT location_id FROM locs WHERE location_id IS NOT NULL)
SELECT 'amount_unparseable' AS check_name, count(*) FILTER (WHERE coalesce(total_amount, '') <> '' AND amount IS NULL) AS failing_rows FROM raw
UNION ALL SELECT 'start_unparseable', count(*) FILTER (WHERE coalesce(rental_start_time, '') <> '' AND rental_start IS NULL) FROM raw
UNION ALL SELECT 'end_unparseable', count(*) FILTER (WHERE coalesce(rental_end_time, '') <> '' AND rental_end IS NULL) FROM raw
UNION ALL SELECT 'location_unparseable', count(*) FILTER (WHERE coalesce(pickup_location, '') <> '' AND pid IS NULL) FROM raw
UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE secs < 0) FROM raw
UNION ALL SELECT 'missing_user', count(*) FILTER (WHERE coalesce(user_id, '') = '') FROM raw
UNION ALL SELECT 'missing_vehicle', count(*) FILTER (WHERE coalesce(vehicle_id, '') = '') FROM raw
UNION ALL SELECT 'unknown_user', count(*) FROM raw
  WHERE coalesce(user_id, '') <> '' AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL SELECT 'unknown_vehicle', count(*) FROM raw
  WHERE coalesce(vehicle_id, '') <> '' AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
UNION ALL SELECT 'unknown_location', count(*) FROM raw
  WHERE pid IS NOT NULL AND pid NOT IN (SELECT location_id FROM known_loc)"""

DUPLICATE_DIMENSION_KEYS_SQL = r"""
WITH v AS (
  SELECT 'vehicles' AS dataset, vehicle_id AS key_value, count(*) AS row_count,
    count(DISTINCT (vehicle_id, vehicle_type, make, model, year, daily_rate)) AS distinct_rows
  FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1
), u AS (
  SELECT 'users', user_id, count(*),
    count(DISTINCT (user_id, first_name, last_name, email, signup_date, city))
  FROM users GROUP BY user_id HAVING count(*) > 1
), l AS (
  SELECT 'locations', coalesce(CAST(TRY_CAST(regexp_extract(location_id, '^\s*([+-]?\d+)(?:\.\d+)?\s*$', 1)
      AS INTEGER) AS VARCHAR), location_id) AS k, count(*),
    count(DISTINCT (location_id, location_name, city, state, country, zip_code))
  FROM locations GROUP BY k HAVING count(*) > 1
)
SELECT * FROM v UNION ALL SELECT * FROM u UNION ALL SELECT * FROM l"""

REPEATED_RENTALS_SQL = """
SELECT transaction_id, count(*) AS row_count,
  count(DISTINCT (user_id, vehicle_id, pickup_location, dropoff_location, rental_start_time,
    rental_end_time, total_amount)) AS versions,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM rental_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

CURRENT_RENTALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC,
    total_amount DESC NULLS LAST, user_id DESC NULLS LAST, vehicle_id DESC NULLS LAST,
    pickup_location DESC NULLS LAST, dropoff_location DESC NULLS LAST,
    rental_start_time DESC NULLS LAST, rental_end_time DESC NULLS LAST) AS rn
  FROM rental_transactions WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, user_id, vehicle_id, pickup_location, dropoff_location, rental_start_time,
  rental_end_time, total_amount, loaded_at FROM ranked WHERE rn = 1
UNION ALL
SELECT transaction_id, user_id, vehicle_id, pickup_location, dropoff_location, rental_start_time,
  rental_end_time, total_amount, loaded_at FROM rental_transactions WHERE transaction_id IS NULL"""

AMOUNT_CORRECTIONS_SQL = """
WITH delivery AS (
  SELECT transaction_id, loaded_at, TRY_CAST(trim(max(total_amount)) AS DECIMAL(18,6)) AS amount
  FROM rental_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) AS n FROM delivery)
SELECT b.transaction_id, b.loaded_at AS corrected_at, CAST(a.amount AS DOUBLE) AS old_amount, CAST(b.amount AS DOUBLE) AS new_amount
FROM numbered a JOIN numbered b ON a.transaction_id = b.transaction_id AND b.n = a.n + 1
WHERE a.amount IS DISTINCT FROM b.amount"""


def _long_form(dataset: str, key: str, columns: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, {key} AS key_value, '{name}' AS column_name, {value} AS value FROM {dataset}"
        for name, value in columns.items()
    )


def _trimmed(*names: str) -> dict[str, str]:
    return {name: f"nullif(trim({name}), '')" for name in names}


_SIGNUP = r"regexp_replace(trim(signup_date), '^(\d{2})/(\d{2})/(\d{4})$', '\3-\2-\1')"
_LOCATION = r"coalesce(CAST(TRY_CAST(regexp_extract(location_id, '^\s*([+-]?\d+)(?:\.\d+)?\s*$', 1) AS INTEGER) AS VARCHAR), location_id)"

CLEAN_DIMENSIONS_SQL = f"""
WITH known AS (
  {_long_form("vehicles", "vehicle_id", {"vehicle_type": "lower(nullif(trim(vehicle_type), ''))"} | _trimmed("make", "model", "year", "daily_rate"))}
  UNION ALL {_long_form("users", "user_id", {"email": "lower(nullif(trim(email), ''))", "signup_date": f"CAST(TRY_CAST({_SIGNUP} AS DATE) AS VARCHAR)"}
                        | _trimmed("first_name", "last_name", "city"))}
  UNION ALL {_long_form("locations", _LOCATION, _trimmed("location_name", "city", "state", "country", "zip_code"))}
)
SELECT dataset, key_value, column_name, CASE WHEN count(DISTINCT value) = 1 THEN min(value) END AS value, count(DISTINCT value) > 1 AS conflicting
FROM known GROUP BY dataset, key_value, column_name"""
