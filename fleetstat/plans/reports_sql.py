"""Plain SQL statements of what the reports return (DuckDB, raw tables as views).

Reports are stated over the metric tables defined in ``metrics_sql``; sums of
already rounded money are taken in exact cents.
"""

from fleetstat.plans.metrics_sql import DAILY_CTE, TYPED_RENTALS_CTE, USER_CTE, VLM_CTE

_VLM = "WITH " + ",".join([TYPED_RENTALS_CTE, VLM_CTE])
_DAILY = "WITH " + ",".join([TYPED_RENTALS_CTE, DAILY_CTE])
_UM = "WITH " + ",".join([TYPED_RENTALS_CTE, USER_CTE])


def _cents(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(20,2))) AS DOUBLE)"


TOP_LOCATIONS_BY_REVENUE_SQL = _VLM + f"""
SELECT pickup_location, location_name, city, state, {_cents("total_revenue")} AS total_revenue
FROM vlm GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, pickup_location NULLS LAST, location_name NULLS LAST,
  city NULLS LAST, state NULLS LAST
LIMIT 5"""

REVENUE_SUMMARY_SQL = _VLM + f"""
SELECT pickup_location, {_cents("total_revenue")} AS total_rev
FROM vlm GROUP BY pickup_location
ORDER BY total_rev DESC NULLS LAST, pickup_location NULLS LAST LIMIT 5"""

TOP_VEHICLE_TYPE_PER_LOCATION_SQL = _VLM + """
SELECT pickup_location, location_name, vehicle_type, total_transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_location ORDER BY total_transactions DESC,
    vehicle_type ASC NULLS LAST, location_name ASC NULLS LAST) AS rn
  FROM vlm) WHERE rn = 1"""

VEHICLE_TYPE_RANK_PER_LOCATION_SQL = _VLM + """
SELECT pickup_location, location_name, vehicle_type, total_transactions,
  CAST(row_number() OVER (PARTITION BY pickup_location ORDER BY total_transactions DESC,
    vehicle_type ASC NULLS LAST, location_name ASC NULLS LAST) AS INTEGER) AS rn
FROM vlm"""

MOST_ACTIVE_USERS_SQL = _UM + """
SELECT user_id, first_name, last_name, total_transactions, total_rental_hours, total_spent
FROM um ORDER BY total_transactions DESC, user_id NULLS LAST, first_name NULLS LAST,
  last_name NULLS LAST, email NULLS LAST LIMIT 5"""

TOP_SPENDING_USERS_SQL = _UM + """
SELECT user_id, first_name, last_name, total_spent, total_transactions, total_rental_hours
FROM um ORDER BY total_spent DESC NULLS LAST, user_id NULLS LAST, first_name NULLS LAST,
  last_name NULLS LAST, email NULLS LAST LIMIT 5"""

DAILY_TREND_SQL = _DAILY + """
SELECT rental_date, daily_transaction_count, daily_revenue FROM daily ORDER BY rental_date NULLS LAST"""

PEAK_REVENUE_DAY_SQL = _DAILY + """
SELECT rental_date, daily_revenue FROM daily
ORDER BY daily_revenue DESC NULLS LAST, rental_date NULLS LAST LIMIT 1"""

TOP_RENTAL_HOURS_SQL = _VLM + """
SELECT pickup_location, location_name, vehicle_type, total_rental_hours FROM vlm
ORDER BY total_rental_hours DESC NULLS LAST, pickup_location NULLS LAST, vehicle_type NULLS LAST,
  location_name NULLS LAST LIMIT 5"""

REVENUE_BY_CITY_SQL = _VLM + f"""
SELECT city, {_cents("total_revenue")} AS revenue FROM vlm GROUP BY city"""

TOP_CITIES_BY_REVENUE_SQL = REVENUE_BY_CITY_SQL + """
ORDER BY revenue DESC NULLS LAST, city NULLS LAST LIMIT 5"""

REVENUE_BY_STATE_SQL = _VLM + f"""
SELECT state, {_cents("total_revenue")} AS revenue, CAST(sum(total_transactions) AS BIGINT) AS total_transactions
FROM vlm GROUP BY state"""

REVENUE_BY_VEHICLE_TYPE_SQL = _VLM + f"""
SELECT vehicle_type, {_cents("total_revenue")} AS revenue,
  CAST(sum(total_transactions) AS BIGINT) AS total_transactions
FROM vlm GROUP BY vehicle_type"""

MOST_RENTED_VEHICLE_TYPE_SQL = _VLM + """
SELECT vehicle_type, count(*) AS rental_count FROM vlm GROUP BY vehicle_type
ORDER BY rental_count DESC, vehicle_type NULLS LAST LIMIT 1"""

MOST_RENTED_VEHICLE_TYPE_BY_RENTALS_SQL = _VLM + """
SELECT vehicle_type, CAST(sum(total_transactions) AS BIGINT) AS rental_count FROM vlm GROUP BY vehicle_type
ORDER BY rental_count DESC, vehicle_type NULLS LAST LIMIT 1"""

TOP_SPENDERS_BY_ID_SQL = _UM + f"""
SELECT user_id, {_cents("total_spent")} AS total_spent FROM um GROUP BY user_id
ORDER BY total_spent DESC NULLS LAST, user_id NULLS LAST LIMIT 10"""
