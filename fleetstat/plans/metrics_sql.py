"""Plain SQL statements of what the metric queries return.

Each constant is a self-contained query for DuckDB over the raw tables
registered as views under their own names (rental_transactions, vehicles,
users, locations). They join raw rows first and aggregate afterwards, the
direct reading of each definition, so comparing them with the Spark plans
(which aggregate below the joins) checks that the rewrite is exact.
Money and hours are rounded on exact integers: cents and seconds.
"""

# Typed rentals: the same parsing rules as ``functions.parse``.
TYPED_RENTALS_CTE = r"""
typed0 AS (
  SELECT nullif(transaction_id, '') AS transaction_id, nullif(user_id, '') AS user_id,
    nullif(vehicle_id, '') AS vehicle_id, dropoff_location, loaded_at,
    TRY_CAST(regexp_extract(pickup_location, '^\s*([+-]?\d+)(?:\.\d+)?\s*$', 1) AS INTEGER) AS pickup_location,
    TRY_CAST(trim(total_amount) AS DECIMAL(18,6)) AS amount,
    CASE WHEN regexp_full_match(rental_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(rental_start_time AS TIMESTAMP) END AS rental_start,
    CASE WHEN regexp_full_match(rental_end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(rental_end_time AS TIMESTAMP) END AS rental_end
  FROM rental_transactions
),
typed AS (
  SELECT *, CAST(amount AS DOUBLE) AS total_amount,
    date_diff('second', TIMESTAMP '1970-01-01 00:00:00', rental_start) AS start_epoch,
    date_diff('second', TIMESTAMP '1970-01-01 00:00:00', rental_end) AS end_epoch,
    date_diff('second', rental_start, rental_end) AS secs,
    CAST(rental_start AS DATE) AS rental_date
  FROM typed0
),
locs AS (
  SELECT TRY_CAST(regexp_extract(location_id, '^\s*([+-]?\d+)(?:\.\d+)?\s*$', 1) AS INTEGER) AS location_id,
         location_name, city, state
  FROM locations
)"""

# Exact rounding on integers: money in micro-units, durations in seconds.
_MONEY = "CAST(round({s}, 2) AS DOUBLE)"
_MEAN_MONEY = (
    "CAST(sign(CAST({s} * 1000000 AS HUGEINT)) * ((2 * abs(CAST({s} * 1000000 AS HUGEINT)) + {n} * 10000)"
    " // (2 * {n} * 10000)) AS DOUBLE) / 100"
)
_HOURS = "CAST(sign(CAST({s} AS HUGEINT)) * ((2 * abs(CAST({s} AS HUGEINT)) + 36) // 72) AS DOUBLE) / 100"
_MEAN_HOURS = (
    "CAST(sign(CAST({s} AS HUGEINT)) * ((2 * abs(CAST({s} AS HUGEINT)) + 36 * {n}) // (72 * {n})) AS DOUBLE) / 100"
)


def _measures(prefix: str = "") -> str:
    return f"""
    {_MONEY.format(s="sum(amount)")} AS {prefix}total_revenue,
    count(*) AS {prefix}total_transactions,
    CASE WHEN count(amount) > 0 THEN {_MEAN_MONEY.format(s="sum(amount)", n="count(amount)")} END AS avg_transaction,
    max(total_amount) AS max_transaction,
    min(total_amount) AS min_transaction"""


_HOURS_MEASURES = f"""
    CASE WHEN count(secs) > 0 THEN {_MEAN_HOURS.format(s="sum(secs)", n="count(secs)")} END AS avg_rental_duration_hours,
    {_HOURS.format(s="sum(secs)")} AS total_rental_hours"""

VLM_CTE = f"""
vlm_groups AS (
  SELECT r.pickup_location, v.vehicle_type, {_measures()},
    count(DISTINCT r.vehicle_id) AS unique_vehicles_used, {_HOURS_MEASURES}
  FROM typed r LEFT JOIN (SELECT vehicle_id, vehicle_type FROM vehicles) v ON r.vehicle_id = v.vehicle_id
  GROUP BY ALL
),
vlm AS (
  SELECT g.pickup_location, l.location_name, l.city, l.state, g.vehicle_type, g.total_revenue,
    g.total_transactions, g.avg_transaction, g.max_transaction, g.min_transaction,
    g.unique_vehicles_used, g.avg_rental_duration_hours, g.total_rental_hours
  FROM vlm_groups g LEFT JOIN locs l ON g.pickup_location = l.location_id
)"""

DAILY_CTE = """
daily AS (
  SELECT r.rental_date, count(*) AS daily_transaction_count,
    CAST(sum(r.amount) AS DOUBLE) AS daily_revenue, sum(r.amount) AS exact_revenue
  FROM typed r LEFT JOIN (SELECT user_id FROM users) u ON r.user_id = u.user_id
  GROUP BY r.rental_date
)"""

USER_CTE = f"""
um AS (
  SELECT r.user_id, u.first_name, u.last_name, u.email,
    count(*) AS total_transactions,
    {_MONEY.format(s="sum(r.amount)")} AS total_spent,
    CASE WHEN count(r.amount) > 0 THEN {_MEAN_MONEY.format(s="sum(r.amount)", n="count(r.amount)")} END AS avg_transaction_value,
    max(r.total_amount) AS max_transaction, min(r.total_amount) AS min_transaction,
    {_HOURS.format(s="sum(r.secs)")} AS total_rental_hours
  FROM typed r LEFT JOIN (SELECT user_id, first_name, last_name, email FROM users) u ON r.user_id = u.user_id
  GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


PREPARE_RENTALS_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT transaction_id, user_id, vehicle_id, pickup_location, start_epoch, end_epoch, total_amount,
  secs / 3600.0 AS rental_duration_hours, rental_date
FROM typed"""

RENTALS_AT_LOCATION_SQL = PREPARE_RENTALS_SQL + " WHERE pickup_location = 1"

VEHICLE_LOCATION_METRICS_SQL = _with(TYPED_RENTALS_CTE, VLM_CTE) + "\nSELECT * FROM vlm"

LOCATION_METRICS_SQL = _with(TYPED_RENTALS_CTE) + f"""
, g AS (
  SELECT pickup_location, {_measures()}, count(DISTINCT vehicle_id) AS unique_vehicles_used, {_HOURS_MEASURES}
  FROM typed GROUP BY pickup_location
)
SELECT g.pickup_location, l.location_name, l.city, l.state, g.total_revenue, g.total_transactions,
  g.avg_transaction, g.max_transaction, g.min_transaction, g.unique_vehicles_used,
  g.avg_rental_duration_hours, g.total_rental_hours
FROM g LEFT JOIN locs l ON g.pickup_location = l.location_id"""

DAILY_METRICS_SQL = _with(TYPED_RENTALS_CTE, DAILY_CTE) + """
SELECT rental_date, daily_transaction_count, daily_revenue FROM daily"""

DAILY_METRICS_RENTALS_ONLY_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT rental_date, count(*) AS daily_transaction_count, CAST(sum(amount) AS DOUBLE) AS daily_revenue
FROM typed GROUP BY rental_date"""

USER_METRICS_SQL = _with(TYPED_RENTALS_CTE, USER_CTE) + "\nSELECT * FROM um"

RENTAL_DURATION_DAYS_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT transaction_id, CAST(date_diff('day', CAST(rental_start AS DATE), CAST(rental_end AS DATE)) AS INTEGER)
  AS rental_duration_days
FROM typed"""

VEHICLE_USAGE_METRICS_SQL = _with(TYPED_RENTALS_CTE) + f"""
SELECT vehicle_id, count(*) AS total_transactions, {_MONEY.format(s="sum(amount)")} AS total_revenue,
  {_HOURS.format(s="sum(secs)")} AS total_rental_hours,
  min(rental_date) AS first_rental_date, max(rental_date) AS last_rental_date
FROM typed GROUP BY vehicle_id"""

DAILY_LOCATION_REVENUE_SQL = _with(TYPED_RENTALS_CTE) + f"""
SELECT rental_date, pickup_location, count(*) AS transaction_count, {_MONEY.format(s="sum(amount)")} AS revenue
FROM typed GROUP BY ALL"""

DROPOFF_FLOWS_SQL = _with(TYPED_RENTALS_CTE) + f"""
, f AS (
  SELECT pickup_location,
    TRY_CAST(regexp_extract(dropoff_location, '^\\s*([+-]?\\d+)(?:\\.\\d+)?\\s*$', 1) AS INTEGER) AS dropoff_location,
    amount
  FROM typed
)
SELECT pickup_location, dropoff_location, count(*) AS transaction_count,
  {_MONEY.format(s="sum(amount)")} AS revenue, pickup_location <> dropoff_location AS one_way
FROM f GROUP BY pickup_location, dropoff_location"""

VEHICLE_TYPE_DURATION_SQL = _with(TYPED_RENTALS_CTE) + f"""
, j AS (
  SELECT v.vehicle_type, r.secs,
    CASE WHEN r.rental_start IS NOT NULL AND r.rental_end IS NOT NULL
      THEN date_diff('day', CAST(r.rental_start AS DATE), CAST(r.rental_end AS DATE)) END AS days
  FROM typed r LEFT JOIN (SELECT vehicle_id, vehicle_type FROM vehicles) v ON r.vehicle_id = v.vehicle_id
)
SELECT vehicle_type, {_HOURS_MEASURES},
  CASE WHEN count(days) > 0 THEN CAST(sign(sum(days)) * ((2 * abs(CAST(sum(days) AS HUGEINT)) * 100 + count(days))
    // (2 * count(days))) AS DOUBLE) / 100 END AS avg_rental_duration_days,
  CAST(sum(days) AS BIGINT) AS total_rental_days
FROM j GROUP BY vehicle_type"""

CITY_VEHICLE_METRICS_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT r.pickup_location, l.city, v.vehicle_type,
  CAST(sum(r.amount) AS DOUBLE) AS total_revenue, count(r.transaction_id) AS total_transactions,
  CAST(sum(r.amount) AS DOUBLE) / count(r.amount) AS avg_transaction,
  max(r.total_amount) AS max_transaction, min(r.total_amount) AS min_transaction
FROM typed r JOIN locs l ON r.pickup_location = l.location_id
  JOIN (SELECT vehicle_id, vehicle_type FROM vehicles) v ON r.vehicle_id = v.vehicle_id
GROUP BY ALL"""

MATCHED_RENTALS_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT r.transaction_id, r.vehicle_id, r.pickup_location, l.city, l.location_name, v.vehicle_type,
  r.total_amount, r.rental_start, r.secs / 3600.0 AS rental_duration_hours
FROM typed r JOIN locs l ON r.pickup_location = l.location_id
  JOIN (SELECT vehicle_id, vehicle_type FROM vehicles) v ON r.vehicle_id = v.vehicle_id"""

ENRICHED_RENTALS_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT r.transaction_id, r.user_id, r.vehicle_id, r.pickup_location, r.total_amount,
  r.secs / 3600.0 AS rental_duration_hours, r.rental_date, r.rental_start, v.vehicle_type,
  u.first_name, u.last_name, u.email, l.location_name, l.city, l.state
FROM typed r
  LEFT JOIN (SELECT vehicle_id, vehicle_type FROM vehicles) v ON r.vehicle_id = v.vehicle_id
  LEFT JOIN (SELECT user_id, first_name, last_name, email FROM users) u ON r.user_id = u.user_id
  LEFT JOIN locs l ON r.pickup_location = l.location_id"""

MONTHLY_REVENUE_SQL = _with(TYPED_RENTALS_CTE, DAILY_CTE) + f"""
SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month,
  CAST(sum(daily_transaction_count) AS BIGINT) AS transaction_count,
  {_MONEY.format(s="sum(exact_revenue)")} AS revenue
FROM daily GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_METRICS_AS_OF_SQL = _with(TYPED_RENTALS_CTE) + """
SELECT r.rental_date, count(*) AS daily_transaction_count, CAST(sum(r.amount) AS DOUBLE) AS daily_revenue
FROM typed r LEFT JOIN (SELECT user_id FROM users) u ON r.user_id = u.user_id
WHERE r.loaded_at <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY r.rental_date"""

RESTATED_DAYS_SQL = _with(TYPED_RENTALS_CTE, DAILY_CTE) + """
, before AS (
  SELECT r.rental_date, count(*) AS c, CAST(sum(r.amount) AS DOUBLE) AS rev
  FROM typed r LEFT JOIN (SELECT user_id FROM users) u ON r.user_id = u.user_id
  WHERE r.loaded_at <= TIMESTAMP '2024-07-01 00:00:00'
  GROUP BY r.rental_date
)
SELECT coalesce(b.rental_date, a.rental_date) AS rental_date,
  coalesce(b.c, 0) AS count_before, coalesce(a.daily_transaction_count, 0) AS count_after,
  b.rev AS revenue_before, a.daily_revenue AS revenue_after
FROM before b FULL OUTER JOIN daily a ON b.rental_date IS NOT DISTINCT FROM a.rental_date
WHERE coalesce(b.c, 0) <> coalesce(a.daily_transaction_count, 0)
   OR (b.rev IS NULL) <> (a.daily_revenue IS NULL)
   OR abs(b.rev - a.daily_revenue) >= 1e-6"""

HOURLY_COMPLETIONS_SQL = _with(TYPED_RENTALS_CTE) + f"""
SELECT pickup_location, date_trunc('hour', rental_end) AS window_start, count(*) AS transaction_count,
  {_MONEY.format(s="sum(amount)")} AS revenue
FROM typed
WHERE rental_end IS NOT NULL
  AND loaded_at <= date_trunc('hour', rental_end) + INTERVAL 49 HOUR
GROUP BY ALL"""

REVENUE_SUBTOTALS_SQL = f"""
WITH {TYPED_RENTALS_CTE},
site AS (SELECT location_id, min({{'state': coalesce(state, ''), 'city': coalesce(city, '')}}) AS place FROM locs GROUP BY location_id),
placed AS (
  SELECT nullif(place.state, '') AS state, nullif(place.city, '') AS city, pickup_location, vehicle_id, amount
  FROM typed LEFT JOIN site ON pickup_location = location_id
)
SELECT CASE grouping_id(state, city, pickup_location) WHEN 0 THEN 'site' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS level,
  state, city, pickup_location, {_MONEY.format(s="sum(amount)")} AS total_revenue, count(*) AS total_transactions,
  count(DISTINCT vehicle_id) AS unique_vehicles
FROM placed GROUP BY GROUPING SETS ((state, city, pickup_location), (state, city), (state), ())"""
