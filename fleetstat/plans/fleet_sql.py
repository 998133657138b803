"""Plain SQL statements of the fleet and renter queries (DuckDB, raw tables as views)."""

from fleetstat.operators.quality_sql import CURRENT_RENTALS_SQL
from fleetstat.plans.metrics_sql import TYPED_RENTALS_CTE

# ``typed`` over the current version of each rental, with the drop-off id parsed.
_CURRENT = (
    f"WITH latest AS ({CURRENT_RENTALS_SQL}), "
    + TYPED_RENTALS_CTE.replace("FROM rental_transactions", "FROM latest")
    + r""",
cur AS (
  SELECT *, TRY_CAST(regexp_extract(dropoff_location, '^\s*([+-]?\d+)(?:\.\d+)?\s*$', 1) AS INTEGER) AS dropoff
  FROM typed
),
used AS (SELECT row_number() OVER () AS rid, * FROM cur WHERE vehicle_id IS NOT NULL AND secs > 0)"""
)

LOCATION_IMBALANCE_SQL = _CURRENT + """
, moves AS (
  SELECT pickup_location AS location_id, CAST(rental_start AS DATE) AS date, 1 AS p, 0 AS d FROM cur
  UNION ALL SELECT dropoff, CAST(rental_end AS DATE), 0, 1 FROM cur
)
SELECT location_id, date, CAST(sum(p) AS BIGINT), CAST(sum(d) AS BIGINT), CAST(sum(p) - sum(d) AS BIGINT)
FROM moves GROUP BY ALL"""

UNRECORDED_TRANSFERS_SQL = _CURRENT + """
, pairs AS (
  SELECT a.vehicle_id, a.transaction_id, b.dropoff AS from_location, a.pickup_location AS to_location,
    b.rental_end AS left_at, a.rental_start AS picked_up_at,
    row_number() OVER (PARTITION BY a.rid ORDER BY b.rental_end DESC, b.transaction_id DESC NULLS LAST,
      b.dropoff DESC NULLS LAST) AS rn
  FROM used a JOIN used b ON a.vehicle_id = b.vehicle_id AND b.rental_end <= a.rental_start
)
SELECT vehicle_id, transaction_id, from_location, to_location, left_at, picked_up_at
FROM pairs WHERE rn = 1 AND from_location <> to_location"""

# Each stretch between two neighbouring start or end times, with the rentals that cover it.
VEHICLE_UTILIZATION_SQL = _CURRENT + """
, months AS (SELECT DISTINCT CAST(date_trunc('month', rental_start) AS DATE) AS month FROM used),
touched AS (
  SELECT vehicle_id, rid, transaction_id, CAST(m AS DATE) AS month, greatest(rental_start, m) AS b,
    least(rental_end, m + INTERVAL 1 MONTH) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('month', rental_start),
    date_trunc('month', rental_end - INTERVAL 1 SECOND), INTERVAL 1 MONTH)) AS m FROM used)
),
points AS (SELECT vehicle_id, month, b AS t FROM touched UNION SELECT vehicle_id, month, e FROM touched),
gaps AS (SELECT vehicle_id, month, t, lead(t) OVER (PARTITION BY vehicle_id, month ORDER BY t) AS n FROM points),
covered AS (
  SELECT g.vehicle_id, g.month, date_diff('second', g.t, g.n) AS s, count(r.transaction_id) AS named
  FROM gaps g JOIN touched r ON r.vehicle_id = g.vehicle_id AND r.month = g.month AND r.b <= g.t AND r.e >= g.n
  WHERE g.n IS NOT NULL GROUP BY g.vehicle_id, g.month, g.t, g.n
),
hours AS (
  SELECT vehicle_id, month, sum(s) AS s, coalesce(sum(s) FILTER (WHERE named > 1), 0) AS d FROM covered GROUP BY ALL
),
grid AS (
  SELECT vehicle_id, month FROM (SELECT vehicle_id FROM vehicles UNION SELECT vehicle_id FROM used), months
  UNION SELECT vehicle_id, month FROM hours
)
SELECT vehicle_id, month, coalesce(s, 0) / 3600.0::DOUBLE, coalesce(d, 0) / 3600.0::DOUBLE,
  coalesce(s, 0) / (86400.0::DOUBLE * day(last_day(month)))
FROM grid LEFT JOIN hours USING (vehicle_id, month)"""

LIST_PRICE_COMPARISON_SQL = f"""WITH {TYPED_RENTALS_CTE},
pairs AS (
  SELECT v.vehicle_type, r.amount, r.secs * TRY_CAST(trim(v.daily_rate) AS DOUBLE) / 86400 AS price
  FROM typed r JOIN vehicles v USING (vehicle_id) WHERE r.secs > 0
)
SELECT vehicle_type, count(*), CAST(sum(amount) AS DOUBLE), sum(price),
  CASE WHEN sum(price) <> 0 THEN CAST(sum(amount) AS DOUBLE) / sum(price) END
FROM pairs WHERE amount IS NOT NULL AND price IS NOT NULL GROUP BY vehicle_type"""

CLEAN_RENTALS_SQL = (
    _CURRENT.replace("nullif(transaction_id, '')",
                     "total_amount AS amount_text, rental_start_time AS start_text, rental_end_time AS end_text,"
                     " pickup_location AS pickup_text, nullif(transaction_id, '')", 1)
    + """
, checked AS (
  SELECT *, nullif(concat_ws(',',
    CASE WHEN amount_text <> '' AND amount IS NULL THEN 'amount_unparseable' END,
    CASE WHEN end_text <> '' AND rental_end IS NULL THEN 'end_unparseable' END,
    CASE WHEN pickup_text <> '' AND pickup_location IS NULL THEN 'location_unparseable' END,
    CASE WHEN user_id IS NULL THEN 'missing_user' END,
    CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle' END,
    CASE WHEN secs < 0 THEN 'negative_duration' END,
    CASE WHEN start_text <> '' AND rental_start IS NULL THEN 'start_unparseable' END,
    CASE WHEN pickup_location NOT IN (SELECT location_id FROM locs WHERE location_id IS NOT NULL)
      THEN 'unknown_location' END,
    CASE WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user' END,
    CASE WHEN vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) THEN 'unknown_vehicle' END), '') AS failed
  FROM cur
)
SELECT transaction_id, user_id, vehicle_id, pickup_location, dropoff, rental_start, rental_end, total_amount,
  failed IS NULL, failed
FROM checked"""
)

LATE_LANDING_REPORT_SQL = f"""WITH {TYPED_RENTALS_CTE}
SELECT CAST(loaded_at AS DATE), count(*),
  coalesce(list_sort(list(DISTINCT rental_date) FILTER (WHERE rental_date IS NOT NULL)), [])
FROM typed WHERE loaded_at > rental_end + INTERVAL 48 HOUR GROUP BY 1"""

REPEAT_RENTERS_SQL = _CURRENT + r"""
, starts AS (
  SELECT user_id, start_epoch, min(start_epoch) OVER (PARTITION BY user_id) AS first
  FROM cur WHERE user_id IS NOT NULL AND start_epoch IS NOT NULL
),
people AS (
  SELECT user_id, bool_or(start_epoch > first AND start_epoch - first <= 30 * 86400) AS a30,
    bool_or(start_epoch > first AND start_epoch - first <= 90 * 86400) AS a90
  FROM starts GROUP BY user_id
),
signups AS (
  SELECT user_id, min(CASE
    WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(signup_date AS DATE)
    WHEN regexp_full_match(signup_date, '\d{2}/\d{2}/\d{4}')
      THEN TRY_CAST(signup_date[7:10] || '-' || signup_date[4:5] || '-' || signup_date[1:2] AS DATE) END) AS signed
  FROM users GROUP BY user_id
)
SELECT CAST(date_trunc('month', signed) AS DATE), count(*), count(*) FILTER (WHERE a30), count(*) FILTER (WHERE a90),
  count(*) FILTER (WHERE a30) / count(*), count(*) FILTER (WHERE a90) / count(*)
FROM people LEFT JOIN signups USING (user_id) GROUP BY 1"""

RENTER_TRIPS_SQL = _CURRENT + """
, known AS (
  SELECT *, max(start_epoch + secs) OVER (PARTITION BY user_id ORDER BY start_epoch, rid
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM (SELECT row_number() OVER () AS rid, * FROM cur WHERE user_id IS NOT NULL AND secs > 0)
),
trips AS (
  SELECT *, count(*) FILTER (ended IS NULL OR start_epoch - ended >= 86400)
    OVER (PARTITION BY user_id ORDER BY start_epoch, rid ROWS UNBOUNDED PRECEDING) AS trip
  FROM known
)
SELECT user_id, min(rental_start), max(rental_end), count(*), CAST(round(sum(amount), 2) AS DOUBLE)
FROM trips GROUP BY user_id, trip"""

RENTER_SCORES_SQL = _CURRENT + """
, people AS (
  SELECT user_id, max(rental_date) AS last, count(*) AS n, CAST(round(sum(amount), 2) AS DOUBLE) AS spent
  FROM cur WHERE user_id IS NOT NULL AND rental_date IS NOT NULL GROUP BY user_id
)
SELECT user_id, CAST(date_diff('day', last, max(last) OVER ()) AS INTEGER), n, spent,
  CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INTEGER),
  CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER),
  CAST(1 + 5 * (rank() OVER (ORDER BY spent NULLS FIRST) - 1) // count(*) OVER () AS INTEGER)
FROM people"""

# Overlapping rentals are merged into stretches first; those behind the last long break count.
MAINTENANCE_DUE_SQL = _CURRENT + """
, clipped AS (
  SELECT vehicle_id, rental_start AS s, least(rental_end, as_of) AS e, as_of
  FROM used, (SELECT max(rental_start) AS as_of FROM used)
),
cut AS (
  SELECT *, max(e) OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM clipped
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE until IS NULL OR s > until) OVER (PARTITION BY vehicle_id ORDER BY s, e) AS n FROM cut
),
stretches AS (SELECT vehicle_id, n, min(s) AS s, max(e) AS e, any_value(as_of) AS as_of FROM numbered GROUP BY vehicle_id, n),
breaks AS (SELECT *, lag(e) OVER (PARTITION BY vehicle_id ORDER BY s) AS until FROM stretches),
since AS (
  SELECT vehicle_id, max(s) FILTER (WHERE until IS NULL OR s - until >= INTERVAL 24 HOUR) AS busy_since
  FROM breaks GROUP BY vehicle_id HAVING any_value(as_of) - max(e) < INTERVAL 24 HOUR
),
hours AS (
  SELECT vehicle_id, busy_since, sum(date_diff('second', s, e)) AS secs
  FROM since JOIN stretches USING (vehicle_id) WHERE s >= busy_since GROUP BY ALL
)
SELECT vehicle_id, busy_since, coalesce(secs, 0) / 3600.0::DOUBLE AS rental_hours
FROM (SELECT vehicle_id FROM vehicles UNION SELECT vehicle_id FROM used) LEFT JOIN hours USING (vehicle_id)"""

RETURN_CURVE_SQL = _CURRENT + """
, starts AS (SELECT user_id, rental_start AS s FROM cur WHERE user_id IS NOT NULL AND secs > 0),
firsts AS (SELECT user_id, min(s) AS f FROM starts GROUP BY user_id),
renters AS (
  SELECT user_id, any_value(f) AS f, min(s) FILTER (WHERE s > f) AS again FROM starts JOIN firsts USING (user_id) GROUP BY user_id
),
followed AS (
  SELECT again, CAST(floor(date_diff('second', f, coalesce(again, (SELECT max(s) FROM starts))) / 86400) AS INTEGER) AS day FROM renters
),
days AS (SELECT day, count(*) AS returned FROM followed WHERE again IS NOT NULL GROUP BY day),
risk AS (SELECT d.day, returned, count(*) AS at_risk FROM days d JOIN followed f ON f.day >= d.day GROUP BY ALL)
SELECT day, at_risk, returned, 1 - product(1 - returned / at_risk) OVER (ORDER BY day) AS share_returned FROM risk"""

# Compares all accounts with each other.
DUPLICATE_RENTERS_SQL = r"""
WITH RECURSIVE account AS (
  SELECT DISTINCT user_id, nullif(lower(trim(first_name)), '') AS first, nullif(lower(trim(last_name)), '') AS last,
    nullif(lower(trim(email)), '') AS email
  FROM users WHERE user_id IS NOT NULL
),
link AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM account a JOIN account b ON a.user_id <> b.user_id
    AND (a.email = b.email OR (a.first = b.first AND a.last = b.last AND levenshtein(a.email, b.email) <= 2))
),
reached AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reached r JOIN link l ON r.b = l.a)
SELECT a AS user_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a"""

DEMAND_ANOMALIES_SQL = _CURRENT + """
, started AS (SELECT pickup_location, CAST(rental_start AS DATE) AS date FROM cur WHERE pickup_location IS NOT NULL AND secs > 0),
series AS (
  SELECT pickup_location, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM started), INTERVAL 1 DAY)) AS DATE) AS date
  FROM started GROUP BY pickup_location
),
daily AS (
  SELECT s.pickup_location, s.date, count(t.date) AS n FROM series s LEFT JOIN started t USING (pickup_location, date) GROUP BY ALL
),
usual AS (
  SELECT d.pickup_location, d.date, d.n, median(e.n) AS usual FROM daily d
  JOIN daily e ON e.pickup_location = d.pickup_location AND e.date BETWEEN d.date - 28 AND d.date - 1
  GROUP BY ALL HAVING count(*) = 28
),
spread AS (
  SELECT u.*, median(abs(e.n - u.usual)) AS spread FROM usual u
  JOIN daily e ON e.pickup_location = u.pickup_location AND e.date BETWEEN u.date - 28 AND u.date - 1 GROUP BY ALL
)
SELECT pickup_location, date, n AS rentals, usual, spread FROM spread WHERE abs(n - usual) > 5 * greatest(spread, 1)"""

FLEET_DRIFT_SQL = _CURRENT.replace("WITH latest", "WITH RECURSIVE latest", 1) + """
, moves AS (SELECT vehicle_id, transaction_id, rental_end, pickup_location AS p, dropoff AS d FROM used WHERE pickup_location IS NOT NULL AND dropoff IS NOT NULL),
site AS (SELECT p AS id FROM moves UNION SELECT d FROM moves),
parked AS (
  SELECT d AS id, count(*) AS n FROM (
    SELECT d, row_number() OVER (PARTITION BY vehicle_id ORDER BY rental_end DESC, transaction_id DESC NULLS LAST, d DESC) AS r FROM moves
  ) WHERE r = 1 GROUP BY d
),
share AS (
  SELECT p, d, count(*) / sum(count(*)) OVER (PARTITION BY p) AS share FROM moves GROUP BY p, d
  UNION ALL SELECT id, id, 1 FROM site WHERE id NOT IN (SELECT p FROM moves)
),
expected AS (
  SELECT 0 AS round, id, CAST(coalesce(n, 0) AS DOUBLE) AS x FROM site LEFT JOIN parked USING (id)
  UNION ALL SELECT any_value(round) + 1, d, sum(x * share) FROM expected JOIN share ON p = id WHERE round < 50 GROUP BY d
)
SELECT id AS location_id, coalesce(n, 0) AS vehicles_now, coalesce(x, 0) AS expected_vehicles
FROM site LEFT JOIN parked USING (id) LEFT JOIN (SELECT id, x FROM expected WHERE round = 50) USING (id)"""

AUDIT_SAMPLE_SQL = _CURRENT + """
, summed AS (
  SELECT pickup_location, transaction_id, total_amount, CAST(amount * 1000000 AS HUGEINT) AS a,
    sum(CAST(amount * 1000000 AS HUGEINT)) OVER (PARTITION BY pickup_location ORDER BY transaction_id NULLS LAST, amount
      ROWS UNBOUNDED PRECEDING) AS upto
  FROM cur WHERE amount > 0
),
point AS (SELECT 5000000000 + 10000000000 * k AS mark FROM range(0, 100000) AS r(k))
SELECT pickup_location, transaction_id, any_value(total_amount) AS total_amount, count(*) AS picks
FROM summed JOIN point ON mark > upto - a AND mark <= upto GROUP BY pickup_location, transaction_id, upto"""

# Counts the rentals under way at every start, which is where a peak begins.
FLEET_PEAKS_SQL = _CURRENT + """
, named AS (SELECT vehicle_id, nullif(lower(trim(vehicle_type)), '') AS vehicle_type FROM vehicles),
kind AS (
  SELECT DISTINCT vehicle_id, vehicle_type FROM named n
  WHERE vehicle_type IS NOT NULL OR NOT EXISTS (SELECT 1 FROM named m WHERE m.vehicle_id = n.vehicle_id AND m.vehicle_type IS NOT NULL)
),
run AS (SELECT vehicle_type, rental_start AS s, rental_end AS e FROM cur LEFT JOIN kind USING (vehicle_id) WHERE secs > 0),
piece AS (
  SELECT vehicle_type, m AS month, greatest(s, m) AS s, least(e, m + INTERVAL 1 MONTH) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('month', s), date_trunc('month', e - INTERVAL 1 SECOND), INTERVAL 1 MONTH)) AS m FROM run)
),
moment AS (SELECT DISTINCT vehicle_type, month, s AS t FROM piece),
busy AS (
  SELECT t.vehicle_type, t.month, t.t, count(*) AS n FROM moment t
  JOIN piece p ON p.vehicle_type IS NOT DISTINCT FROM t.vehicle_type AND p.month = t.month AND p.s <= t.t AND p.e > t.t GROUP BY ALL
),
owned AS (SELECT vehicle_type, count(DISTINCT vehicle_id) AS vehicles FROM kind GROUP BY vehicle_type)
SELECT b.vehicle_type, CAST(month AS DATE) AS month, max(n) AS peak_rentals, arg_min(t, (-n, t)) AS peak_at, coalesce(any_value(vehicles), 0) AS vehicles
FROM busy b LEFT JOIN owned o ON b.vehicle_type IS NOT DISTINCT FROM o.vehicle_type GROUP BY b.vehicle_type, month"""

EARNED_REVENUE_SQL = _CURRENT + """
, priced AS (SELECT * FROM cur WHERE amount IS NOT NULL),
part AS (
  SELECT date_trunc('month', rental_start) AS month, pickup_location, amount AS booked, CASE WHEN secs > 0 THEN 0 ELSE total_amount END AS earned FROM priced
  UNION ALL
  SELECT m, pickup_location, 0, total_amount * date_diff('second', greatest(rental_start, m), least(rental_end, m + INTERVAL 1 MONTH)) / secs
  FROM (SELECT *, unnest(generate_series(date_trunc('month', rental_start), rental_end - INTERVAL 1 SECOND, INTERVAL 1 MONTH)) AS m FROM priced WHERE secs > 0)
)
SELECT CAST(month AS DATE) AS month, pickup_location, CAST(sum(booked) AS DOUBLE) AS booked, sum(earned) AS earned FROM part GROUP BY ALL"""
