"""DuckDB statements that state what the booking jobs return, over the input tables
registered as views under their own names. Tests run them and compare with the Spark
jobs; they are a specification, not the implementation."""

BOOKING_TIMES_CTE = """
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(booking_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
         THEN CAST(try_cast(booking_date AS DATE) AS TIMESTAMP)
              + to_hours(CAST(split_part(booking_time, ':', 1) AS INTEGER))
              + to_minutes(CAST(split_part(booking_time, ':', 2) AS INTEGER))
              + to_seconds(CAST(coalesce(nullif(split_part(booking_time, ':', 3), ''), '0') AS INTEGER))
    END AS pickup_datetime
  FROM ride_bookings
)"""

BOOKING_COUNTS_CTE = BOOKING_TIMES_CTE + """,
counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, pickup_datetime) AS pickup_window,
         pickup_location AS zone_name, count(*) AS trip_count
  FROM timed
  WHERE pickup_datetime IS NOT NULL AND pickup_location IS NOT NULL
  GROUP BY 1, 2
),
dictionary AS (
  SELECT zone_name, CAST(row_number() OVER (ORDER BY zone_name) - 1 AS INTEGER) AS zone_id
  FROM (SELECT DISTINCT pickup_location AS zone_name FROM ride_bookings WHERE pickup_location IS NOT NULL)
)"""

BOOKING_PANEL_CTE = BOOKING_COUNTS_CTE + """,
axis AS (
  SELECT unnest(generate_series(min(pickup_window), max(pickup_window), INTERVAL 15 MINUTE)) AS pickup_window
  FROM counts
),
zones AS (SELECT DISTINCT d.zone_id, d.zone_name FROM counts c JOIN dictionary d USING (zone_name)),
panel AS (
  SELECT a.pickup_window, z.zone_id, z.zone_name, coalesce(c.trip_count, 0) AS trip_count
  FROM axis a CROSS JOIN zones z
  LEFT JOIN counts c ON c.pickup_window = a.pickup_window AND c.zone_name = z.zone_name
)"""

BOOKING_FEATURES_CTE = BOOKING_PANEL_CTE + """,
raw_features AS (
  SELECT pickup_window, zone_id, trip_count,
         CAST(hour(pickup_window) AS INTEGER) AS hour,
         CAST(isodow(pickup_window) - 1 AS INTEGER) AS day_of_week,
         CAST(lag(trip_count, 1) OVER w AS DOUBLE) AS lag_1,
         CAST(lag(trip_count, 2) OVER w AS DOUBLE) AS lag_2,
         CASE WHEN count(trip_count) OVER w4 = 4 THEN avg(trip_count) OVER w4 END AS rolling_mean_4,
         CAST(lead(trip_count, 1) OVER w AS DOUBLE) AS target
  FROM panel
  WINDOW w AS (PARTITION BY zone_id ORDER BY pickup_window),
         w4 AS (PARTITION BY zone_id ORDER BY pickup_window ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
features AS (
  SELECT * FROM raw_features
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND rolling_mean_4 IS NOT NULL AND target IS NOT NULL
)"""

BOOKING_SPLIT_CTE = BOOKING_FEATURES_CTE + """,
cut AS (SELECT quantile_cont(epoch_us(pickup_window), 0.8) AS q FROM features),
split AS (
  SELECT f.*, CASE WHEN epoch_us(f.pickup_window) <= cut.q THEN 'train' ELSE 'test' END AS split
  FROM features f, cut
)"""

BOOKING_HISTORY_CTE = BOOKING_COUNTS_CTE + """,
t AS (SELECT max(pickup_window) AS as_of FROM counts),
hist AS (
  SELECT c.*, row_number() OVER (PARTITION BY zone_name ORDER BY pickup_window DESC) AS rn,
         count(*) OVER (PARTITION BY zone_name) AS n
  FROM counts c WHERE pickup_window <= (SELECT as_of FROM t)
)"""

BOOKING_PICKUP_TIMES = "WITH" + BOOKING_TIMES_CTE + """
SELECT booking_id, booking_status, pickup_location, pickup_datetime,
       pickup_datetime IS NOT NULL AS valid_time
FROM timed"""

BOOKING_DEMAND_COUNTS = "WITH" + BOOKING_COUNTS_CTE + "\nSELECT * FROM counts"

BOOKING_TOP_DEMAND_CELLS = "WITH" + BOOKING_COUNTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_window, zone_name) AS INTEGER) AS rank,
       pickup_window, zone_name, trip_count
FROM counts ORDER BY rank LIMIT 20"""

BOOKING_DEMAND_WINDOWS = "WITH" + BOOKING_COUNTS_CTE + """,
w AS (SELECT DISTINCT pickup_window FROM counts)
SELECT pickup_window, strftime(pickup_window, '%Y-%m-%d %H:%M') AS label,
       pickup_window = (SELECT max(pickup_window) FROM w) AS is_latest
FROM w"""

BOOKING_ZONE_DICTIONARY = "WITH" + BOOKING_COUNTS_CTE + "\nSELECT * FROM dictionary"

BOOKING_ZONE_LIST = "WITH" + BOOKING_COUNTS_CTE + "\nSELECT zone_name FROM dictionary ORDER BY zone_name"

BOOKING_DEMAND_PANEL = "WITH" + BOOKING_PANEL_CTE + "\nSELECT * FROM panel"

BOOKING_FEATURE_TABLE = "WITH" + BOOKING_FEATURES_CTE + "\nSELECT * FROM features"

BOOKING_SPLIT_MEMBERSHIP = "WITH" + BOOKING_SPLIT_CTE + "\nSELECT pickup_window, zone_id, split FROM split"

BOOKING_SPLIT_SUMMARY = "WITH" + BOOKING_SPLIT_CTE + """
SELECT make_timestamp(CAST(floor((SELECT q FROM cut)) AS BIGINT)) AS cutoff,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM split"""

BOOKING_BASELINE_ERRORS = "WITH" + BOOKING_SPLIT_CTE + """
SELECT count(*) AS test_rows, avg(abs(target - rolling_mean_4)) AS mae,
       sqrt(avg((target - rolling_mean_4) * (target - rolling_mean_4))) AS rmse
FROM split WHERE split = 'test'"""

BOOKING_MEAN_BASELINE_ERRORS = "WITH" + BOOKING_SPLIT_CTE + """,
m AS (SELECT avg(target) AS train_mean FROM split WHERE split = 'train')
SELECT (SELECT train_mean FROM m) AS train_mean, count(*) AS test_rows,
       avg(abs(target - (SELECT train_mean FROM m))) AS mae,
       sqrt(avg((target - (SELECT train_mean FROM m)) * (target - (SELECT train_mean FROM m)))) AS rmse
FROM split WHERE split = 'test'"""

BOOKING_ASOF_FEATURES = "WITH" + BOOKING_HISTORY_CTE + """
SELECT h.zone_name, d.zone_id, h.n AS n_history,
       CAST(hour((SELECT as_of FROM t)) AS INTEGER) AS hour,
       CAST(isodow((SELECT as_of FROM t)) - 1 AS INTEGER) AS day_of_week,
       CAST(max(trip_count) FILTER (WHERE rn = 1) AS DOUBLE) AS lag_1,
       CAST(max(trip_count) FILTER (WHERE rn = 2) AS DOUBLE) AS lag_2,
       avg(trip_count) FILTER (WHERE rn <= 4) AS rolling_mean_4
FROM hist h JOIN dictionary d USING (zone_name)
WHERE h.n >= 4
GROUP BY h.zone_name, d.zone_id, h.n"""

BOOKING_ASOF_FEATURES_ALIGNED = "WITH" + BOOKING_PANEL_CTE + """,
t AS (SELECT max(pickup_window) AS as_of FROM panel),
prev AS (
  SELECT p.* FROM panel p
  WHERE p.pickup_window >= (SELECT as_of FROM t) - INTERVAL 60 MINUTE
    AND p.pickup_window < (SELECT as_of FROM t)
)
SELECT zone_id, zone_name,
       CAST(hour((SELECT as_of FROM t)) AS INTEGER) AS hour,
       CAST(isodow((SELECT as_of FROM t)) - 1 AS INTEGER) AS day_of_week,
       CAST(max(trip_count) FILTER (WHERE pickup_window = (SELECT as_of FROM t) - INTERVAL 15 MINUTE) AS DOUBLE) AS lag_1,
       CAST(max(trip_count) FILTER (WHERE pickup_window = (SELECT as_of FROM t) - INTERVAL 30 MINUTE) AS DOUBLE) AS lag_2,
       avg(trip_count) AS rolling_mean_4
FROM prev GROUP BY zone_id, zone_name HAVING count(*) = 4"""

BOOKING_NAIVE_ZONE_RANKING = "WITH" + BOOKING_HISTORY_CTE + """,
scored AS (
  SELECT zone_name, avg(trip_count) FILTER (WHERE rn <= 4) AS predicted_demand
  FROM hist WHERE n >= 4 GROUP BY zone_name
)
SELECT CAST(row_number() OVER (ORDER BY predicted_demand DESC, zone_name) AS INTEGER) AS rank,
       zone_name, predicted_demand
FROM scored ORDER BY rank LIMIT 20"""

BOOKING_ZONE_ALIASES = r"""
WITH spellings AS (
  SELECT pickup_location AS spelling, count(*) AS bookings FROM ride_bookings WHERE pickup_location IS NOT NULL GROUP BY 1
),
plain AS (
  SELECT *, trim(regexp_replace(lower(nfc_normalize(spelling)),
                                '[\t-\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name
  FROM spellings
)
SELECT spelling, first(spelling) OVER (PARTITION BY name ORDER BY bookings DESC, spelling) AS zone_name, bookings
FROM plain"""
