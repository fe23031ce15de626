"""DuckDB statements that state what the trip jobs return, over the input tables
registered as views under their own names. Tests run them and compare with the Spark
jobs; they are a specification, not the implementation."""

TRIP_COUNTS_CTE = """
counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS pickup_window,
         PULocationID AS zone_id, count(*) AS trip_count
  FROM taxi_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2024-01-15 00:00:00'
    AND PULocationID IS NOT NULL
  GROUP BY 1, 2
)"""

TRIP_PANEL_CTE = TRIP_COUNTS_CTE + """,
axis AS (
  SELECT unnest(generate_series(min(pickup_window), max(pickup_window), INTERVAL 15 MINUTE)) AS pickup_window
  FROM counts
),
zones AS (SELECT DISTINCT zone_id FROM counts),
panel AS (
  SELECT a.pickup_window, z.zone_id, coalesce(c.trip_count, 0) AS trip_count
  FROM axis a CROSS JOIN zones z
  LEFT JOIN counts c ON c.pickup_window = a.pickup_window AND c.zone_id = z.zone_id
)"""

TRIP_FEATURES_CTE = TRIP_PANEL_CTE + """,
raw_features AS (
  SELECT pickup_window, zone_id, trip_count,
         CAST(hour(pickup_window) AS INTEGER) AS hour,
         CAST(isodow(pickup_window) - 1 AS INTEGER) AS day_of_week,
         CAST(isodow(pickup_window) >= 6 AS INTEGER) AS is_weekend,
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

TRIP_SPLIT_CTE = TRIP_FEATURES_CTE + """,
cut AS (SELECT quantile_cont(epoch_us(pickup_window), 0.8) AS q FROM features),
split AS (
  SELECT f.*, CASE WHEN epoch_us(f.pickup_window) <= cut.q THEN 'train' ELSE 'test' END AS split
  FROM features f, cut
)"""

TRIP_DEMAND_COUNTS = "WITH" + TRIP_COUNTS_CTE + "\nSELECT * FROM counts"

TRIP_DEMAND_COUNTS_NAMED = "WITH" + TRIP_COUNTS_CTE + """
SELECT c.pickup_window, c.zone_id, c.trip_count,
       nullif(z.Zone, 'N/A') AS Zone, nullif(z.Borough, 'N/A') AS Borough
FROM counts c LEFT JOIN taxi_zones z ON z.LocationID = c.zone_id"""

ZONE_LOOKUP_CLEAN = """
SELECT LocationID, nullif(Borough, 'N/A') AS Borough, nullif(Zone, 'N/A') AS Zone,
       nullif(service_zone, 'N/A') AS service_zone
FROM taxi_zones"""

TRIP_TOP_DEMAND_CELLS = "WITH" + TRIP_COUNTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_window, zone_id) AS INTEGER) AS rank,
       pickup_window, zone_id, trip_count
FROM counts
ORDER BY rank
LIMIT 20"""

TRIP_DEMAND_WINDOWS = "WITH" + TRIP_COUNTS_CTE + """,
w AS (SELECT DISTINCT pickup_window FROM counts)
SELECT pickup_window, strftime(pickup_window, '%Y-%m-%d %H:%M') AS label,
       pickup_window = (SELECT max(pickup_window) FROM w) AS is_latest
FROM w"""

TRIP_DEMAND_PANEL = "WITH" + TRIP_PANEL_CTE + "\nSELECT * FROM panel"

TRIP_FEATURE_TABLE = "WITH" + TRIP_FEATURES_CTE + "\nSELECT * FROM features"

TRIP_SPLIT_MEMBERSHIP = "WITH" + TRIP_SPLIT_CTE + "\nSELECT pickup_window, zone_id, split FROM split"

TRIP_SPLIT_SUMMARY = "WITH" + TRIP_SPLIT_CTE + """
SELECT make_timestamp(CAST(floor((SELECT q FROM cut)) AS BIGINT)) AS cutoff,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM split"""

TRIP_BASELINE_ERRORS = "WITH" + TRIP_SPLIT_CTE + """
SELECT count(*) AS test_rows, avg(abs(target - rolling_mean_4)) AS mae,
       sqrt(avg((target - rolling_mean_4) * (target - rolling_mean_4))) AS rmse
FROM split WHERE split = 'test'"""

TRIP_MEAN_BASELINE_ERRORS = "WITH" + TRIP_SPLIT_CTE + """,
m AS (SELECT avg(target) AS train_mean FROM split WHERE split = 'train')
SELECT (SELECT train_mean FROM m) AS train_mean, count(*) AS test_rows,
       avg(abs(target - (SELECT train_mean FROM m))) AS mae,
       sqrt(avg((target - (SELECT train_mean FROM m)) * (target - (SELECT train_mean FROM m)))) AS rmse
FROM split WHERE split = 'test'"""

TRIP_ASOF_FEATURES = "WITH" + TRIP_COUNTS_CTE + """,
t AS (SELECT max(pickup_window) AS as_of FROM counts),
hist AS (
  SELECT c.*, row_number() OVER (PARTITION BY zone_id ORDER BY pickup_window DESC) AS rn,
         count(*) OVER (PARTITION BY zone_id) AS n
  FROM counts c WHERE pickup_window <= (SELECT as_of FROM t)
)
SELECT zone_id, n AS n_history,
       CAST(hour((SELECT as_of FROM t)) AS INTEGER) AS hour,
       CAST(isodow((SELECT as_of FROM t)) - 1 AS INTEGER) AS day_of_week,
       CAST(isodow((SELECT as_of FROM t)) >= 6 AS INTEGER) AS is_weekend,
       CAST(max(trip_count) FILTER (WHERE rn = 1) AS DOUBLE) AS lag_1,
       CAST(max(trip_count) FILTER (WHERE rn = 2) AS DOUBLE) AS lag_2,
       avg(trip_count) FILTER (WHERE rn <= 4) AS rolling_mean_4
FROM hist WHERE n >= 4
GROUP BY zone_id, n"""

TRIP_ASOF_FEATURES_ALIGNED = "WITH" + TRIP_PANEL_CTE + """,
t AS (SELECT max(pickup_window) AS as_of FROM panel),
prev AS (
  SELECT p.* FROM panel p
  WHERE p.pickup_window >= (SELECT as_of FROM t) - INTERVAL 60 MINUTE
    AND p.pickup_window < (SELECT as_of FROM t)
)
SELECT zone_id,
       CAST(hour((SELECT as_of FROM t)) AS INTEGER) AS hour,
       CAST(isodow((SELECT as_of FROM t)) - 1 AS INTEGER) AS day_of_week,
       CAST(isodow((SELECT as_of FROM t)) >= 6 AS INTEGER) AS is_weekend,
       CAST(max(trip_count) FILTER (WHERE pickup_window = (SELECT as_of FROM t) - INTERVAL 15 MINUTE) AS DOUBLE) AS lag_1,
       CAST(max(trip_count) FILTER (WHERE pickup_window = (SELECT as_of FROM t) - INTERVAL 30 MINUTE) AS DOUBLE) AS lag_2,
       avg(trip_count) AS rolling_mean_4
FROM prev GROUP BY zone_id HAVING count(*) = 4"""

TRIP_NAIVE_ZONE_RANKING = "WITH" + TRIP_COUNTS_CTE + """,
t AS (SELECT max(pickup_window) AS as_of FROM counts),
hist AS (
  SELECT c.*, row_number() OVER (PARTITION BY zone_id ORDER BY pickup_window DESC) AS rn,
         count(*) OVER (PARTITION BY zone_id) AS n
  FROM counts c WHERE pickup_window <= (SELECT as_of FROM t)
),
scored AS (
  SELECT zone_id, avg(trip_count) FILTER (WHERE rn <= 4) AS predicted_demand
  FROM hist WHERE n >= 4 GROUP BY zone_id
)
SELECT s.zone_id, nullif(z.Zone, 'N/A') AS Zone, nullif(z.Borough, 'N/A') AS Borough, s.predicted_demand
FROM scored s LEFT JOIN taxi_zones z ON z.LocationID = s.zone_id
ORDER BY s.predicted_demand DESC, s.zone_id
LIMIT 20"""
