"""DuckDB statements that state what the topic decode and stream count jobs return.

DuckDB's JSON reader rejects bare ``NaN`` / ``Infinity`` number tokens, which the event
decoder accepts, so the statements blank those tokens before parsing and restore NaN
for the number fields that carried it."""

_INT_TYPES = "('UBIGINT', 'BIGINT')"
_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_TS_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _parsed(table: str) -> str:
    return f"""
raw AS (SELECT "partition", "offset", decode(value) AS txt FROM {table}),
v AS (
  SELECT "partition", "offset", txt,
         regexp_replace(txt, ':\\s*(NaN|-?Infinity)', ':null', 'g') AS s
  FROM raw
),
safe AS (
  SELECT "partition", "offset", txt, CASE WHEN json_valid(s) THEN s ELSE '{{}}' END AS s, json_valid(s) AS valid
  FROM v
),
ok AS (SELECT *, valid AND json_type(s) = 'OBJECT' AS readable FROM safe)"""


def _str(f: str) -> str:
    return f"CASE WHEN readable THEN json_extract_string(s, '$.{f}') END AS {f}"


def _int(f: str) -> str:
    return (f"CASE WHEN readable AND json_type(s, '$.{f}') IN {_INT_TYPES} "
            f"THEN try_cast(json_extract_string(s, '$.{f}') AS INTEGER) END AS {f}")


def _num(f: str) -> str:
    return (f"CASE WHEN readable AND regexp_matches(txt, '\"{f}\":\\s*NaN') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN readable AND json_type(s, '$.{f}') IN {_NUM_TYPES} "
            f"THEN CAST(json_extract_string(s, '$.{f}') AS DOUBLE) END AS {f}")


def _pickup_ts() -> str:
    return (f"CASE WHEN regexp_full_match(pickup_datetime, '{_TS_SHAPE}') "
            f"THEN CAST(CAST(pickup_datetime AS TIMESTAMP) AS TIMESTAMPTZ) END AS pickup_ts")


_TRIP_FIELDS = ", ".join([
    _str("pickup_datetime"), _str("dropoff_datetime"), _int("pickup_zone_id"), _int("dropoff_zone_id"),
    _num("passenger_count"), _num("trip_distance"), _num("fare_amount"), _num("total_amount"),
])
_BOOKING_FIELDS = ", ".join([
    _str("pickup_datetime"), _str("pickup_zone"), _str("drop_zone"), _str("booking_status"),
    _str("vehicle_type"), _num("ride_distance"), _num("booking_value"),
])

TRIP_EVENT_DECODE = "WITH" + _parsed("trip_topic") + f""",
fields AS (SELECT "partition", "offset", {_TRIP_FIELDS} FROM ok)
SELECT *, {_pickup_ts()} FROM fields"""

BOOKING_EVENT_DECODE = "WITH" + _parsed("booking_topic") + f""",
fields AS (SELECT "partition", "offset", {_BOOKING_FIELDS} FROM ok)
SELECT *, {_pickup_ts()} FROM fields"""


def _counts(decode_sql: str, minutes: int, zone: str, count_col: str) -> str:
    return f"""
WITH decoded AS ({decode_sql})
SELECT time_bucket(INTERVAL {minutes} MINUTE, pickup_ts) AS window_start,
       time_bucket(INTERVAL {minutes} MINUTE, pickup_ts) + INTERVAL {minutes} MINUTE AS window_end,
       {zone}, count(*) AS {count_col}
FROM decoded WHERE pickup_ts IS NOT NULL
GROUP BY 1, 2, 3"""


TRIP_STREAM_COUNTS = _counts(TRIP_EVENT_DECODE, 5, "pickup_zone_id", "trip_count")
BOOKING_STREAM_COUNTS = _counts(BOOKING_EVENT_DECODE, 15, "pickup_zone", "booking_count")


def _wire(ts: str) -> str:
    return (f"strftime({ts}, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond({ts}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(microsecond({ts}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")


def _jnum(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN isnan({c}) THEN 'NaN' "
            f"WHEN isinf({c}) AND {c} > 0 THEN 'Infinity' WHEN isinf({c}) THEN '-Infinity' "
            f"ELSE CAST({c} AS VARCHAR) END")


def _jval(c: str) -> str:
    return f"coalesce(CAST(to_json({c}) AS VARCHAR), 'null')"


def _object(cols: list[tuple[str, str]]) -> str:
    parts = [f"'\"{name}\":' || {expr}" for name, expr in cols]
    return "'{' || " + " || ',' || ".join(parts) + " || '}'"


TRIP_EVENT_PUBLISH = f"""
WITH e AS (
  SELECT {_wire('tpep_pickup_datetime')} AS pickup_datetime,
         {_wire('tpep_dropoff_datetime')} AS dropoff_datetime,
         PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id,
         CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 1.0 ELSE passenger_count END AS passenger_count,
         trip_distance, fare_amount, total_amount
  FROM taxi_trips
)
SELECT *, {_object([("pickup_datetime", _jval("pickup_datetime")), ("dropoff_datetime", _jval("dropoff_datetime")),
                    ("pickup_zone_id", _jval("pickup_zone_id")), ("dropoff_zone_id", _jval("dropoff_zone_id")),
                    ("passenger_count", _jnum("passenger_count")), ("trip_distance", _jnum("trip_distance")),
                    ("fare_amount", _jnum("fare_amount")), ("total_amount", _jnum("total_amount"))])} AS value
FROM e"""


def _booking_publish() -> str:
    from zonecast.plans.bookings_sql import BOOKING_TIMES_CTE

    return "WITH" + BOOKING_TIMES_CTE + f""",
e AS (
  SELECT strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
         pickup_location AS pickup_zone, drop_location AS drop_zone, booking_status,
         coalesce(vehicle_type, 'unknown') AS vehicle_type,
         CASE WHEN ride_distance IS NULL OR isnan(ride_distance) THEN 0.0 ELSE ride_distance END AS ride_distance,
         CASE WHEN booking_value IS NULL OR isnan(booking_value) THEN 0.0 ELSE booking_value END AS booking_value
  FROM timed
)
SELECT *, {_object([("pickup_datetime", _jval("pickup_datetime")), ("pickup_zone", _jval("pickup_zone")),
                    ("drop_zone", _jval("drop_zone")), ("booking_status", _jval("booking_status")),
                    ("vehicle_type", _jval("vehicle_type")), ("ride_distance", _jnum("ride_distance")),
                    ("booking_value", _jnum("booking_value"))])} AS value
FROM e"""


BOOKING_EVENT_PUBLISH = _booking_publish()

TRIP_PUBLISH_AND_COUNT = """
SELECT CAST(time_bucket(INTERVAL 5 MINUTE, tpep_pickup_datetime) AS TIMESTAMPTZ) AS window_start,
       CAST(time_bucket(INTERVAL 5 MINUTE, tpep_pickup_datetime) + INTERVAL 5 MINUTE AS TIMESTAMPTZ) AS window_end,
       PULocationID AS pickup_zone_id, count(*) AS trip_count
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3"""

# all columns of the live forecast but the prediction
TRIP_LIVE_FEATURES = f"""
WITH decoded AS ({TRIP_EVENT_DECODE}),
cells AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS start, pickup_zone_id AS zone_id, count(*) AS n
  FROM decoded WHERE pickup_ts IS NOT NULL AND pickup_zone_id IS NOT NULL GROUP BY 1, 2
),
closed AS (
  SELECT max(start) AS as_of FROM cells
  WHERE start + INTERVAL 15 MINUTE <= (SELECT max(pickup_ts) FROM decoded) - INTERVAL 10 MINUTE
),
latest AS (
  SELECT as_of, zone_id, n, row_number() OVER (PARTITION BY zone_id ORDER BY start DESC) AS place
  FROM cells, closed WHERE start <= as_of
)
SELECT as_of, zone_id, nullif(any_value(Zone), 'N/A') AS Zone, nullif(any_value(Borough), 'N/A') AS Borough,
       CAST(max(n) FILTER (WHERE place = 1) AS DOUBLE) AS lag_1, CAST(max(n) FILTER (WHERE place = 2) AS DOUBLE) AS lag_2,
       avg(n) FILTER (WHERE place <= 4) AS rolling_mean_4
FROM latest LEFT JOIN taxi_zones ON LocationID = zone_id
GROUP BY as_of, zone_id HAVING max(place) >= 4"""

TRIP_TOPIC_ARCHIVE = f"""
WITH decoded AS ({TRIP_EVENT_DECODE}),
copies AS (
  SELECT d.* REPLACE (passenger_count + 0.0 AS passenger_count, trip_distance + 0.0 AS trip_distance,
                      fare_amount + 0.0 AS fare_amount, total_amount + 0.0 AS total_amount), t."timestamp" AS arrived
  FROM decoded d JOIN trip_topic t USING ("partition", "offset")
  WHERE pickup_ts IS NOT NULL
)
SELECT CAST(pickup_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       first("partition" ORDER BY arrived, "partition", "offset") AS "partition",
       first("offset" ORDER BY arrived, "partition", "offset") AS "offset",
       count(*) AS copies, pickup_ts, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id,
       passenger_count, trip_distance, fare_amount, total_amount
FROM copies
GROUP BY ALL"""
