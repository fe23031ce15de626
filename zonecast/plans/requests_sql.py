"""DuckDB statements that state what the request validation jobs return."""

from zonecast.plans.bookings_sql import BOOKING_COUNTS_CTE
from zonecast.plans.exports_sql import _WS

_INT = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _int(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '{_INT}') THEN try_cast({t} AS INTEGER) END"


def _num(c: str) -> str:
    t = _trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite(try_cast({t} AS DOUBLE)) "
            f"THEN try_cast({t} AS DOUBLE) END")


_TYPED = f"""{_int('hour')} AS hour, {_int('day_of_week')} AS day_of_week,
         {_num('lag_1')} AS lag_1, {_num('lag_2')} AS lag_2, {_num('rolling_mean_4')} AS rolling_mean_4"""

TRIP_REQUEST_VALIDATION = f"""
WITH typed AS (
  SELECT request_id, {_int('zone_id')} AS zone_id, {_TYPED}
  FROM trip_requests
),
judged AS (
  SELECT *, CASE WHEN zone_id IS NULL THEN 'zone_id' WHEN hour IS NULL THEN 'hour'
                 WHEN day_of_week IS NULL THEN 'day_of_week' WHEN lag_1 IS NULL THEN 'lag_1'
                 WHEN lag_2 IS NULL THEN 'lag_2' WHEN rolling_mean_4 IS NULL THEN 'rolling_mean_4' END AS reject_reason
  FROM typed
)
SELECT request_id,
       CASE WHEN reject_reason IS NULL THEN zone_id END AS zone_id,
       CASE WHEN reject_reason IS NULL THEN hour END AS hour,
       CASE WHEN reject_reason IS NULL THEN day_of_week END AS day_of_week,
       CASE WHEN reject_reason IS NULL THEN lag_1 END AS lag_1,
       CASE WHEN reject_reason IS NULL THEN lag_2 END AS lag_2,
       CASE WHEN reject_reason IS NULL THEN rolling_mean_4 END AS rolling_mean_4,
       reject_reason
FROM judged"""

BOOKING_REQUEST_VALIDATION = "WITH" + BOOKING_COUNTS_CTE + f""",
typed AS (
  SELECT request_id, zone_name, {_TYPED}
  FROM booking_requests
),
judged AS (
  SELECT t.*, d.zone_id AS dict_id,
         CASE WHEN t.zone_name IS NULL THEN 'zone_name' WHEN hour IS NULL THEN 'hour'
              WHEN day_of_week IS NULL THEN 'day_of_week' WHEN lag_1 IS NULL THEN 'lag_1'
              WHEN lag_2 IS NULL THEN 'lag_2' WHEN rolling_mean_4 IS NULL THEN 'rolling_mean_4'
              WHEN d.zone_id IS NULL THEN 'Unknown zone: ' || t.zone_name END AS reject_reason
  FROM typed t LEFT JOIN dictionary d ON d.zone_name = t.zone_name
)
SELECT request_id, zone_name,
       CASE WHEN reject_reason IS NULL THEN dict_id END AS zone_id,
       CASE WHEN reject_reason IS NULL THEN hour END AS hour,
       CASE WHEN reject_reason IS NULL THEN day_of_week END AS day_of_week,
       CASE WHEN reject_reason IS NULL THEN lag_1 END AS lag_1,
       CASE WHEN reject_reason IS NULL THEN lag_2 END AS lag_2,
       CASE WHEN reject_reason IS NULL THEN rolling_mean_4 END AS rolling_mean_4,
       reject_reason
FROM judged"""
