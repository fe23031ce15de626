"""DuckDB statements that state what the export repair and parse jobs return."""

from zonecast.plans.bookings_sql import BOOKING_HISTORY_CTE
from zonecast.sources.tables import BOOKING_EXPORT_HEADER, BOOKING_FIELDS

# Unicode White_Space plus the ASCII information separators, as Python's str.strip() sees it.
_WS = r"[\t\n\x0B\f\r\x1c-\x1f \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

REPAIRED_LINES_CTE = f"""
repaired AS (
  SELECT line_no,
         regexp_replace(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), '^"+|"+$', '', 'g') AS line
  FROM booking_csv_lines
)"""

BOOKING_CSV_REPAIR = "WITH" + REPAIRED_LINES_CTE + "\nSELECT line_no, line FROM repaired"

_FIELD = r'"(?:[^"]|"")*"|[^",]*'
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _column(i: int, col: str, typ) -> tuple[str, str]:
    f = f"nullif(f[{i}], '')"
    kind = typ.simpleString()
    if kind == "boolean":
        return (f"CASE {f} WHEN 'True' THEN true WHEN 'False' THEN false END AS {col}",
                f"({f} IS NULL OR {f} IN ('True', 'False'))")
    if kind == "double":
        return (f"CAST({f} AS DOUBLE) AS {col}",
                f"({f} IS NULL OR (regexp_full_match({f}, '{_NUMBER}') AND isfinite(CAST({f} AS DOUBLE))))")
    return f"{f} AS {col}", "true"


_COLS = [_column(i + 1, col, typ) for i, (_, col, typ) in enumerate(BOOKING_FIELDS)]

BOOKING_LINE_PARSE = "WITH" + REPAIRED_LINES_CTE + f""",
body AS (SELECT * FROM repaired WHERE line <> '' AND line <> '{BOOKING_EXPORT_HEADER}'),
parts AS (
  SELECT line_no,
         regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS rfc,
         list_transform(regexp_extract_all(',' || line, ',({_FIELD})', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM body
),
shaped AS (SELECT * FROM parts WHERE rfc AND len(f) = {len(BOOKING_FIELDS)})
SELECT line_no, {", ".join(c for c, _ in _COLS)}
FROM shaped
WHERE {" AND ".join(g for _, g in _COLS)}"""

# all columns of the forecast from the export but the prediction and the rank
BOOKING_EXPORT_FEATURES = f"WITH ride_bookings AS ({BOOKING_LINE_PARSE}), {BOOKING_HISTORY_CTE}" + """
SELECT h.zone_name, d.zone_id, (SELECT as_of FROM t) AS as_of,
       CAST(max(trip_count) FILTER (WHERE rn = 1) AS DOUBLE) AS lag_1,
       CAST(max(trip_count) FILTER (WHERE rn = 2) AS DOUBLE) AS lag_2,
       avg(trip_count) FILTER (WHERE rn <= 4) AS rolling_mean_4
FROM hist h JOIN dictionary d USING (zone_name)
WHERE h.n >= 4
GROUP BY h.zone_name, d.zone_id"""
