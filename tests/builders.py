"""Small input tables written by tests, in the layout the jobs read (one Parquet file per
table in a folder). Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

TRIP_TYPES = pa.schema([
    ("VendorID", pa.int32()), ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.float64()),
    ("trip_distance", pa.float64()), ("PULocationID", pa.int32()), ("DOLocationID", pa.int32()),
    ("fare_amount", pa.float64()), ("total_amount", pa.float64()),
])

TOPIC_TYPES = pa.schema([
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("value", pa.binary()),
])


def write_table(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))


def trip(pickup: dt.datetime, zone: int | None, **extra) -> dict:
    row = {
        "VendorID": 1, "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=9),
        "passenger_count": 1.0, "trip_distance": 1.5, "PULocationID": zone, "DOLocationID": 7,
        "fare_amount": 9.5, "total_amount": 12.0,
    }
    row.update(extra)
    return row


def trips_from_grid(start: dt.datetime, grid: dict[int, list[int]], minutes: int = 15) -> list[dict]:
    """``grid[zone][i]`` trips in bucket i after ``start``."""
    rows = []
    for zone, counts in grid.items():
        for i, n in enumerate(counts):
            for k in range(n):
                rows.append(trip(start + dt.timedelta(minutes=minutes * i, seconds=30 + k), zone))
    return rows


BOOKING_TYPES = pa.schema([
    ("booking_date", pa.string()), ("booking_time", pa.string()), ("booking_id", pa.string()),
    ("booking_status", pa.string()), ("customer_id", pa.string()), ("vehicle_type", pa.string()),
    ("pickup_location", pa.string()), ("drop_location", pa.string()), ("avg_vtat", pa.float64()),
    ("avg_ctat", pa.float64()), ("canceled_rides_by_customer", pa.bool_()),
    ("reason_for_canceling_by_customer", pa.string()), ("canceled_rides_by_driver", pa.bool_()),
    ("reason_for_canceling_by_driver", pa.string()), ("incomplete_rides", pa.bool_()),
    ("incomplete_rides_reason", pa.string()), ("booking_value", pa.float64()), ("ride_distance", pa.float64()),
    ("driver_ratings", pa.float64()), ("customer_rating", pa.float64()),
])


def booking(when: dt.datetime, zone: str | None, n: int, status: str = "Success") -> dict:
    return {
        "booking_date": when.strftime("%Y-%m-%d"), "booking_time": when.strftime("%H:%M"),
        "booking_id": f"CNR{n:09d}", "booking_status": status, "customer_id": f"CUST{n % 999999:06d}",
        "vehicle_type": "Auto", "pickup_location": zone, "drop_location": "Quay", "avg_vtat": None, "avg_ctat": None,
        "canceled_rides_by_customer": status == "Canceled by Customer", "reason_for_canceling_by_customer": None,
        "canceled_rides_by_driver": False, "reason_for_canceling_by_driver": None, "incomplete_rides": False,
        "incomplete_rides_reason": None, "booking_value": 100.0, "ride_distance": 3.5,
        "driver_ratings": None, "customer_rating": None,
    }
