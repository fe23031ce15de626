"""Declared schemas and readers for the trip, booking, lookup, topic and request tables.

A data folder holds one Parquet table per name (``<data_dir>/<name>.parquet``). Reading
with the declared schema keeps types stable whatever the files say, and lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# The 20 booking export fields, in file order, with their column names and types.
BOOKING_FIELDS = [
    ("Date", "booking_date", T.StringType()),
    ("Time", "booking_time", T.StringType()),
    ("Booking ID", "booking_id", T.StringType()),
    ("Booking Status", "booking_status", T.StringType()),
    ("Customer ID", "customer_id", T.StringType()),
    ("Vehicle Type", "vehicle_type", T.StringType()),
    ("Pickup Location", "pickup_location", T.StringType()),
    ("Drop Location", "drop_location", T.StringType()),
    ("Avg VTAT", "avg_vtat", T.DoubleType()),
    ("Avg CTAT", "avg_ctat", T.DoubleType()),
    ("Canceled Rides by Customer", "canceled_rides_by_customer", T.BooleanType()),
    ("Reason for canceling by Customer", "reason_for_canceling_by_customer", T.StringType()),
    ("Canceled Rides by Driver", "canceled_rides_by_driver", T.BooleanType()),
    ("Reason for canceling by Driver", "reason_for_canceling_by_driver", T.StringType()),
    ("Incomplete Rides", "incomplete_rides", T.BooleanType()),
    ("Incomplete Rides Reason", "incomplete_rides_reason", T.StringType()),
    ("Booking Value", "booking_value", T.DoubleType()),
    ("Ride Distance", "ride_distance", T.DoubleType()),
    ("Driver Ratings", "driver_ratings", T.DoubleType()),
    ("Customer Rating", "customer_rating", T.DoubleType()),
]

BOOKINGS_SCHEMA = T.StructType([T.StructField(col, typ) for _, col, typ in BOOKING_FIELDS])
BOOKING_EXPORT_HEADER = ",".join(name for name, _, _ in BOOKING_FIELDS)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def _request_schema(zone_field: str) -> T.StructType:
    return T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
        + [T.StructField(c, T.StringType())
           for c in (zone_field, "hour", "day_of_week", "lag_1", "lag_2", "rolling_mean_4")]
    )


TRIP_REQUESTS_SCHEMA = _request_schema("zone_id")
BOOKING_REQUESTS_SCHEMA = _request_schema("zone_name")

SCHEMAS = {
    "taxi_trips": TRIPS_SCHEMA,
    "taxi_zones": ZONES_SCHEMA,
    "ride_bookings": BOOKINGS_SCHEMA,
    "booking_csv_lines": CSV_LINES_SCHEMA,
    "trip_topic": TOPIC_SCHEMA,
    "booking_topic": TOPIC_SCHEMA,
    "trip_requests": TRIP_REQUESTS_SCHEMA,
    "booking_requests": BOOKING_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the named tables, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_bookings")


def read_booking_csv(spark: SparkSession, path: str) -> DataFrame:
    """A repaired booking CSV export (header line, 20 fields) with the declared schema.
    Empty fields are missing; header names with spaces map to the column names."""
    return spark.read.csv(path, schema=BOOKINGS_SCHEMA, header=True, escape='"', mode="PERMISSIVE")


def clean_zone_lookup(zones: DataFrame) -> DataFrame:
    """Zone lookup with the exact text ``N/A`` read as missing (case-sensitive, untrimmed).
    Repeated zone names stay on their own ids; LocationID is the only key."""
    return zones.select(
        F.col("LocationID").cast("int").alias("LocationID"),
        *[F.nullif(F.col(c), F.lit("N/A")).alias(c) for c in ("Borough", "Zone", "service_zone")],
    )


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_zone_lookup(read_table(spark, data_dir, "taxi_zones"))


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as published: quoted CSV with a header; ``N/A`` is missing."""
    raw = spark.read.csv(path, schema=ZONES_SCHEMA, header=True, nullValue="N/A")
    return clean_zone_lookup(raw)
