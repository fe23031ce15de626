"""Request validation jobs over the received trip and booking scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.requests import validate_booking_requests, validate_trip_requests
from zonecast.sources.tables import read_table


def trip_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip requests by zone id, with the first failing field as the reason."""
    return validate_trip_requests(read_table(spark, data_dir, "trip_requests"))


def booking_request_validation(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Typed booking requests by zone name; names unknown to the zone dictionary are
    rejected. The dictionary saved with the booking model is used when one exists,
    otherwise it is fitted on the bookings."""
    if dictionary is None:
        from zonecast.plans.models import booking_dictionary

        dictionary = booking_dictionary(spark, data_dir)
    return validate_booking_requests(read_table(spark, data_dir, "booking_requests"), dictionary)
