"""Dataset profiles.

Every stage (counting, densifying, features, training, forecasting, streaming) is written
once and parameterised by a profile. Two profiles ship: numeric taxi zones (trips) and
named booking zones (bookings).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class DemandProfile:
    name: str
    # batch demand
    zone_col: str                      # key of the demand series: zone_id or zone_name
    start: str | None                  # inclusive pickup-time lower bound, or None for all rows
    end: str | None                    # exclusive pickup-time upper bound
    bucket_minutes: int                # batch bucket width
    # model
    features: tuple[str, ...]          # ordered model inputs
    trees: int
    depth: int
    learning_rate: float
    split_quantile: float
    min_history: int                   # non-empty windows a zone needs before it is forecast
    top_k: int                         # ranked forecast length
    chart_k: int                       # chart series length
    # stream
    topic: str                         # broker topic name
    topic_table: str                   # offline copy of the topic in a data folder
    stream_zone_col: str
    stream_count_col: str
    stream_window_minutes: int
    watermark_minutes: int
    # columns of the trip table that hold an event's time and zone; None for bookings
    trip_time: str | None = None
    trip_zone: str | None = None

    @property
    def bucket(self) -> str:
        return f"{self.bucket_minutes} minutes"

    @property
    def stream_window(self) -> str:
        return f"{self.stream_window_minutes} minutes"

    @property
    def watermark(self) -> str:
        return f"{self.watermark_minutes} minutes"


TRIP_FEATURES = ("zone_id", "hour", "day_of_week", "is_weekend", "lag_1", "lag_2", "rolling_mean_4")
BOOKING_FEATURES = ("zone_id", "hour", "day_of_week", "lag_1", "lag_2", "rolling_mean_4")

TRIPS = DemandProfile(
    name="trips",
    zone_col="zone_id",
    start="2024-01-01 00:00:00",
    end="2024-01-15 00:00:00",
    bucket_minutes=15,
    features=TRIP_FEATURES,
    trees=80,
    depth=4,
    learning_rate=0.1,
    split_quantile=0.8,
    min_history=4,
    top_k=20,
    chart_k=15,
    topic="trip-events",
    topic_table="trip_topic",
    stream_zone_col="pickup_zone_id",
    stream_count_col="trip_count",
    stream_window_minutes=5,
    watermark_minutes=10,
    trip_time="tpep_pickup_datetime",
    trip_zone="PULocationID",
)

#: The same trips, counted where and when they end.
ARRIVALS = replace(TRIPS, name="arrivals", trip_time="tpep_dropoff_datetime", trip_zone="DOLocationID")

BOOKINGS = DemandProfile(
    name="bookings",
    zone_col="zone_name",
    start=None,
    end=None,
    bucket_minutes=15,
    features=BOOKING_FEATURES,
    trees=100,
    depth=5,
    learning_rate=0.1,
    split_quantile=0.8,
    min_history=4,
    top_k=20,
    chart_k=15,
    topic="trip-events-india",
    topic_table="booking_topic",
    stream_zone_col="pickup_zone",
    stream_count_col="booking_count",
    stream_window_minutes=15,
    watermark_minutes=30,
)
