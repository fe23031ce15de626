"""zonecast: demand measurement and forecasting by zone and time window on Apache Spark.

The package turns raw trip or booking records into per-zone demand series, trains
gradient-boosted models that predict the next window's demand, and scores and
ranks zones, all as DataFrame, Structured Streaming and MLlib plans.

Layout:
    sources/    readers for trips, bookings, the zone lookup, CSV exports, topics, requests
    functions/  column expressions: time buckets, calendar fields, strict text parsing, JSON events
    operators/  DataFrame -> DataFrame building blocks: demand counts, panels, features, splits
    plans/      end-to-end jobs, one function per published query, taking (spark, data_dir)
    streaming/  event publishing and watermarked windowed counts with an upserted result table
"""

from zonecast.profiles import BOOKINGS, TRIPS, DemandProfile

__all__ = ["BOOKINGS", "TRIPS", "DemandProfile"]
