"""Demand counts per (time bucket, zone) and the gap-free demand panel.

Scale notes
-----------
* Counting is one ``groupBy(bucket, zone)``; Spark's partial aggregation collapses rows
  map-side, so a zone holding a third of all events costs one partial row per task and
  bucket, not a hot shuffle partition.
* The panel is zones x buckets. It is generated per zone with ``explode(sequence(...))``
  (no cross join) from zones that are already hash-partitioned by key, then filled from
  the counts by a union and a per-cell sum in the same stage, so neither the fill nor the
  per-zone window functions that follow shuffle the grid. Each zone contributes exactly one row per bucket, so zone
  partitions are balanced however skewed the raw events are; the panel's size is set by
  zones and time span, not by event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import date_and_clock
from zonecast.functions.timefn import floor_to_bucket, minute_label, ntz_literal
from zonecast.profiles import DemandProfile

WINDOW = "pickup_window"
COUNT = "trip_count"


def trip_events_in_range(trips: DataFrame, profile: DemandProfile) -> DataFrame:
    """Trips whose time (pickup, or drop-off for arrivals) lies in the profile's half-open range, with a non-null zone.
    The range compares the stored column with folded literals, so it reaches the scan."""
    ts, zone = F.col(profile.trip_time), F.col(profile.trip_zone)
    cond = zone.isNotNull() & ts.isNotNull()
    if profile.start is not None:
        cond = cond & (ts >= ntz_literal(profile.start))
    if profile.end is not None:
        cond = cond & (ts < ntz_literal(profile.end))
    return trips.where(cond).select(ts.alias("event_time"), zone.alias("zone_id"))


def booking_pickup_times(bookings: DataFrame) -> DataFrame:
    """Each booking with its pickup time; rows with an unusable date or time get a null
    time and ``valid_time = false`` (quarantined, never a failed job)."""
    pickup = date_and_clock(F.col("booking_date"), F.col("booking_time"))
    return bookings.select(
        "booking_id", "booking_status", "pickup_location",
        pickup.alias("pickup_datetime"),
        pickup.isNotNull().alias("valid_time"),
    )


def booking_events(bookings: DataFrame) -> DataFrame:
    """Bookings of every status with a valid time and a non-null zone name (names are
    compared exactly: case, spaces and Unicode form make distinct zones)."""
    timed = booking_pickup_times(bookings)
    return timed.where(F.col("valid_time") & F.col("pickup_location").isNotNull()).select(
        F.col("pickup_datetime").alias("event_time"), F.col("pickup_location").alias("zone_name")
    )


def demand_counts(events: DataFrame, zone_col: str, minutes: int) -> DataFrame:
    """Rows per (bucket, zone): ``event_time`` floored to ``minutes``; only non-empty cells."""
    return (
        events.groupBy(floor_to_bucket(F.col("event_time"), minutes).alias(WINDOW), F.col(zone_col))
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def window_bounds(counts: DataFrame) -> tuple[str, str] | None:
    """First and last non-empty bucket as text (two scalars from one aggregate)."""
    row = counts.agg(F.min(WINDOW).cast("string").alias("lo"), F.max(WINDOW).cast("string").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def latest_window(counts: DataFrame) -> str | None:
    bounds = window_bounds(counts)
    return None if bounds is None else bounds[1]


def demand_windows(counts: DataFrame) -> DataFrame:
    """Distinct non-empty buckets with a minute label; the greatest is the default
    forecast time."""
    latest = latest_window(counts)
    windows = counts.select(WINDOW).distinct()
    is_latest = (F.col(WINDOW) == ntz_literal(latest)) if latest else F.lit(False)
    return windows.select(WINDOW, minute_label(F.col(WINDOW)).alias("label"), is_latest.alias("is_latest"))


def dense_panel(
    counts: DataFrame,
    zone_col: str,
    minutes: int,
    extra_cols: tuple[str, ...] = (),
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Every bucket from the first to the last non-empty one (both included) for every
    zone that has a count, with 0 where nothing happened.

    ``extra_cols`` are per-zone attributes carried from ``counts`` (for example a zone
    name next to its id); ``carried`` are per-cell columns of ``counts`` that stay on
    their cell and are null on the filled-in empty cells.

    The grid rows (count 0) and the non-empty cells are unioned and summed per cell. Both
    inputs are hash-partitioned by zone alone, and an aggregate (unlike a join) accepts
    that partitioning for its (zone, bucket) key, so the grid is generated, filled and
    handed to the per-zone windows downstream in one stage: only the already-aggregated
    counts are shuffled, never the zones x buckets grid."""
    bounds = window_bounds(counts)
    keys = [zone_col, *extra_cols]
    if bounds is None:
        return counts.select(WINDOW, *keys, COUNT, *carried).limit(0)
    lo, hi = bounds
    types = {f.name: f.dataType for f in counts.schema.fields}
    zones = counts.select(*keys).distinct().repartition(zone_col)
    # stretches of 96 buckets first, then their buckets: no array grows with the time span's buckets
    step, stretch = F.expr(f"INTERVAL {minutes} MINUTES"), F.expr(f"INTERVAL {96 * minutes} MINUTES")
    starts = zones.select(*keys, F.explode(F.sequence(ntz_literal(lo), ntz_literal(hi), stretch)).alias("_start"))
    grid = starts.select(
        *keys, F.explode(F.sequence("_start", F.least(F.col("_start") + stretch - step, ntz_literal(hi)), step)).alias(WINDOW),
        F.lit(0).cast("long").alias(COUNT),
        *[F.lit(None).cast(types[c]).alias(c) for c in carried],
    )
    cells = counts.select(*keys, WINDOW, F.col(COUNT).cast("long").alias(COUNT), *carried).repartition(zone_col)
    panel = grid.unionByName(cells).groupBy(*keys, WINDOW).agg(
        F.sum(COUNT).alias(COUNT), *[F.max(c).alias(c) for c in carried]
    )
    return panel.select(WINDOW, *keys, COUNT, *carried)


def bucket_count(bounds: tuple[str, str] | None, minutes: int) -> int:
    """Number of buckets from the first to the last non-empty one: a bound on any
    per-bucket table, known before it is built."""
    if bounds is None:
        return 0
    import datetime as dt

    lo, hi = (dt.datetime.fromisoformat(b) for b in bounds)
    return int((hi - lo).total_seconds() // (60 * minutes)) + 1


def top_cells(counts: DataFrame, zone_col: str, k: int) -> DataFrame:
    """The ``k`` busiest cells, ties by earlier window then zone; ranked 1..k.
    ``orderBy().limit()`` runs as a distributed top-k (TakeOrderedAndProject)."""
    top = counts.orderBy(F.col(COUNT).desc(), F.col(WINDOW).asc(), F.col(zone_col).asc()).limit(k)
    return number_rows(top, [F.col(COUNT).desc(), F.col(WINDOW).asc(), F.col(zone_col).asc()], "rank").select(
        "rank", WINDOW, zone_col, COUNT
    )


def number_rows(small: DataFrame, order: list, name: str) -> DataFrame:
    """1-based position in ``order`` for an already-limited (bounded) frame."""
    from pyspark.sql import Window

    return small.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
