"""Ride events on the wire: building them from tables, publishing, and decoding.

Events are flat UTF-8 JSON objects with a fixed field order, unkeyed. Building and
decoding are projections (``to_json`` / ``from_json``), so they run inside code
generation on a whole table or on a stream. Decoding never fails on a bad record:
unreadable JSON gives all fields null, and a field of the wrong type gives null for that
field only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.text import date_and_clock
from zonecast.functions.timefn import micros_to_ntz, ntz_micros, utc_event_time, wire_text

TRIP_EVENT_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("pickup_zone_id", T.IntegerType()),
    T.StructField("dropoff_zone_id", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

BOOKING_EVENT_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("drop_zone", T.StringType()),
    T.StructField("booking_status", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("ride_distance", T.DoubleType()),
    T.StructField("booking_value", T.DoubleType()),
])


def _missing_to(value: Column, default: float) -> Column:
    """Null or NaN becomes ``default``; every other value, 0.0 included, is kept."""
    return F.when(value.isNull() | F.isnan(value), F.lit(default)).otherwise(value)


def _json(schema: T.StructType, numeric: list[str]) -> Column:
    """The event as JSON with every field present (nulls written as null). Non-finite
    numbers are written as bare ``NaN`` / ``Infinity`` tokens, as the decoder and common
    JSON readers expect, instead of quoted strings; the rewrite only runs on the rare
    rows that hold such a number."""
    text = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]), {"ignoreNullFields": "false"})
    keys = "|".join(numeric)
    non_finite = F.lit(False)
    for c in numeric:
        non_finite = non_finite | F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
    fixed = F.regexp_replace(text, f'"({keys})":"(NaN|-?Infinity)"', '"$1":$2')
    return F.when(F.coalesce(non_finite, F.lit(False)), fixed).otherwise(text)


DECODE_METRICS = "decoded_records"

TRIP_NUMBERS = ["passenger_count", "trip_distance", "fare_amount", "total_amount"]
BOOKING_NUMBERS = ["ride_distance", "booking_value"]


def with_value(fields: DataFrame) -> DataFrame:
    """Add ``value``, the JSON message, to trip or booking event fields."""
    if "dropoff_datetime" in fields.columns:
        return fields.withColumn("value", _json(TRIP_EVENT_SCHEMA, TRIP_NUMBERS))
    return fields.withColumn("value", _json(BOOKING_EVENT_SCHEMA, BOOKING_NUMBERS))


def trip_events(trips: DataFrame) -> DataFrame:
    """One event per trip row (repeats included): timestamps as wire text, zone ids,
    ``passenger_count`` defaulting to 1.0, money and distance as stored. ``_order`` is
    the pickup time used to send in time order; :func:`with_value` adds the message."""
    return trips.select(
        F.col("tpep_pickup_datetime").alias("_order"),
        F.monotonically_increasing_id().alias("_seq"),
        wire_text(F.col("tpep_pickup_datetime")).alias("pickup_datetime"),
        wire_text(F.col("tpep_dropoff_datetime")).alias("dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("pickup_zone_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_zone_id"),
        _missing_to(F.col("passenger_count"), 1.0).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )


def booking_events(bookings: DataFrame) -> DataFrame:
    """One event per booking row: pickup time as ``yyyy-MM-dd HH:mm:ss`` (null when the
    date or time is unusable), names and status as stored, vehicle ``unknown`` when
    missing, distance and value 0.0 when missing."""
    pickup = date_and_clock(F.col("booking_date"), F.col("booking_time"))
    return bookings.select(
        pickup.alias("_order"),
        F.monotonically_increasing_id().alias("_seq"),
        wire_text(pickup).alias("pickup_datetime"),
        F.col("pickup_location").alias("pickup_zone"),
        F.col("drop_location").alias("drop_zone"),
        "booking_status",
        F.coalesce(F.col("vehicle_type"), F.lit("unknown")).alias("vehicle_type"),
        _missing_to(F.col("ride_distance"), 0.0).alias("ride_distance"),
        _missing_to(F.col("booking_value"), 0.0).alias("booking_value"),
    )


def _send_order() -> list[Column]:
    """Pickup time, missing last, then the row's position in its input split. Equal
    times may go in any order; the position spreads a time (or the missing time) shared
    by a large share of rows over many range partitions instead of one task, and it is
    the same when a task is retried, because the input splits are."""
    return [F.col("_order").asc_nulls_last(), F.col("_seq").asc()]


def in_portions(events: DataFrame, portions: int) -> Iterator[DataFrame]:
    """The events in about equal portions, each later than the one before; those without a time come last."""
    time, cuts = F.col("_order"), []
    if portions > 1:
        shares = [k / portions for k in range(1, portions)]
        cuts = sorted(set(events.agg(F.percentile_approx(ntz_micros(time), shares)).first()[0] or []))
    for low, high in zip([None, *cuts], [*cuts, None]):
        inside = F.lit(True) if low is None else time >= micros_to_ntz(F.lit(low))
        yield events.where(inside | time.isNull() if high is None else inside & (time < micros_to_ntz(F.lit(high))))


@dataclass(frozen=True)
class TopicSink:
    """Where published events go: a broker topic, or a folder of JSON lines offline."""

    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    replace: bool = False  # offline only: replace earlier output in ``folder``
    compression: str | None = None  # offline only: of the files, such as gzip; Spark reads them all the same


def publish(events: DataFrame, sink: TopicSink) -> int:
    """Write each event's ``value`` as one message and return how many were written.

    The events are range-partitioned by pickup time (ties spread by input position) and sorted
    within each partition, so every writer task sends its time slice in order and part
    files follow each other in time. A parallel writer has no single global send order;
    the stream's watermark tolerates the overlap between concurrently written slices. The
    count is observed during the write itself (no second pass)."""
    ordered = with_value(events.repartitionByRange(*_send_order()).sortWithinPartitions(*_send_order()))
    seen = Observation("published")
    observed = ordered.observe(seen, F.count(F.lit(1)).alias("events"))
    if sink.bootstrap_servers:
        (observed.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", sink.bootstrap_servers)
         .option("topic", sink.topic)
         .save())
    elif sink.folder:
        observed.select("value").write.mode("overwrite" if sink.replace else "errorifexists").text(
            sink.folder, compression=sink.compression)
    else:
        raise ValueError("TopicSink needs bootstrap_servers or folder")
    return int(seen.get.get("events", 0))


def decode(
    records: DataFrame,
    schema: T.StructType,
    keep: tuple[str, ...] = (),
    observe: Observation | str | None = None,
) -> DataFrame:
    """Topic records -> ``partition, offset``, any ``keep`` columns, the typed event
    fields and ``pickup_ts`` (the pickup text as a UTC instant, null when unreadable).
    Works on batch and streaming frames.

    With ``observe`` (an ``Observation`` or a metric name), the job also counts the ``records``
    read, those whose JSON could not be read and those with a pickup time, while it runs: no extra pass.
    Named metrics reach query listeners and a stream's progress (``observedMetrics``)."""
    quoted = [F.col("value").cast("string").rlike(rf'"{f.name}"\s*:\s*"').alias(f"_quoted_{f.name}")
              for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    parsed = records.select("partition", "offset", *keep, _message(schema).alias("_e"), *quoted)
    pickup = utc_event_time(F.col("_e.pickup_datetime"))
    if observe is not None:
        parsed = parsed.observe(
            observe,
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_e").isNull(), 1)).alias("unreadable"),
            F.count(pickup).alias("timed"),
        )
    # the JSON reader takes a quoted NaN for a number
    fields = [F.when(~(F.col(f"_quoted_{f.name}")), F.col(f"_e.{f.name}")).alias(f.name) if isinstance(f.dataType, T.DoubleType)
              else F.col(f"_e.{f.name}") for f in schema.fields]
    return parsed.select("partition", "offset", *keep, *fields, pickup.alias("pickup_ts"))


def _message(schema: T.StructType | str) -> Column:
    """The message's object, or null if the message is anything else than one object. The JSON reader
    ignores what follows an object, so the message is read as a field before another one. That one holds
    a hash of the message, which is only found if the message ends where its object does."""
    kind = schema.simpleString() if isinstance(schema, T.StructType) else schema
    end = F.xxhash64("value")
    whole = F.from_json(
        F.concat(F.lit('{"event":'), F.col("value").cast("string"), F.lit(',"end":'), end.cast("string"), F.lit("}")),
        f"event {kind}, end bigint")
    return F.when(whole["end"] == end, whole["event"])


def unreadable(records: DataFrame) -> Column:
    """True where the message is not a single JSON object (malformed, truncated or followed by more)."""
    return _message("map<string,string>").isNull()


def count_unreadable(records: DataFrame) -> int:
    return records.agg(F.count(F.when(unreadable(records), 1))).first()[0]
