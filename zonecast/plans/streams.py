"""Event publishing, topic decoding and streaming count jobs for both profiles.

Offline, ``data_dir`` holds the topics' broker records (``trip_topic``,
``booking_topic``) and the streams read them through the file source; with a broker,
pass a :class:`~zonecast.streaming.counts.TopicSource` with ``bootstrap_servers``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.profiles import BOOKINGS, TRIPS, DemandProfile
from zonecast.sources.tables import read_bookings, read_table, read_trips, table_path
from zonecast.streaming import counts as C
from zonecast.streaming import events as E
from zonecast.streaming.archive import TopicArchive
from zonecast.workspace import fingerprint, fresh_path, job_path, move_folder, new_version, path_signature

log = logging.getLogger(__name__)


def _publish(spark: SparkSession, events: DataFrame, profile: DemandProfile, data_dir: str, sink) -> DataFrame:
    """Publish the events in send order, store how many there were (see
    :func:`published_counts`) and return them, in no particular order."""
    base = job_path(spark, "topics", profile.topic, fingerprint(data_dir))
    # plain, the lines take several times the room of the table, as each repeats its field names
    sink = sink or E.TopicSink(topic=profile.topic, folder=new_version(base), compression="gzip")
    published = E.publish(events, sink)
    _store_published(spark, data_dir, profile, sink.folder or sink.topic, published)
    return E.with_value(events.drop("_order", "_seq"))


def _store_published(spark: SparkSession, data_dir: str, profile: DemandProfile, destination: str, published: int) -> None:
    log.info("published %d %s events to %s", published, profile.name, destination)
    report = spark.createDataFrame([(destination, published)], "destination string, events long")
    report.withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(
        f"{job_path(spark, 'topics', profile.topic, fingerprint(data_dir))}-published")


def published_counts(spark: SparkSession, data_dir: str, profile: DemandProfile) -> DataFrame:
    """``destination``, number of ``events`` and ``published_at`` of every publishing run."""
    return spark.read.parquet(f"{job_path(spark, 'topics', profile.topic, fingerprint(data_dir))}-published")


def trip_event_publish(spark: SparkSession, data_dir: str, sink: E.TopicSink | None = None) -> DataFrame:
    """Publish every trip row as a JSON trip event in pickup-time order (to the topic,
    or offline to a folder of JSON lines) and return the events."""
    return _publish(spark, E.trip_events(read_trips(spark, data_dir)), TRIPS, data_dir, sink)


def booking_event_publish(spark: SparkSession, data_dir: str, sink: E.TopicSink | None = None) -> DataFrame:
    """Publish every booking row as a JSON booking event in pickup-time order."""
    return _publish(spark, E.booking_events(read_bookings(spark, data_dir)), BOOKINGS, data_dir, sink)


def trip_event_decode(spark: SparkSession, data_dir: str, observe=E.DECODE_METRICS) -> DataFrame:
    """Every trip topic record decoded into typed fields and its UTC pickup time; bad
    records give nulls, never a failure. While the result is computed, the number of
    records whose JSON could not be read is observed under ``observe``."""
    records = read_table(spark, data_dir, TRIPS.topic_table)
    return E.decode(records, E.TRIP_EVENT_SCHEMA, observe=observe)


def booking_event_decode(spark: SparkSession, data_dir: str, observe=E.DECODE_METRICS) -> DataFrame:
    """Every booking topic record decoded into typed fields and its UTC pickup time,
    with the unreadable-record count observed as for trips."""
    records = read_table(spark, data_dir, BOOKINGS.topic_table)
    return E.decode(records, E.BOOKING_EVENT_SCHEMA, observe=observe)


def _count(spark: SparkSession, data_dir: str, profile: DemandProfile, source=None) -> DataFrame:
    source = source or C.table_topic(spark, data_dir, profile.topic_table)
    run = C.count_topic(spark, source, profile, fresh_path(spark, "streams", profile.name))
    for report in run.reports().collect():
        log.info("%s stream: %d of %d records dropped by the watermark, %d unreadable",
                 profile.name, report["late"], report["records"], report["unreadable"])
    return run.counts()


def trip_stream_counts(spark: SparkSession, data_dir: str, source: C.TopicSource | None = None) -> DataFrame:
    """Final count per (5-minute window, zone id) over the whole trip topic, read from
    the earliest offset in one trigger with a 10-minute watermark."""
    return _count(spark, data_dir, TRIPS, source)


def booking_stream_counts(spark: SparkSession, data_dir: str, source: C.TopicSource | None = None) -> DataFrame:
    """Final count per (15-minute window, zone name) over the whole booking topic, with
    a 30-minute watermark."""
    return _count(spark, data_dir, BOOKINGS, source)


def _replay(spark: SparkSession, data_dir: str, profile: DemandProfile, slices: int) -> C.StreamRun:
    topic = read_table(spark, data_dir, profile.topic_table)
    return C.replay(spark, topic, profile, fresh_path(spark, "replays", profile.name), slices)


def trip_stream_changelog(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Every change the update-mode trip count emitted while the topic was replayed in
    broker-time slices: batch id, window, zone and running count."""
    return _replay(spark, data_dir, TRIPS, slices).changelog()


def booking_stream_changelog(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    return _replay(spark, data_dir, BOOKINGS, slices).changelog()


def trip_stream_late_rows(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Trip records the 10-minute watermark dropped while the topic was replayed in
    broker-time slices, with the batch and the watermark that dropped them."""
    return C.late_rows(_replay(spark, data_dir, TRIPS, slices))


def booking_stream_late_rows(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    return C.late_rows(_replay(spark, data_dir, BOOKINGS, slices))


def trip_publish_and_count(spark: SparkSession, data_dir: str, portions: int = 4, broker: str | None = None) -> DataFrame:
    """Publish all trips in ``portions`` while a stream counts them per 5-minute window and zone.

    Each portion holds a later stretch of pickup times. Once it has arrived whole, the stream takes it up from
    where it stopped: of a portion still being written it might see late times first and then drop
    the earlier ones as late. With ``broker``, an address, the events go through the trip topic there,
    which should be empty; else through a folder that grows by one portion after the other."""
    events = E.trip_events(read_trips(spark, data_dir))
    workdir = fresh_path(spark, "streams", "published-trips")
    run = C.StreamRun(spark, TRIPS, workdir)
    topic = f"{workdir}/topic"
    source = C.TopicSource(topic=TRIPS.topic, bootstrap_servers=broker) if broker else C.TopicSource(folder=topic, lines=True)
    published = 0
    for number, portion in enumerate(E.in_portions(events, portions)):
        written = f"{workdir}/outbox/{number}"
        published += E.publish(portion, E.TopicSink(TRIPS.topic, broker, None if broker else written, compression="gzip"))
        if not broker:
            move_folder(spark, written, f"{topic}/{number}")
        C.run_once(run, source)
    _store_published(spark, data_dir, TRIPS, TRIPS.topic if broker else topic, published)
    return run.counts()


def trip_topic_archive(spark: SparkSession, data_dir: str, source: C.TopicSource | None = None, workdir: str | None = None) -> DataFrame:
    """Keep the trip topic as a table of events by day, each event once, and return it.

    A call reads what has arrived since the last one with the same ``workdir``, and goes on where a stopped one
    ended. By default that is a folder of this topic's own below the shared job folder."""
    if workdir is None:
        key = (source,) if source else (data_dir, path_signature(spark, table_path(data_dir, TRIPS.topic_table)))
        workdir = job_path(spark, "archives", TRIPS.topic, fingerprint(*key))
    archive = TopicArchive(spark, TRIPS, workdir)
    archive.update(source or C.table_topic(spark, data_dir, TRIPS.topic_table))
    return archive.events()
