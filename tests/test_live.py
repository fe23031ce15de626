"""Live topics: demand counted over stops and restarts, the forecast built on it, and trips published in
portions while they are counted. All events and trips are made up or come from the test tables."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import TOPIC_TYPES, TRIP_TYPES, trip, write_table
from tests.oracle import assert_matches, duck
from zonecast.plans import streams, streams_sql
from zonecast.profiles import TRIPS
from zonecast.streaming.counts import TopicSource
from zonecast.streaming.live import LiveDemand

START = dt.datetime(2024, 1, 1, 10)


def arrive(folder: str, name: str, events: list[tuple[dt.datetime, int | None]]) -> None:
    values = [json.dumps({"pickup_datetime": str(t), "pickup_zone_id": z}).encode() for t, z in events]
    write_table(folder, name, [{"partition": 0, "offset": i, "timestamp": t, "value": v}
                               for i, ((t, _), v) in enumerate(zip(events, values))], TOPIC_TYPES)


@pytest.mark.parametrize("snapshot_every", [1, 100])
def test_restarts_lose_no_event_however_late(spark, tmp_path, snapshot_every):
    rng, topic, workdir = random.Random(4), str(tmp_path / "topic"), str(tmp_path / "work")
    events = []
    for part in range(4):
        # each part reaches back to the start, long after those windows have closed
        new = [(START + dt.timedelta(minutes=rng.randrange(60 * (part + 1))), rng.choice([1, 2, 2, None])) for _ in range(80)]
        arrive(topic, f"part-{part}", new)
        events += new
        live = LiveDemand(spark, TRIPS, workdir, snapshot_every)  # a new process knows the folder only
        live.update(TopicSource(folder=topic))
        bucket = lambda t: t.replace(minute=t.minute // 15 * 15)
        counts, as_of = live.closed()
        assert {(r.pickup_window, r.zone_id): r.trip_count for r in counts.collect()} == Counter((bucket(t), z) for t, z in events if z)
        last = max(t for t, _ in events) - dt.timedelta(minutes=25)
        assert as_of == str(max(bucket(t) for t, z in events if z and bucket(t) <= last))


def test_nothing_closed_yet(spark, tmp_path):
    live = LiveDemand(spark, TRIPS, str(tmp_path / "work"))
    assert live.closed()[1] is None and live.closed()[0].count() == 0
    arrive(str(tmp_path / "topic"), "part", [(START, 1), (START + dt.timedelta(minutes=24), 1)])
    live.update(TopicSource(folder=str(tmp_path / "topic")))
    assert live.closed()[1] is None


@pytest.mark.parametrize("portions", [1, 5])
def test_totals_do_not_depend_on_the_portions(spark, tmp_path, portions):
    rng = random.Random(portions)
    rows = [trip(START + dt.timedelta(minutes=rng.randrange(600)), rng.randrange(3)) for _ in range(200)]
    rows += [trip(START, None), trip(START, 1, tpep_pickup_datetime=None)] + [trip(START + dt.timedelta(hours=5), 1)] * 150
    write_table(str(tmp_path), "taxi_trips", rows, TRIP_TYPES)
    assert_matches(streams.trip_publish_and_count(spark, str(tmp_path), portions), duck(str(tmp_path)), streams_sql.TRIP_PUBLISH_AND_COUNT)
    assert streams.published_counts(spark, str(tmp_path), TRIPS).agg(F.sum("events")).first()[0] == len(rows)


def test_publishing_no_trips(spark, tmp_path):
    write_table(str(tmp_path), "taxi_trips", [], TRIP_TYPES)
    assert streams.trip_publish_and_count(spark, str(tmp_path)).count() == 0
