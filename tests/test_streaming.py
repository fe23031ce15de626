"""Watermarked stream counts: final totals, restarts, late rows and the changelog, on a
small made-up topic whose broker times place events in chosen micro-batches."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import TOPIC_TYPES, write_table
from zonecast.profiles import TRIPS
from zonecast.sources.tables import read_table
from zonecast.streaming import counts as C

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def message(minute: int, zone: int | None = 1) -> bytes:
    return json.dumps({"pickup_datetime": f"2024-01-01 10:{minute:02d}:00", "pickup_zone_id": zone}).encode()


BATCHES = [
    [message(1), message(4), message(5), b'{"pickup_datetime": "2024-01-01 10:0', message(3, None)],
    [message(21)],
    [message(22)],
    [message(2), message(11)],
]


@pytest.fixture(scope="module")
def topic_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    rows, offset = [], 0
    for b, msgs in enumerate(BATCHES):
        for k, m in enumerate(msgs):
            rows.append({"partition": 0, "offset": offset, "timestamp": T0 + dt.timedelta(hours=b, seconds=k), "value": m})
            offset += 1
    write_table(folder, "trip_topic", rows, TOPIC_TYPES)
    return folder


def _keyed(df):
    return {(r.window_start.strftime("%H:%M"), r.pickup_zone_id): r.trip_count for r in df.collect()}


def test_one_trigger_counts_everything(spark, topic_dir, tmp_path):
    run = C.count_topic(spark, C.table_topic(spark, topic_dir, "trip_topic"), TRIPS, str(tmp_path / "run"))
    assert _keyed(run.counts()) == {("10:00", 1): 3, ("10:05", 1): 1, ("10:00", None): 1, ("10:20", 1): 2,
                                    ("10:10", 1): 1}
    assert run.dropped_by_watermark == 0


def test_replay_drops_late_rows_and_reports_them(spark, topic_dir, tmp_path):
    topic = read_table(spark, topic_dir, "trip_topic")
    run = C.replay(spark, topic, TRIPS, str(tmp_path / "replay"), slices=4)
    assert sorted(run.slices.values()) == [0, 1, 2, 3]
    assert _keyed(run.counts()) == {("10:00", 1): 2, ("10:05", 1): 1, ("10:00", None): 1, ("10:20", 1): 2,
                                    ("10:10", 1): 1}
    late = C.late_rows(run).collect()
    assert [(r.offset, r.pickup_ts.strftime("%H:%M")) for r in late] == [(7, "10:02")]
    assert run.dropped_by_watermark == 1
    changes = {(r.batch_id, r.window_start.strftime("%H:%M"), r.pickup_zone_id, r.trip_count)
               for r in run.changelog().collect()}
    by_batch = sorted({b for b, *_ in changes})
    assert len(by_batch) == 4
    assert {c[1:] for c in changes if c[0] == by_batch[2]} == {("10:20", 1, 2)}
    assert {c[1:] for c in changes if c[0] == by_batch[3]} == {("10:10", 1, 1)}


def test_restart_neither_recounts_nor_loses(spark, topic_dir, tmp_path):
    workdir = str(tmp_path / "restart")
    source = C.table_topic(spark, topic_dir, "trip_topic")
    first = C.count_topic(spark, source, TRIPS, workdir)
    again = C.StreamRun(spark, TRIPS, workdir)
    C.run_once(again, source)
    assert _keyed(again.counts()) == _keyed(first.counts())
    assert sum(p.get("numInputRows", 0) for p in again.progress) == 0


def test_stream_totals_equal_batch_counts(spark, sf001, tmp_path):
    from zonecast.streaming.events import TRIP_EVENT_SCHEMA, decode

    run = C.count_topic(spark, C.table_topic(spark, sf001, "trip_topic"), TRIPS, str(tmp_path / "full"))
    events = decode(read_table(spark, sf001, "trip_topic"), TRIP_EVENT_SCHEMA).where(F.col("pickup_ts").isNotNull())
    batch = events.groupBy(F.window("pickup_ts", "5 minutes").start.alias("window_start"), "pickup_zone_id").count()
    got = {(r.window_start, r.pickup_zone_id): r.trip_count for r in run.counts().collect()}
    assert got == {(r.window_start, r.pickup_zone_id): r["count"] for r in batch.collect()}


def test_long_running_query_counts_new_files_until_stopped(spark, topic_dir, tmp_path):
    import shutil

    incoming = tmp_path / "incoming"
    incoming.mkdir()
    run = C.StreamRun(spark, TRIPS, str(tmp_path / "live"))
    query = C.start(run, C.TopicSource(folder=str(incoming)), every="1 second")
    try:
        shutil.copy(f"{topic_dir}/trip_topic.parquet", incoming / "part-0.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert _keyed(run.counts()) == {("10:00", 1): 3, ("10:05", 1): 1, ("10:00", None): 1, ("10:20", 1): 2,
                                    ("10:10", 1): 1}


def test_every_late_record_is_reported(spark, tmp_path):
    """Three late records of one window and zone are three rows, though Spark drops one group."""
    messages = [(0, message(1)), (1, message(40)), (2, message(2)), (2, message(2)), (2, message(3))]
    rows = [{"partition": 0, "offset": i, "timestamp": T0 + dt.timedelta(hours=hour, seconds=i), "value": m}
            for i, (hour, m) in enumerate(messages)]
    write_table(str(tmp_path), "trip_topic", rows, TOPIC_TYPES)
    run = C.replay(spark, read_table(spark, str(tmp_path), "trip_topic"), TRIPS, str(tmp_path / "run"), slices=3)
    late = C.late_rows(run).collect()
    assert sorted(r.offset for r in late) == [2, 3, 4] and {r.run for r in late} == {2}
    assert {r.watermark.strftime("%H:%M") for r in late} == {"10:30"}
    assert sorted(map(tuple, run.reports().select("records", "unreadable", "late").collect())) == [(1, 0, 0), (1, 0, 0), (3, 0, 3)]


def test_snapshots_spare_earlier_changes(spark, topic_dir, tmp_path):
    whole = C.replay(spark, read_table(spark, topic_dir, "trip_topic"), TRIPS, str(tmp_path / "whole"), slices=4)
    run = C.StreamRun(spark, TRIPS, whole.workdir)
    before = _keyed(run.counts(3))
    run.store_snapshot(2)
    assert _keyed(run.counts(3)) == before and _keyed(run.counts()) == _keyed(whole.counts())
    # the changes up to the snapshot are not read again
    assert re.search(r"PartitionFilters: \[[^]]*> 2\)\]", run.counts()._jdf.queryExecution().executedPlan().toString())


def test_topic_in_part_files_and_empty_topic(spark, topic_dir, tmp_path):
    from zonecast.plans import streams

    read_table(spark, topic_dir, "trip_topic").repartition(3).write.parquet(str(tmp_path / "parts/trip_topic.parquet"))
    assert _keyed(streams.trip_stream_counts(spark, str(tmp_path / "parts"))) == _keyed(streams.trip_stream_counts(spark, topic_dir))
    write_table(str(tmp_path / "none"), "trip_topic", [], TOPIC_TYPES)
    for job in (streams.trip_stream_counts, streams.trip_stream_changelog, streams.trip_stream_late_rows):
        assert job(spark, str(tmp_path / "none")).count() == 0
