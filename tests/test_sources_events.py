"""Export repair and parsing, request validation, event publishing, topic decoding and
stream counts against their DuckDB statements."""

import glob
import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck
from zonecast.plans import exports, exports_sql, requests, requests_sql, streams, streams_sql
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.streaming.events import TopicSink

CASES = [
    (exports.booking_csv_repair, exports_sql.BOOKING_CSV_REPAIR),
    (exports.booking_line_parse, exports_sql.BOOKING_LINE_PARSE),
    (requests.trip_request_validation, requests_sql.TRIP_REQUEST_VALIDATION),
    (requests.booking_request_validation, requests_sql.BOOKING_REQUEST_VALIDATION),
    (streams.trip_event_publish, streams_sql.TRIP_EVENT_PUBLISH),
    (streams.booking_event_publish, streams_sql.BOOKING_EVENT_PUBLISH),
    (streams.trip_event_decode, streams_sql.TRIP_EVENT_DECODE),
    (streams.booking_event_decode, streams_sql.BOOKING_EVENT_DECODE),
    (streams.trip_stream_counts, streams_sql.TRIP_STREAM_COUNTS),
    (streams.booking_stream_counts, streams_sql.BOOKING_STREAM_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_statement(spark, job, sql, folder, sf001, odd_dir):
    data_dir = sf001 if folder == "sf0.01" else odd_dir
    assert_matches(job(spark, data_dir), duck(data_dir), sql)


def test_published_values_parse_back(spark, sf001):
    events = streams.trip_event_publish(spark, sf001)
    for row in events.collect():
        parsed = json.loads(row["value"])
        assert list(parsed) == [c for c in events.columns if c != "value"]
        for key, value in parsed.items():
            mine = row[key]
            if isinstance(mine, float) and math.isnan(mine):
                assert math.isnan(value)
            else:
                assert value == mine


def lines_in_part_order(folder: str) -> list[str]:
    """The written lines, part file by part file."""
    parts = sorted(glob.glob(f"{folder}/part-*"))
    return [line for part in parts for line in open(part, encoding="utf-8", newline="\n").read().split("\n")[:-1]]


def test_published_events_are_in_time_order(spark, sf001, tmp_path):
    sink = TopicSink(topic="bookings", folder=str(tmp_path / "topic"))
    events = streams.booking_event_publish(spark, sf001, sink)
    times = [json.loads(line)["pickup_datetime"] for line in lines_in_part_order(sink.folder)]
    present = [t for t in times if t is not None]
    assert present == sorted(present)
    assert all(t is None for t in times[len(present):])
    report = streams.published_counts(spark, sf001, BOOKINGS).where(F.col("destination") == sink.folder).collect()
    assert [r.events for r in report] == [len(times)] == [events.count()]


def test_published_folder_is_compressed_and_complete(spark, sf001):
    events = streams.trip_event_publish(spark, sf001)
    folder = streams.published_counts(spark, sf001, TRIPS).orderBy(F.col("published_at").desc()).first()["destination"]
    lines = spark.read.text(folder)
    assert lines.exceptAll(events.select("value")).isEmpty() and lines.count() == events.count()
    size = sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).glob("part-*"))
    assert size < events.agg(F.sum(F.length("value"))).first()[0] / 3


def test_line_parse_quarantines_bad_lines(spark, sf001, tmp_path):
    rows = exports.booking_line_parse(spark, sf001, quarantine_path=str(tmp_path / "q"))
    bad = spark.read.parquet(str(tmp_path / "q"))
    raw = duck(sf001).execute("SELECT count(*) FROM booking_csv_lines").fetchall()[0][0]
    kept = rows.count() + bad.count()
    assert kept < raw  # header and blank lines are dropped
    assert rows.join(bad, "line_no").count() == 0


def test_repaired_text_is_written_in_order(spark, sf001, tmp_path):
    target = str(tmp_path / "repaired")
    repaired = exports.booking_csv_repair(spark, sf001, output_path=target)
    written = lines_in_part_order(target)
    expected = [r[0] for r in repaired.orderBy("line_no").select("line").collect()]
    assert written == expected


def test_decode_counts_unreadable_records_while_running(spark, sf001):
    from pyspark.sql import Observation

    from zonecast.sources.tables import read_table
    from zonecast.streaming.events import count_unreadable

    seen = Observation("decode")
    decoded = streams.trip_event_decode(spark, sf001, observe=seen)
    rows = decoded.collect()
    records = read_table(spark, sf001, "trip_topic")
    assert seen.get["records"] == len(rows) == records.count()
    assert seen.get["unreadable"] == count_unreadable(records) > 0


def test_stream_reports_unreadable_records(spark, sf001, tmp_path):
    from zonecast.profiles import TRIPS
    from zonecast.sources.tables import read_table
    from zonecast.streaming import counts as C
    from zonecast.streaming.events import count_unreadable

    run = C.count_topic(spark, C.table_topic(spark, sf001, "trip_topic"), TRIPS, str(tmp_path / "s"))
    assert run.unreadable == count_unreadable(read_table(spark, sf001, "trip_topic"))


def test_events_round_trip_through_the_decoder(spark, sf001):
    from pyspark.sql import functions as F

    from zonecast.streaming.events import TRIP_EVENT_SCHEMA, decode

    events = streams.trip_event_publish(spark, sf001)
    as_records = events.select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("value").cast("binary").alias("value"), *[F.col(f.name).alias(f"_{f.name}") for f in TRIP_EVENT_SCHEMA],
    )
    back = decode(as_records, TRIP_EVENT_SCHEMA, keep=tuple(f"_{f.name}" for f in TRIP_EVENT_SCHEMA))
    mismatches = back.where(" OR ".join(f"NOT ({f.name} <=> _{f.name})" for f in TRIP_EVENT_SCHEMA)).count()
    assert mismatches == 0


@pytest.mark.parametrize("message,zone", [
    ('{"pickup_zone_id":1}', 1), (' {"x":{"a":["}"]},"pickup_zone_id":1}\n', 1), ('{"x":"}{","pickup_zone_id":1}', 1),
    ('{"pickup_zone_id":1} xyz}', None), ('{"pickup_zone_id":1}}', None), ('{"pickup_zone_id":1}{"pickup_zone_id":2}', None),
    ('{"pickup_zone_id":1},"end":1}', None), ('[{"pickup_zone_id":1}]', None), ("null", None), ("", None)])
def test_a_message_is_one_object(spark, message, zone):
    from zonecast.streaming.events import TRIP_EVENT_SCHEMA, count_unreadable, decode

    records = spark.createDataFrame([(0, 0, message.encode())], "partition int, offset long, value binary")
    assert decode(records, TRIP_EVENT_SCHEMA).first()["pickup_zone_id"] == zone
    assert count_unreadable(records) == (zone is None)
