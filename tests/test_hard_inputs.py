"""Inputs that are easy to get wrong: awkward export lines, text just past a valid value, other
session time zones, and tables replaced between two jobs. All rows are made up."""

import csv
import datetime as dt

from pyspark.sql import functions as F

from tests.builders import BOOKING_TYPES, TOPIC_TYPES, TRIP_TYPES, booking, trip, write_table
from zonecast.functions.text import date_and_clock, strict_int, strict_number
from zonecast.functions.timefn import minute_label, wire_text
from zonecast.plans import bookings, streams, trips
from zonecast.sources.exports import parse_repaired_lines

NUMBERS = ',,,,12.5,3.5,4.0,4.5'


def test_export_lines_equal_those_of_a_csv_reader(spark):
    lines = [f'{first},07:05,CNR1,Success,C1,Auto,{zone},Quay,,,False,,False,,False,{NUMBERS[3:]}'
             for first, zone in [("2025-01-01", "A"), ("", "A"), ("2025-01-01", '"a, ""b"" c"'), ("2025-01-01", '"a\rb"'),
                                 ("2025-01-01", '"' + 'x""' * 50_000 + '"'), ("", '""')]]
    bad = ['a,b', '"open,x', 'x"y' + "," * 19, "," * 30_000, lines[0].replace("12.5", "12,5")]
    rows, quarantine = parse_repaired_lines(spark.createDataFrame(list(enumerate(lines + bad)), "line_no long, line string"))
    got = {r.line_no: (r.booking_date, r.pickup_location, r.booking_value) for r in rows.collect()}
    read = {i: next(csv.reader([line], strict=True)) for i, line in enumerate(lines)}
    assert all(len(fields) == 20 for fields in read.values())
    assert got == {i: (f[0] or None, f[6] or None, float(f[16])) for i, f in read.items()}
    assert sorted(r.line_no for r in quarantine.collect()) == list(range(len(lines), len(lines + bad)))


def test_a_trailing_line_end_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("4.5\n", "2025-01-01\n", "07:05\n", "7\n")], "n string, d string, c string, i string").select(
        strict_number(F.col("n")), date_and_clock(F.col("d"), F.lit("07:05")), date_and_clock(F.lit("2025-01-01"), F.col("c")),
        strict_number(F.col("n"), allow_outer_space=True), strict_int(F.col("i"))).first()
    assert tuple(row) == (None, None, None, 4.5, 7)


def test_text_times_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-10 02:30:00.25' b").select(
            wire_text(F.col("a")), wire_text(F.col("b")), minute_label(F.col("a"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-10 02:30:00", "2024-03-10 02:30:00.250000", "2024-03-10 02:30")


def test_messages_that_are_no_plain_objects(spark, tmp_path):
    good = '{"pickup_datetime": "2024-01-01 10:00:00", "pickup_zone_id": 7, "trip_distance": %s}'
    values = [good % "1.5", good % "1.5" + " xyz", good % '"NaN"', good % "NaN"]
    write_table(str(tmp_path), "trip_topic", [
        {"partition": 0, "offset": i, "timestamp": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "value": v.encode()} for i, v in enumerate(values)], TOPIC_TYPES)
    got = {r.offset: (r.pickup_zone_id, r.trip_distance) for r in streams.trip_event_decode(spark, str(tmp_path)).collect()}
    assert got[0] == (7, 1.5) and got[1] == (None, None) and got[2] == (7, None)
    assert got[3][1] != got[3][1]


def test_a_replaced_table_gives_new_counts(spark, tmp_path):
    at = dt.datetime(2024, 1, 2, 8)
    for n in (3, 5):
        write_table(str(tmp_path), "taxi_trips", [trip(at, 4)] * n, TRIP_TYPES)
        spark.catalog.refreshByPath(str(tmp_path))
        assert [r.trip_count for r in trips.trip_demand_counts(spark, str(tmp_path)).collect()] == [n]


def test_fleet_balance_counts_both_ends_of_a_trip(spark, tmp_path):
    at = dt.datetime(2024, 1, 2, 8)
    rows = [trip(at, 4), trip(at, 4, DOLocationID=4), trip(dt.datetime(2023, 12, 31, 23, 55), 4)]
    write_table(str(tmp_path), "taxi_trips", rows, TRIP_TYPES)
    got = {(r.window_start, r.zone_id): (r.arrivals, r.departures, r.balance) for r in trips.trip_fleet_balance(spark, str(tmp_path)).collect()}
    assert got == {(dt.datetime(2024, 1, 1), 7): (1, 0, 1), (at, 7): (1, 0, 2), (at, 4): (1, 2, -1)}


def test_unserved_demand_per_zone_and_hour(spark, tmp_path):
    at = dt.datetime(2025, 1, 2, 8, 5)
    rows = [booking(at, "A", 1), booking(at, "A", 2, "Incomplete"), booking(at, "A", 3, "odd"), booking(at, None, 4)]
    write_table(str(tmp_path), "ride_bookings", rows, BOOKING_TYPES)
    assert [tuple(r) for r in bookings.booking_unserved_demand(spark, str(tmp_path)).collect()] == [("A", 8, 3, 1, 0, 0, 1, 2 / 3, 200.0)]
