"""Small golden cases for the column functions and the zone dictionary."""

import datetime as dt

from pyspark.sql import functions as F

from zonecast.functions.text import date_and_clock, repair_export_line, strict_int, strict_number
from zonecast.functions.timefn import floor_to_bucket, utc_event_time, wire_text
from zonecast.operators.requests import validate_booking_requests, validate_trip_requests
from zonecast.operators.zones import zone_dictionary
from zonecast.streaming.events import _missing_to


def test_repair_strips_space_then_all_outer_quotes(spark):
    df = spark.createDataFrame([('\t ""a,""b"",c" \r',), ('  " x "  ',), ("",), ('"""',)], "line string")
    got = [r[0] for r in df.select(repair_export_line(F.col("line"))).collect()]
    assert got == ['a,""b"",c', " x ", "", ""]


def test_repair_is_idempotent_on_clean_lines(spark):
    df = spark.createDataFrame([("a,b,c",), ('x,""y"",z',)], "line string")
    once = df.select(repair_export_line(F.col("line")).alias("line"))
    twice = once.select(repair_export_line(F.col("line")).alias("line"))
    assert once.collect() == twice.collect()


def test_booking_date_and_clock(spark):
    rows = [("2025-03-02", "07:05"), ("2025-03-02", None), ("2025-03-02", "7:05"), ("2025-03-02", "07:05:09"),
            ("2025-01-32", "07:05"), ("2025-03-02", "24:07"), ("2025-03-02", "7.30"), ("2025-03-02", ""),
            ("2025-03-02", "N/A"), ("2025-03-02", "12:75"), (None, "07:05"), ("2025-02-29", "01:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(date_and_clock(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2025, 3, 2, 7, 5), None, dt.datetime(2025, 3, 2, 7, 5),
                   dt.datetime(2025, 3, 2, 7, 5, 9), None, None, None, None, None, None, None, None]


def test_bucket_floor_is_half_open(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 14, 59, 999999),), (dt.datetime(2024, 1, 1, 10, 15),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(floor_to_bucket(F.col("ts"), 15)).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 15)]


def test_wire_text_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 3, 8),), (dt.datetime(2024, 1, 1, 0, 3, 8, 120000),), (None,)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(wire_text(F.col("ts"))).collect()]
    assert got == ["2024-01-01 00:03:08", "2024-01-01 00:03:08.120000", None]


def test_missing_passenger_count_defaults(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (3.0,)], "p double")
    assert [r[0] for r in df.select(_missing_to(F.col("p"), 1.0)).collect()] == [1.0, 1.0, 0.0, 3.0]


def test_event_time_text(spark):
    df = spark.createDataFrame([("NaT",), ("2024-01-01 00:03:08.5",), (None,), ("garbage",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(utc_event_time(F.col("s")))).collect()]
    assert got == [None, 1704067388500000, None, None]


def test_strict_fields(spark):
    ints = ["7", "07", " 7", "99", "-1", "+3", "1.5", "7.0", "x", "", None, "2147483648", "1e1"]
    nums = ["1e1", "-2", "4.5", " 4.5 ", ".5", "NaN", "Infinity", "3,5", "0x10", "", None, "1e999", "7."]
    df = spark.createDataFrame(list(zip(ints, nums)), "i string, n string")
    got = df.select(strict_int(F.col("i")), strict_number(F.col("n"))).collect()
    assert [r[0] for r in got] == [7, 7, 7, 99, -1, 3, None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [10.0, -2.0, 4.5, None, 0.5, None, None, None, None, None, None, None, 7.0]


def test_dictionary_code_point_order(spark):
    df = spark.createDataFrame([("Mill",), ("MX 2",), ("MX 10",), ("airport",), ("Mill",), (None,)],
                               "pickup_location string").repartition(3)
    got = sorted((r["zone_id"], r["zone_name"]) for r in zone_dictionary(df).collect())
    assert got == [(0, "MX 10"), (1, "MX 2"), (2, "Mill"), (3, "airport")]


def test_dictionary_is_dense_across_many_partitions(spark):
    names = [f"zone {i:04d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "pickup_location string").repartition(7)
    got = sorted((r["zone_id"], r["zone_name"]) for r in zone_dictionary(df).collect())
    assert got == list(enumerate(names))


def test_trip_request_reasons(spark):
    rows = [(1, "5", "x", "1", "1", "1", "1"), (2, "5", "1.5", "1", "1", "1", "1"), (3, "5", None, "1", "1", "1", "1"),
            (4, "5", "99", "1", "1", "1", "1"), (5, "abc", "x", "1", "NaN", "1", "1"), (6, "5", "3", "6", "1", "2", "NaN")]
    df = spark.createDataFrame(rows, "request_id long, zone_id string, hour string, day_of_week string, "
                                     "lag_1 string, lag_2 string, rolling_mean_4 string")
    got = {r["request_id"]: (r["reject_reason"], r["hour"]) for r in validate_trip_requests(df).collect()}
    assert got == {1: ("hour", None), 2: ("hour", None), 3: ("hour", None), 4: (None, 99),
                   5: ("zone_id", None), 6: ("rolling_mean_4", None)}


def test_booking_request_unknown_zone(spark):
    dictionary = spark.createDataFrame([("Mill", 2), ("MX 2", 1)], "zone_name string, zone_id int")
    rows = [(1, "mill", "1", "1", "1", "1", "1"), (2, "Mill", "1", "1", "1", "1", "1"),
            (3, None, "1", "1", "1", "1", "1"), (4, "Mill ", "x", "1", "1", "1", "1"), (5, "", "1", "1", "1", "1", "1")]
    df = spark.createDataFrame(rows, "request_id long, zone_name string, hour string, day_of_week string, "
                                     "lag_1 string, lag_2 string, rolling_mean_4 string")
    got = {r["request_id"]: (r["reject_reason"], r["zone_id"]) for r in validate_booking_requests(df, dictionary).collect()}
    assert got == {1: ("Unknown zone: mill", None), 2: (None, 2), 3: ("zone_name", None), 4: ("hour", None),
                   5: ("Unknown zone: ", None)}
