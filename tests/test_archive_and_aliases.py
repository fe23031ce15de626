"""The topic archive and the spellings of booking zones."""

import datetime as dt

import pytest

from tests.builders import BOOKING_TYPES, TOPIC_TYPES, booking, write_table
from tests.oracle import assert_matches, duck, rows_of_spark
from zonecast.plans import bookings, bookings_sql, streams, streams_sql
from zonecast.profiles import TRIPS
from zonecast.streaming.archive import TopicArchive
from zonecast.streaming.counts import TopicSource


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_archive_and_aliases_match_their_statements(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    assert_matches(streams.trip_topic_archive(spark, data, workdir=f"{tmp_path}/archive"), duck(data), streams_sql.TRIP_TOPIC_ARCHIVE)
    assert_matches(bookings.booking_zone_aliases(spark, data), duck(data), bookings_sql.BOOKING_ZONE_ALIASES)


def test_archive_is_the_same_in_any_batches_and_after_a_failed_one(spark, tmp_path, monkeypatch):
    at = lambda m: dt.datetime(2024, 1, 5, 12, m, tzinfo=dt.timezone.utc)
    event = lambda day, fare: f'{{"pickup_datetime":"2024-01-0{day} 23:59:59","fare_amount":{fare}}}'.encode()
    # made-up messages: an event again in a later batch, a copy that is older than the first one read, a broken message
    batches = [[(0, 5, at(5), event(1, "0.0")), (0, 6, at(6), event(2, "NaN"))],
               [(1, 1, at(1), event(1, "-0.0")), (1, 2, at(7), event(2, "NaN")), (1, 3, at(8), b'{"pickup_')],
               [(2, 1, at(9), event(2, "7"))]]
    names = TOPIC_TYPES.names
    archive, topic = TopicArchive(spark, TRIPS, f"{tmp_path}/archive"), TopicSource(folder=f"{tmp_path}/topic")
    once, calls = TopicArchive._once, []

    def failing(self, events):
        calls.append(1)
        if len(calls) == 4:  # the second batch has stored its events, but the table isn't written yet
            raise RuntimeError("stopped by the test")
        return once(self, events)

    monkeypatch.setattr(TopicArchive, "_once", failing)
    for i, batch in enumerate(batches):
        write_table(f"{tmp_path}/topic", f"part{i}", [dict(zip(names, row)) for row in batch], TOPIC_TYPES)
        if i == 1:
            with pytest.raises(Exception):
                archive.update(topic)
        archive.update(topic)
    found = {(r.event_date.day, r.partition, r.offset, r.copies) for r in archive.events().collect()}
    assert found == {(1, 1, 1, 2), (2, 0, 6, 2), (2, 2, 1, 1)}
    assert [(r.partition, r.offset, bytes(r.value)) for r in archive.quarantine().collect()] == [(1, 3, b'{"pickup_')]
    whole = TopicArchive(spark, TRIPS, f"{tmp_path}/whole")
    whole.update(topic)
    assert rows_of_spark(whole.events()) == rows_of_spark(archive.events())


def test_spellings_share_the_most_frequent_name(spark, tmp_path):
    # made-up names: composed and decomposed letters, white space, case, an accent that matters
    names = ["Café Road"] * 2 + ["Café  road"] * 3 + [" CAFÉ ROAD\t", "Cafe Road", "B", "b", None, "", " "]
    when = dt.datetime(2025, 1, 1)
    write_table(str(tmp_path), "ride_bookings", [booking(when, name, n) for n, name in enumerate(names)], BOOKING_TYPES)
    found = {r.spelling: (r.zone_name, r.bookings) for r in bookings.booking_zone_aliases(spark, str(tmp_path)).collect()}
    cafe = "Café  road"
    assert found == {"Café Road": (cafe, 2), cafe: (cafe, 3), " CAFÉ ROAD\t": (cafe, 1), "Cafe Road": ("Cafe Road", 1),
                     "B": ("B", 1), "b": ("B", 1), "": ("", 1), " ": ("", 1)}
