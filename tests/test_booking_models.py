"""The booking model path on small made-up bookings: the dictionary saved beside the
model, the ranked named-zone forecast and name-based request scoring."""

import dataclasses
import datetime as dt

import pytest

from tests.builders import BOOKING_TYPES, booking, write_table
from zonecast.plans import demand, models
from zonecast.profiles import BOOKINGS

FAST = dataclasses.replace(BOOKINGS, trees=8, depth=3)
ZONES = ["Mill", "MX 2", "MX 10", "airport", "Café Chowk"]


@pytest.fixture(scope="module")
def booking_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bookings"))
    rows, n = [], 0
    start = dt.datetime(2025, 1, 1)
    for b in range(4 * 96):
        when = start + dt.timedelta(minutes=15 * b)
        hour = when.hour
        for z, zone in enumerate(ZONES):
            busy = (hour + 3 * z) % 24 < 6
            for _ in range((z + 1) if busy else (1 if b % (z + 3) == 0 else 0)):
                n += 1
                rows.append(booking(when + dt.timedelta(minutes=2), zone, n,
                                    "Canceled by Customer" if n % 5 == 0 else "Success"))
    # unusable times and a missing zone are never counted
    rows.append(dict(booking(start, "Mill", n + 1), booking_time="24:07"))
    rows.append(dict(booking(start, "Mill", n + 2), booking_date="2025-01-32"))
    rows.append(booking(start, None, n + 3))
    write_table(folder, "ride_bookings", rows, BOOKING_TYPES)
    # made-up scoring requests: valid, unknown (case differs), bad field
    reqs = [
        {"request_id": 1, "received_at": dt.datetime(2026, 1, 1), "zone_name": "Mill", "hour": "8",
         "day_of_week": "2", "lag_1": "3", "lag_2": "2", "rolling_mean_4": "2.5"},
        {"request_id": 2, "received_at": dt.datetime(2026, 1, 1), "zone_name": "mill", "hour": "8",
         "day_of_week": "2", "lag_1": "3", "lag_2": "2", "rolling_mean_4": "2.5"},
        {"request_id": 3, "received_at": dt.datetime(2026, 1, 1), "zone_name": "Mill", "hour": "8",
         "day_of_week": "x", "lag_1": "3", "lag_2": "2", "rolling_mean_4": "2.5"},
    ]
    import pyarrow as pa

    write_table(folder, "booking_requests", reqs, pa.schema(
        [("request_id", pa.int64()), ("received_at", pa.timestamp("us"))]
        + [(c, pa.string()) for c in ("zone_name", "hour", "day_of_week", "lag_1", "lag_2", "rolling_mean_4")]))
    return folder


@pytest.fixture(scope="module")
def history(spark, booking_dir):
    return demand.DemandHistory(spark, booking_dir, FAST)


@pytest.fixture(scope="module")
def saved(history):
    return models.train(history)


def test_dictionary_saved_beside_model(saved, history):
    stored = sorted((r.zone_id, r.zone_name) for r in saved.dictionary.collect())
    assert stored == list(enumerate(sorted(ZONES)))
    assert sorted(r.zone_name for r in history.dictionary.collect()) == sorted(ZONES)
    loaded = models.load(history)
    assert sorted((r.zone_id, r.zone_name) for r in loaded.dictionary.collect()) == stored


def test_model_beats_training_mean(saved, history):
    from zonecast.operators import features as FT

    mean = FT.training_mean_baseline(history.features, history.cutoff).first()
    assert saved.report.first().mae < mean.mae
