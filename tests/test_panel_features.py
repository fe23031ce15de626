"""Panel, features, split and as-of history on a small hand-made trip series: three zones
over eight 15-minute buckets from Friday 2024-01-05 22:45 into Saturday."""

import datetime as dt

import pytest

from tests.builders import TRIP_TYPES, trip, trips_from_grid, write_table
from zonecast.operators import features as FT
from zonecast.plans import trips

START = dt.datetime(2024, 1, 5, 22, 45)
GRID = {1: [1, 2, 3, 4, 5, 6, 7, 8], 2: [2, 0, 0, 1, 0, 3, 0, 1], 3: [0, 0, 0, 0, 0, 1, 0, 0]}


@pytest.fixture(scope="module")
def series_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("series"))
    rows = trips_from_grid(START, GRID)
    # outside the counted range, or without a zone: never counted
    rows += [trip(dt.datetime(2024, 1, 15, 0, 0), 1), trip(dt.datetime(2023, 12, 31, 23, 59), 1),
             trip(dt.datetime(2024, 1, 5, 23, 0), None)]
    write_table(folder, "taxi_trips", rows, TRIP_TYPES)
    return folder


def test_counts_and_panel(spark, series_dir):
    counts = trips.trip_demand_counts(spark, series_dir)
    assert counts.count() == 13
    assert counts.agg({"trip_count": "sum"}).first()[0] == 44
    panel = trips.trip_demand_panel(spark, series_dir)
    assert panel.count() == 24
    assert panel.agg({"trip_count": "sum"}).first()[0] == 44


def test_feature_rows(spark, series_dir):
    got = {
        (r.zone_id, r.pickup_window.strftime("%H:%M")): (r.hour, r.day_of_week, r.is_weekend, r.lag_1, r.lag_2,
                                                         r.rolling_mean_4, r.target)
        for r in trips.trip_feature_table(spark, series_dir).collect()
    }
    assert got == {
        (1, "23:45"): (23, 4, 0, 4, 3, 2.5, 6), (1, "00:00"): (0, 5, 1, 5, 4, 3.5, 7), (1, "00:15"): (0, 5, 1, 6, 5, 4.5, 8),
        (2, "23:45"): (23, 4, 0, 1, 0, 0.75, 3), (2, "00:00"): (0, 5, 1, 0, 1, 0.25, 0), (2, "00:15"): (0, 5, 1, 3, 0, 1.0, 1),
        (3, "23:45"): (23, 4, 0, 0, 0, 0.0, 1), (3, "00:00"): (0, 5, 1, 0, 0, 0.0, 0), (3, "00:15"): (0, 5, 1, 1, 0, 0.25, 0),
    }


def test_split_sizes(spark, series_dir):
    feats = trips.trip_feature_table(spark, series_dir)
    half = FT.split_summary(feats, FT.quantile_cutoff(feats, 0.5)).first()
    assert (half.train_rows, half.test_rows) == (6, 3)
    most = FT.split_summary(feats, FT.quantile_cutoff(feats, 0.8)).first()
    assert (most.train_rows, most.test_rows) == (9, 0)
    errors = trips.trip_baseline_errors(spark, series_dir).first()
    assert (errors.test_rows, errors.mae, errors.rmse) == (0, None, None)


def test_asof_observed_and_aligned(spark, series_dir):
    as_of = "2024-01-06 00:30:00"
    observed = {r.zone_id: (r.lag_1, r.lag_2, r.rolling_mean_4, r.n_history)
                for r in trips.trip_asof_features(spark, series_dir, as_of).collect()}
    assert observed == {1: (8, 7, 6.5, 8), 2: (1, 3, 1.75, 4)}
    aligned = {r.zone_id: (r.lag_1, r.lag_2, r.rolling_mean_4)
               for r in trips.trip_asof_features_aligned(spark, series_dir, as_of).collect()}
    assert aligned == {1: (7, 6, 5.5), 2: (0, 3, 1.0), 3: (0, 1, 0.25)}


def test_later_trip_does_not_change_earlier_features(spark, series_dir, tmp_path):
    rows = trips_from_grid(START, GRID) + [trip(START + dt.timedelta(minutes=105, seconds=5), 2)]
    write_table(str(tmp_path), "taxi_trips", rows, TRIP_TYPES)
    before = {(r.zone_id, r.pickup_window): r for r in trips.trip_feature_table(spark, series_dir).collect()}
    after = {(r.zone_id, r.pickup_window): r for r in trips.trip_feature_table(spark, str(tmp_path)).collect()}
    for key, row in before.items():
        if key[1] < START + dt.timedelta(minutes=90):
            assert after[key][:-1] == row[:-1]
