"""The day-ahead forecast, the shortage forecast and the retraining study, on made-up trips."""

import datetime as dt

import pytest

from tests.builders import TRIP_TYPES, trip, trips_from_grid, write_table
from zonecast.plans import models, outlook
from zonecast.plans.demand import trip_history
from zonecast.profiles import TRIPS

START, QUARTER = dt.datetime(2024, 1, 1), dt.timedelta(minutes=15)


@pytest.fixture
def grid():
    return {zone: [(3 * (b // 4 % 24 in (8, 9)) + b % zone) for b in range(2 * 96)] + [1] for zone in (1, 2, 5)}


def write_trips(folder, rows):
    write_table(str(folder), "taxi_trips", rows, TRIP_TYPES)
    return str(folder)


def test_next_day_continues_counts_with_forecasts(spark, tmp_path, grid):
    data = write_trips(tmp_path, trips_from_grid(START, grid))
    rows = outlook.trip_day_ahead_forecast(spark, data).collect()
    last = START + 2 * 96 * QUARTER
    assert sorted((r.zone_id, r.pickup_window) for r in rows) == [(z, last + i * QUARTER) for z in (1, 2, 5) for i in range(1, 97)]
    value = {(z, START + i * QUARTER): float(n) for z, counts in grid.items() for i, n in enumerate(counts)}
    value |= {(r.zone_id, r.pickup_window): r.predicted_demand for r in rows}
    for r in rows:
        back = [value[r.zone_id, r.pickup_window - k * QUARTER] for k in (2, 3, 4, 5)]
        assert [r.lag_1, r.lag_2] == back[:2] and r.rolling_mean_4 == pytest.approx(sum(back) / 4)

    # each forecast is what the saved model says to its row, with the calendar of the window before
    inputs = [(float(r.zone_id), float(t.hour), float(t.weekday()), float(t.weekday() >= 5), r.lag_1, r.lag_2, r.rolling_mean_4,
               r.predicted_demand) for r in rows for t in [r.pickup_window - QUARTER]]
    frame = spark.createDataFrame(inputs, [*TRIPS.features, "expected"])
    scored = models.M.predict(models.load(trip_history(spark, data)).model, frame).collect()
    assert all(r.prediction == pytest.approx(r.expected) for r in scored)


def test_shortage_compares_departures_with_arrivals(spark, tmp_path, grid):
    rows = trips_from_grid(START, {1: grid[1], 2: grid[2]})
    rows += [trip(START + i * QUARTER, 9) for i in range(3)]  # too few departures
    for i, row in enumerate(rows):
        row["DOLocationID"] = (2, 9)[i % 2]
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + QUARTER
    data = write_trips(tmp_path, rows)
    as_of = START + 150 * QUARTER
    found = {r.zone_id: r for r in outlook.trip_shortage_forecast(spark, data, as_of).collect()}

    def mean_4(time, place, zone):
        cells = {}
        for row in rows:
            window = START + (row[time] - START) // QUARTER * QUARTER
            if row[place] == zone and window <= as_of:
                cells[window] = cells.get(window, 0) + 1
        latest = [cells[w] for w in sorted(cells)[-4:]]
        return sum(latest) / 4 if len(latest) == 4 else None

    assert set(found) == {1, 2, 9}
    for zone, r in found.items():
        assert r.as_of == as_of
        assert r.departures_mean_4 == mean_4("tpep_pickup_datetime", "PULocationID", zone)
        assert r.arrivals_mean_4 == mean_4("tpep_dropoff_datetime", "DOLocationID", zone)
        assert (r.predicted_departures is None) == (r.departures_mean_4 is None)
        assert (r.predicted_arrivals is None) == (r.arrivals_mean_4 is None)
    assert found[1].predicted_shortage is None and found[9].predicted_shortage is None
    assert found[2].predicted_shortage == found[2].predicted_departures - found[2].predicted_arrivals


def test_retraining_study_by_week(spark, tmp_path):
    grid = {zone: [(b // 4 % 24 in (8, 9)) * zone for b in range(23 * 96)] for zone in (1, 3)}
    data = write_trips(tmp_path, trips_from_grid(START, grid))
    saved = models.train(trip_history(spark, data))
    rows = outlook.trip_retraining_study(spark, data).orderBy("week_start").collect()
    assert models.load(trip_history(spark, data)).path == saved.path
    assert [r.week_start for r in rows] == [dt.date(2024, 1, 15), dt.date(2024, 1, 22)]
    assert (rows[0].old_mae, rows[0].old_rmse) == (rows[0].fresh_mae, rows[0].fresh_rmse)
    last = max(b for counts in grid.values() for b, n in enumerate(counts) if n)  # its row has no target
    for r, first, end in zip(rows, (14 * 96, 21 * 96), (21 * 96, last)):
        cells = [(counts[b + 1], sum(counts[b - 4:b]) / 4) for counts in grid.values() for b in range(first, end)]
        assert r.test_rows == len(cells) and r.mean_target == pytest.approx(sum(t for t, _ in cells) / len(cells))
        assert r.naive_mae == pytest.approx(sum(abs(t - m) for t, m in cells) / len(cells))
        assert r.naive_rmse == pytest.approx((sum((t - m) ** 2 for t, m in cells) / len(cells)) ** 0.5)


def test_no_trips_no_outlook(spark, tmp_path):
    data = write_trips(tmp_path, [])
    for job in (outlook.trip_day_ahead_forecast, outlook.trip_shortage_forecast, outlook.trip_retraining_study):
        assert job(spark, data).collect() == []
