"""Choosing the trip model's size, and the forecast from a raw booking export. Trips, bookings and
exported lines are made up or come from the test tables."""

import datetime as dt
import glob
import itertools
import random
import threading

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import TRIP_TYPES, trips_from_grid, write_table
from zonecast.operators import features as FT
from zonecast.plans import models
from zonecast.plans.demand import trip_history

LINE_TYPES = pa.schema([("line_no", pa.int64()), ("line", pa.string())])


@pytest.fixture
def small_models(monkeypatch):
    monkeypatch.setattr(models, "CANDIDATES", ((2, 1), (6, 3)))


def test_model_is_chosen_on_days_before_the_test_period(spark, tmp_path, small_models):
    grid = {zone: [5 * (b // 4 % 24 in (8, 9 + zone)) for b in range(5 * 96)] for zone in (1, 2)}
    write_table(str(tmp_path), "taxi_trips", trips_from_grid(dt.datetime(2024, 1, 1), grid), TRIP_TYPES)
    history = trip_history(spark, str(tmp_path))
    rows = history.features.where(FT.is_train(history.cutoff)).groupBy(F.to_date("pickup_window").alias("day")).count().collect()
    sizes = {r.day: r["count"] for r in rows}

    fitted = []
    fit = models.M.fit
    models.M.fit = lambda train, *rest: fitted.append((train.agg(F.max("pickup_window")).first()[0], *rest[1:3])) or fit(train, *rest)
    try:
        found = models.trip_model_selection(spark, str(tmp_path)).collect()
    finally:
        models.M.fit = fit

    days = sorted(sizes)[-3:]
    assert [(r.trees, r.valid_day) for r in found] == [(t, d) for t in (2, 6) for d in days]
    for r in found:
        assert r.valid_rows == sizes[r.valid_day] and r.train_rows == sum(n for d, n in sizes.items() if d < r.valid_day)
        assert r.mae <= r.rmse
    # the fits run side by side, so they may begin in any order
    judged = sorted(fitted[:-1], key=lambda f: (f[1], f[0]))
    assert [(last.date(), *size) for last, *size in judged] == [
        (day - dt.timedelta(days=1), *size) for size in ((2, 1), (6, 3)) for day in days]
    mean = {t: sum(r.mae for r in found if r.trees == t) for t in (2, 6)}
    chosen = models.selected_model(spark, str(tmp_path))
    assert mean[6] < mean[2] and fitted[-1][1:] == (6, 3) and chosen.stages[-1].getNumTrees == 6
    assert models.load(trip_history(spark, str(tmp_path))) is None  # the standard model is another one


def test_candidates_are_fitted_side_by_side(spark, tmp_path, small_models, monkeypatch):
    grid = {zone: [zone + b % 3 for b in range(5 * 96)] for zone in (1, 2)}
    write_table(str(tmp_path), "taxi_trips", trips_from_grid(dt.datetime(2024, 1, 1), grid), TRIP_TYPES)
    fit, together, calls = models.M.fit, threading.Barrier(6), itertools.count()

    def meet(*args):
        if next(calls) < 6:
            together.wait(timeout=60)  # breaks unless all six have begun
        return fit(*args)

    monkeypatch.setattr(models.M, "fit", meet)
    assert models.trip_model_selection(spark, str(tmp_path)).count() == 6


def test_no_trips_choose_no_model(spark, tmp_path, small_models):
    write_table(str(tmp_path), "taxi_trips", [], TRIP_TYPES)
    assert models.trip_model_selection(spark, str(tmp_path)).count() == 0
    assert models.selected_model(spark, str(tmp_path)) is None
