"""Model training, saving, scoring, ranking and backtest on small made-up trip series."""

import dataclasses
import datetime as dt
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import TRIP_TYPES, trips_from_grid, write_table
from zonecast.operators import features as FT
from zonecast.plans import models
from zonecast.plans.demand import DemandHistory
from zonecast.profiles import TRIPS

START = dt.datetime(2024, 1, 1, 0, 0)
FAST = dataclasses.replace(TRIPS, trees=12, depth=3)


def seasonal_grid(days: int = 5) -> dict[int, list[int]]:
    """Zone 1 is busy from 08:00 to 10:00 every day, zone 2 in the evening, zone 3 at
    night; a planted signal a model should learn."""
    grid = {1: [], 2: [], 3: []}
    for b in range(days * 96):
        hour = (b // 4) % 24
        grid[1].append(6 if 8 <= hour < 10 else 0)
        grid[2].append(4 if 17 <= hour < 20 else (1 if b % 7 == 0 else 0))
        grid[3].append(2 if hour < 4 else 0)
    return grid


@pytest.fixture(scope="module")
def seasonal_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("seasonal"))
    write_table(folder, "taxi_trips", trips_from_grid(START, seasonal_grid()), TRIP_TYPES)
    return folder


@pytest.fixture(scope="module")
def history(spark, seasonal_dir):
    return DemandHistory(spark, seasonal_dir, FAST)


@pytest.fixture(scope="module")
def saved(history):
    return models.train(history)


def test_report_and_split(saved, history):
    report = saved.report.first()
    summary = FT.split_summary(history.features, history.cutoff).first()
    assert (report.train_rows, report.test_rows, report.cutoff) == (summary.train_rows, summary.test_rows, summary.cutoff)
    assert report.test_rows > 0


def test_training_tasks_follow_the_cores_not_the_table(spark, seasonal_dir, history, monkeypatch):
    class Seen(Exception):
        pass

    def see(rows, *_):
        raise Seen(rows.rdd.getNumPartitions())

    wide = DemandHistory(spark, seasonal_dir, FAST)
    wide.features = history.features.repartition(60)
    monkeypatch.setattr(models.M, "fit", see)
    with pytest.raises(Seen) as seen:
        models.train(wide)
    assert seen.value.args[0] <= 2 * spark.sparkContext.defaultParallelism


def test_model_beats_training_mean_on_planted_signal(saved, history):
    mean = FT.training_mean_baseline(history.features, history.cutoff).first()
    assert saved.report.first().mae < mean.mae


def test_reload_gives_same_predictions(saved, history):
    loaded = models.load(history)
    assert loaded is not None
    test = history.features.where(~FT.is_train(history.cutoff))
    a = {(r.pickup_window, r.zone_id): r.prediction for r in
         saved.model.transform(test.select(*[F.col(c).cast("double") if c in FAST.features else c for c in test.columns])).collect()}
    b = {(r.pickup_window, r.zone_id): r.prediction for r in
         loaded.model.transform(test.select(*[F.col(c).cast("double") if c in FAST.features else c for c in test.columns])).collect()}
    assert a == b


def test_training_without_history_says_why(spark, tmp_path):
    write_table(str(tmp_path), "taxi_trips", trips_from_grid(START, {1: [1, 2, 3]}), TRIP_TYPES)
    with pytest.raises(ValueError, match="no trips training rows"):
        models.train(DemandHistory(spark, str(tmp_path), FAST))


def test_errors_by_volume_match_brute_force(saved, history):
    """Three zones fall into the first three quarters, the quietest first."""
    train = history.features.where(FT.is_train(history.cutoff)).groupBy("zone_id").agg(F.sum("target").alias("n")).collect()
    order = [r.zone_id for r in sorted(train, key=lambda r: (r.n, r.zone_id))]
    pairs = {}
    for r in models._holdout(history).collect():
        pairs.setdefault(order.index(r.zone_id) + 1, []).append((r.target, r.prediction))
    got = {r.volume_quarter: r for r in models._errors_by_volume(history, "trips").collect()}
    assert got.keys() == pairs.keys() == {1, 2, 3}
    for quarter, rows in pairs.items():
        mean, mae = sum(t for t, _ in rows) / len(rows), sum(abs(t - p) for t, p in rows) / len(rows)
        assert (got[quarter].zones, got[quarter].test_rows) == (1, len(rows))
        assert math.isclose(got[quarter].mean_target, mean) and math.isclose(got[quarter].mae, mae)
        assert (got[quarter].relative_mae is None) if mean == 0 else math.isclose(got[quarter].relative_mae, mae / mean)
