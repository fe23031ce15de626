"""Planning with the trip model: the next day, coming shortages, and whether retraining pays."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.timefn import ntz_literal
from zonecast.operators import model as M
from zonecast.operators.asof import calendar_of, observed_features
from zonecast.operators.demand import COUNT, WINDOW
from zonecast.plans.demand import DemandHistory, as_of_text, trip_history
from zonecast.plans.models import model_if_any
from zonecast.profiles import ARRIVALS, TRIPS
from zonecast.workspace import cut_lineage

#: Forecast steps between two lineage cuts.
STEPS_PER_CUT = 12


def _inputs(step: int | Column) -> list[Column]:
    """Lags and mean for forecast ``step`` (from 0), out of ``demand``: a zone's last five counts, then its forecasts."""
    back = [F.get("demand", F.lit(step) + k) for k in (3, 2, 1, 0)]
    return [back[0].alias("lag_1"), back[1].alias("lag_2"), ((back[0] + back[1] + back[2] + back[3]) / 4).alias("rolling_mean_4")]


def trip_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every zone's demand in each window of the 24 hours after the last one, to plan the next day.

    The saved trip model forecasts one window after the other, from counts as long as there are any and
    from its own unrounded forecasts after that. A zone is one row that grows by a number a step, so
    no step shuffles. Without training rows there is no model and no forecast."""
    history = trip_history(spark, data_dir)
    saved = model_if_any(history)
    if saved is None:
        return spark.createDataFrame([], "zone_id int, pickup_window timestamp_ntz, lag_1 double, lag_2 double, "
                                         "rolling_mean_4 double, predicted_demand double")
    latest, bucket = dt.datetime.fromisoformat(history.latest), dt.timedelta(minutes=TRIPS.bucket_minutes)
    steps = dt.timedelta(days=1) // bucket
    recent = history.panel.where(F.col(WINDOW) >= ntz_literal(str(latest - 4 * bucket)))
    zones = recent.groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct(WINDOW, COUNT))).alias("cells")).select(
        "zone_id", F.transform("cells", lambda cell: cell[COUNT].cast("double")).alias("demand"))
    for step in range(steps):
        rows = zones.select("zone_id", "demand", *calendar_of(str(latest + step * bucket), True), *_inputs(step))
        zones = M.predict(saved.model, rows).select("zone_id", F.concat("demand", F.array(M.PREDICTION)).alias("demand"))
        if (step + 1) % STEPS_PER_CUT == 0:
            zones = cut_lineage(zones)
    step = F.col("step")
    return zones.select("zone_id", "demand", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")).select(
        F.col("zone_id").cast("int").alias("zone_id"),
        F.timestamp_add("MINUTE", (step + 1) * TRIPS.bucket_minutes, ntz_literal(history.latest)).alias("pickup_window"),
        *_inputs(step), F.get("demand", step + 5).alias("predicted_demand"))


def _expected(history: DemandHistory, as_of: str, name: str) -> DataFrame:
    """Mean and prediction of each zone with enough history; null predictions if there is no model."""
    zones = observed_features(history.counts, "zone_id", as_of, history.profile.min_history).select("*", *calendar_of(as_of, True))
    saved = model_if_any(history)
    scored = M.predict(saved.model, zones) if saved else zones.withColumn(M.PREDICTION, F.lit(None).cast("double"))
    return scored.select(F.col("zone_id").cast("int").alias("zone_id"), F.col("rolling_mean_4").alias(f"{name}_mean_4"),
                         F.col(M.PREDICTION).alias(f"predicted_{name}"))


def trip_shortage_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Forecast where taxis will run short: departures less arrivals per zone in the window after ``as_of``
    (default: the latest window with a departure).

    Arrivals have a model of their own, trained like that of departures and saved apart. A zone
    needs four windows with departures to get a forecast of them, and likewise for arrivals; the
    shortage is null where one is missing."""
    departures = trip_history(spark, data_dir)
    at = departures.resolve_as_of(as_of_text(as_of)) or "1970-01-01 00:00:00"
    both = _expected(departures, at, "departures").join(
        _expected(DemandHistory(spark, data_dir, ARRIVALS), at, "arrivals"), "zone_id", "full")
    return both.select(ntz_literal(at).alias("as_of"), "zone_id", "departures_mean_4", "arrivals_mean_4", "predicted_departures",
                       "predicted_arrivals", (F.col("predicted_departures") - F.col("predicted_arrivals")).alias("predicted_shortage"))


def trip_retraining_study(spark: SparkSession, data_dir: str, until: str = "2024-02-01 00:00:00") -> DataFrame:
    """Whether weekly retraining pays: errors of the saved trip model, of a model trained on the 14 days before
    each week, and of the trailing mean, for every week from the end of the saved model's range ``until`` a date.

    Each fresh model is saved under its own range. The first week's range is that of the saved model, so both
    are the same one there. Weeks without rows to test on are left out."""
    old = model_if_any(trip_history(spark, data_dir))
    rows, window = trip_history(spark, data_dir, end=until).features, F.col(WINDOW)
    none = spark.createDataFrame([], "week_start date, test_rows long, mean_target double, old_mae double, old_rmse double, "
                                     "fresh_mae double, fresh_rmse double, naive_mae double, naive_rmse double")
    found, week, end = [], dt.datetime.fromisoformat(TRIPS.end), dt.datetime.fromisoformat(until)
    while week < end:
        following = week + dt.timedelta(days=7)
        test = rows.where((window >= ntz_literal(str(week))) & (window < ntz_literal(str(following))))
        if not test.isEmpty():
            fresh = model_if_any(trip_history(spark, data_dir, start=str(week - dt.timedelta(days=14)), end=str(week)))
            for name, saved in (("old", old), ("fresh", fresh)):
                test = M.predict(saved.model, test, name) if saved else test.withColumn(name, F.lit(None).cast("double"))
            errors = []
            for name, forecast in (("old", "old"), ("fresh", "fresh"), ("naive", "rolling_mean_4")):
                diff = F.col("target") - F.col(forecast)
                errors += [F.avg(F.abs(diff)).alias(f"{name}_mae"), F.sqrt(F.avg(diff * diff)).alias(f"{name}_rmse")]
            found.append(test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg("target").alias("mean_target"), *errors)
                         .select(F.lit(week.date()).alias("week_start"), "*"))
        week = following
    return reduce(DataFrame.unionByName, found, none)
