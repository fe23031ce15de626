"""Model training, the saved-model registry and everything that scores with it.

Saved models live below the shared job folder (``spark.checkpoint.dir``), one folder per
profile, input table and training parameters, with one version per training run:

    <shared>/zonecast/models/<profile>-<key>/v=<time>-<id>/model        PipelineModel
    <shared>/zonecast/models/<profile>-<key>/v=<time>-<id>/dictionary   zone dictionary (bookings)
    <shared>/zonecast/models/<profile>-<key>/v=<time>-<id>/report       one-row training report

The report is written last and marks a complete save. Retraining adds a version and
never deletes an earlier one. Jobs that need "the saved model" load the latest complete
version and train one first only when there is none.
"""

from __future__ import annotations

import datetime
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.timefn import ntz_literal
from zonecast.operators import features as FT
from zonecast.operators import model as M
from zonecast.plans.demand import DemandHistory, booking_history, trip_history
from zonecast.profiles import BOOKINGS, TRIPS
from zonecast.sources.tables import table_path
from zonecast.workspace import fingerprint, job_path, latest_version, new_version, path_signature


@dataclass
class SavedModel:
    path: str
    model: PipelineModel
    report: DataFrame
    features: tuple[str, ...]
    dictionary: DataFrame | None = None


def model_path(spark: SparkSession, history: DemandHistory, features: tuple[str, ...]) -> str:
    """Folder of the saved model for this input table (by location and file metadata)
    and these training parameters."""
    p = history.profile
    table = table_path(history.data_dir, "taxi_trips" if history.is_trips else "ride_bookings")
    location = os.path.abspath(table) if "://" not in table else table
    key = fingerprint(
        location, path_signature(spark, table),
        FEATURE_CODE, history.start, history.end, features, p.trees, p.depth, p.learning_rate, p.split_quantile,
    )
    return job_path(spark, "models", f"{p.name}-{key}")


#: Part of a saved model's key. Raise it when features are computed in another way.
FEATURE_CODE = 2


def train(history: DemandHistory, features: tuple[str, ...] | None = None, save: bool = True,
          partitions: int | None = None, path: str | None = None) -> SavedModel:
    """Fit the profile's model on the training side of the time split, score the test
    side, and (by default) save model, dictionary and report, in a new version or at ``path``. The feature table
    lies in the shared checkpoint folder, so the many training passes read a short
    lineage and survive executor loss. They run in ``partitions`` tasks, by default as many as suit the rows and
    the cores."""
    spark = history.spark
    profile = history.profile
    features = tuple(features or profile.features)
    feats = history.features
    cutoff = history.cutoff
    stable = feats.select("pickup_window", *features, "target")
    sizes = FT.split_summary(stable, cutoff).first()
    if not sizes["train_rows"]:
        raise ValueError(
            f"no {profile.name} training rows in {history.data_dir}: a zone needs at least six "
            "consecutive buckets of history before it yields a feature row"
        )
    train_rows = M.in_training_tasks(stable.where(FT.is_train(cutoff)), sizes["train_rows"], partitions)
    test_rows = stable.where(~FT.is_train(cutoff))
    model = M.fit(M.with_features_cast(train_rows, features), features, profile.trees, profile.depth,
                  profile.learning_rate)
    scored = M.predict(model, M.with_features_cast(test_rows, features))
    metrics = FT.error_metrics(scored, "target", M.PREDICTION).first()
    report = spark.createDataFrame(
        [(sizes["train_rows"], sizes["test_rows"], sizes["cutoff"], metrics["mae"], metrics["rmse"])],
        "train_rows long, test_rows long, cutoff timestamp_ntz, mae double, rmse double",
    )
    path = path or new_version(model_path(spark, history, features))
    dictionary = None if history.is_trips else history.dictionary
    if save:
        model.save(f"{path}/model")
        if dictionary is not None:
            dictionary.write.parquet(f"{path}/dictionary")
        report.write.parquet(f"{path}/report")
        report = spark.read.parquet(f"{path}/report")
        if dictionary is not None:
            dictionary = spark.read.parquet(f"{path}/dictionary")
    return SavedModel(path, model, report, features, dictionary)


def load(history: DemandHistory, features: tuple[str, ...] | None = None) -> SavedModel | None:
    """The saved model for this input and parameters, or None when there is none."""
    spark = history.spark
    features = tuple(features or history.profile.features)
    path = latest_version(spark, model_path(spark, history, features), "report")
    if path is None:
        return None
    model = PipelineModel.load(f"{path}/model")
    dictionary = None if history.is_trips else spark.read.parquet(f"{path}/dictionary")
    return SavedModel(path, model, spark.read.parquet(f"{path}/report"), features, dictionary)


def load_or_train(history: DemandHistory, features: tuple[str, ...] | None = None) -> SavedModel:
    return load(history, features) or train(history, features)


def model_if_any(history: DemandHistory) -> SavedModel | None:
    """The saved model, trained first if there is none, or None if there are no rows to train on."""
    saved = load(history)
    if saved is None and not history.features.isEmpty():
        saved = train(history)
    return saved


def booking_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary saved with the booking model when one exists, else a fresh fit."""
    history = booking_history(spark, data_dir)
    path = latest_version(spark, model_path(spark, history, BOOKINGS.features), "report")
    if path is not None:
        return spark.read.parquet(f"{path}/dictionary")
    return history.dictionary


#: Sizes that the trip model is chosen from (trees, depth), and the days they are compared on.
CANDIDATES = ((80, 4), (100, 5))
VALIDATION_DAYS = 3


# ----------------------------------------------------------------------------- jobs


def trip_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trip model on the time split, save it, and report sizes, cutoff and
    holdout errors (one row)."""
    return train(trip_history(spark, data_dir)).report


def booking_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the zone dictionary and the booking model, save both, report one row."""
    return train(booking_history(spark, data_dir)).report


def selected_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The latest model that :func:`trip_model_selection` has saved for these trips."""
    base = f"{model_path(spark, trip_history(spark, data_dir), TRIPS.features)}-selected"
    path = latest_version(spark, base, "validation")
    return PipelineModel.load(f"{path}/model") if path else None


def trip_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the trip model's size on the last days before the test period, and save the better model.

    Each candidate is fitted on the training rows before a validation day's midnight and predicts that
    day's rows, so no model sees a later row than those it is judged on, and none sees a test row.
    The candidate with the lowest mean error, on a tie the one with fewer trees, is fitted on all
    training rows and saved apart from the standard model. Without training rows there are no rows and
    no model."""
    history = trip_history(spark, data_dir)
    features, window = TRIPS.features, F.col("pickup_window")
    rows = M.with_features_cast(history.features.where(FT.is_train(history.cutoff)), features)
    sizes = dict(rows.groupBy(F.to_date(window)).count().collect())  # one number for each day

    def judge(trees: int, depth: int, day: datetime.date) -> tuple:
        fitted = sum(n for d, n in sizes.items() if d < day)
        errors = {"mae": None, "rmse": None}
        if fitted:
            before = M.in_training_tasks(rows.where(window < ntz_literal(f"{day} 00:00:00")), fitted)
            model = M.fit(before, features, trees, depth, TRIPS.learning_rate)
            errors = FT.error_metrics(M.predict(model, rows.where(F.to_date(window) == F.lit(day))), "target", M.PREDICTION).first()
        return trees, depth, day, fitted, sizes[day], errors["mae"], errors["rmse"]

    # side by side, since the many small jobs of one fit leave most cores idle
    runs = [(*size, day) for size in CANDIDATES for day in sorted(sizes)[-VALIDATION_DAYS:]]
    with ThreadPoolExecutor(len(CANDIDATES) * VALIDATION_DAYS) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(lambda run: judge(*run)), runs))
    table = spark.createDataFrame(found, "trees int, depth int, valid_day date, train_rows long, valid_rows long, mae double, rmse double")
    if not found:
        return table

    def mean_error(candidate: tuple[int, int]) -> tuple[float, int]:
        errors = [r[5] for r in found if r[:2] == candidate and r[5] is not None]
        return sum(errors) / len(errors) if errors else 0.0, candidate[0]

    trees, depth = min(CANDIDATES, key=mean_error)
    path = new_version(f"{model_path(spark, history, features)}-selected")
    M.fit(M.in_training_tasks(rows, sum(sizes.values())), features, trees, depth, TRIPS.learning_rate).save(f"{path}/model")
    table.write.parquet(f"{path}/validation")
    return table


def _holdout(history: DemandHistory) -> DataFrame:
    saved = load_or_train(history)
    test = history.features.where(~FT.is_train(history.cutoff))
    scored = M.predict(saved.model, M.with_features_cast(test, saved.features))
    return scored.select("pickup_window", F.col("zone_id").cast("int"), "target", M.PREDICTION)


def trip_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw predictions of the saved trip model on every test feature row."""
    return _holdout(trip_history(spark, data_dir))


def booking_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw predictions of the saved booking model on every test feature row."""
    return _holdout(booking_history(spark, data_dir))


def _errors_by_volume(history: DemandHistory, dataset: str) -> DataFrame | None:
    """Holdout errors per quarter of the zones, ordered by their demand in the training rows."""
    is_train = FT.is_train(history.cutoff)
    if history.features.where(~is_train).isEmpty():
        return None
    volumes = history.features.groupBy(F.col("zone_id").cast("int").alias("zone_id")).agg(
        F.coalesce(F.sum(F.when(is_train, F.col("target"))), F.lit(0.0)).alias("volume"))
    # one row per zone, however many trips there are
    quarters = volumes.select("zone_id", (1 + F.floor(
        4 * (F.row_number().over(Window.orderBy("volume", "zone_id")) - 1) / F.lit(volumes.count()))).cast("int").alias("volume_quarter"))
    diff = F.col("target") - F.col(M.PREDICTION)
    errors = _holdout(history).join(quarters, "zone_id").groupBy("volume_quarter").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg("target").alias("mean_target"),
        F.avg(F.abs(diff)).alias("mae"), F.sqrt(F.avg(diff * diff)).alias("rmse"))
    sizes = quarters.groupBy("volume_quarter").agg(F.count(F.lit(1)).alias("zones"))
    return errors.join(sizes, "volume_quarter").select(
        F.lit(dataset).alias("dataset"), "volume_quarter", "zones", "test_rows", "mean_target", "mae", "rmse",
        F.when(F.col("mean_target") != 0, F.col("mae") / F.col("mean_target")).alias("relative_mae"))


def holdout_errors_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether quiet zones are easier to forecast than busy ones: the holdout errors of both
    models per quarter of their zones, from the quietest (1) to the busiest (4). A dataset
    without test rows gives no rows."""
    parts = [_errors_by_volume(trip_history(spark, data_dir), "trips"), _errors_by_volume(booking_history(spark, data_dir), "bookings")]
    none = spark.createDataFrame([], "dataset string, volume_quarter int, zones long, test_rows long, mean_target double, "
                                     "mae double, rmse double, relative_mae double")
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None], none)


def trip_weekend_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the trip model with and without ``is_weekend``, same split."""
    history = trip_history(spark, data_dir)
    variants = [
        ("with_weekend", TRIPS.features),
        ("without_weekend", tuple(c for c in TRIPS.features if c != "is_weekend")),
    ]
    parts = []
    for name, feats in variants:
        report = load_or_train(history, feats).report
        parts.append(report.select(F.lit(name).alias("feature_set"), "train_rows", "test_rows", "mae", "rmse"))
    return parts[0].unionByName(parts[1])


def trip_history_length_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip model trained on one week against two weeks of history: each run builds
    its own counts, panel, features, cutoff and model."""
    parts = []
    for days, end in ((7, "2024-01-08 00:00:00"), (14, "2024-01-15 00:00:00")):
        history = trip_history(spark, data_dir, start=TRIPS.start, end=end)
        report = load_or_train(history).report
        parts.append(report.select(F.lit(days).alias("range_days"), "train_rows", "test_rows", "cutoff", "mae", "rmse"))
    return parts[0].unionByName(parts[1])
