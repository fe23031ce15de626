"""Model feature rows, the chronological split and naive baselines.

All per-zone series work uses one window specification, partitioned by zone and ordered
by bucket; Catalyst evaluates the lags, the trailing mean and the label in a single
Window node over the zone-partitioned panel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.timefn import day_of_week, hour_of, is_weekend, micros_to_ntz, ntz_micros
from zonecast.operators.demand import COUNT, WINDOW


def feature_table(panel: DataFrame, zone_col: str, with_weekend: bool) -> DataFrame:
    """Calendar fields of the bucket, counts one and two buckets back, the mean of the
    four previous buckets and the next bucket's count as ``target``.

    Only rows where all exist remain: on N buckets each zone keeps N - 5 rows. A row
    depends only on earlier buckets (and the label on the next one)."""
    w = Window.partitionBy(zone_col).orderBy(WINDOW)
    prev4 = w.rowsBetween(-4, -1)
    c = F.col(COUNT)
    dow = day_of_week(F.col(WINDOW))
    cols = [
        F.col(WINDOW), F.col(zone_col), c,
        hour_of(F.col(WINDOW)).alias("hour"),
        dow.alias("day_of_week"),
    ]
    if with_weekend:
        cols.append(is_weekend(dow).alias("is_weekend"))
    cols += [
        F.lag(c, 1).over(w).cast("double").alias("lag_1"),
        F.lag(c, 2).over(w).cast("double").alias("lag_2"),
        F.when(F.count(c).over(prev4) == 4, F.avg(c).over(prev4)).alias("rolling_mean_4"),
        F.lead(c, 1).over(w).cast("double").alias("target"),
    ]
    return panel.select(*cols).dropna(subset=["lag_1", "lag_2", "rolling_mean_4", "target"])


@dataclass(frozen=True)
class Cutoff:
    """Exact interpolated quantile of bucket time, kept in microseconds."""

    micros: float | None

    @property
    def truncated(self) -> int | None:
        return None if self.micros is None else math.floor(self.micros)


def quantile_cutoff(features: DataFrame, q: float) -> Cutoff:
    """The exact, linearly interpolated ``q`` quantile of ``pickup_window`` over feature
    rows (each row counts). ``percentile`` keeps one counter per distinct bucket, which
    stays small however many rows there are."""
    row = features.agg(F.percentile(ntz_micros(F.col(WINDOW)), q).alias("q")).first()
    return Cutoff(None if row is None else row["q"])


def cutoff_time(cutoff: Cutoff):
    """The cutoff truncated to the microsecond, as a naive-timestamp column."""
    if cutoff.micros is None:
        return F.lit(None).cast("timestamp_ntz")
    return micros_to_ntz(F.lit(cutoff.truncated).cast("long"))


def is_train(cutoff: Cutoff):
    """True on rows at or before the exact cutoff (ties go to training)."""
    if cutoff.micros is None:
        return F.lit(False)
    return ntz_micros(F.col(WINDOW)).cast("double") <= F.lit(cutoff.micros)


def split_membership(features: DataFrame, zone_col: str, cutoff: Cutoff) -> DataFrame:
    return features.select(
        WINDOW, zone_col, F.when(is_train(cutoff), F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def split_summary(features: DataFrame, cutoff: Cutoff) -> DataFrame:
    """One row: truncated cutoff and the sizes of both sides (one aggregate)."""
    train = is_train(cutoff)
    return features.agg(
        F.count(F.when(train, 1)).alias("train_rows"),
        F.count(F.when(~train, 1)).alias("test_rows"),
    ).select(cutoff_time(cutoff).alias("cutoff"), "train_rows", "test_rows")


def error_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: row count, mean absolute error and root mean squared error; the errors
    are null on an empty input."""
    diff = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )


def rolling_mean_baseline(features: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Holdout errors of predicting each test row by its trailing four-bucket mean."""
    test = features.where(~is_train(cutoff))
    return error_metrics(test, "target", "rolling_mean_4")


def training_mean_baseline(features: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Holdout errors of a constant equal to the mean training target."""
    train_mean = features.where(is_train(cutoff)).agg(F.avg("target").alias("m")).first()["m"]
    test = features.where(~is_train(cutoff)).withColumn(
        "train_mean", F.lit(train_mean).cast("double")
    )
    return error_metrics(test, "target", "train_mean").select(
        F.lit(train_mean).cast("double").alias("train_mean"), "test_rows", "mae", "rmse"
    )
