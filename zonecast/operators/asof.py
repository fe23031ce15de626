"""Forecast-time features: what a zone looks like at a chosen window.

Two histories are offered:

* ``observed``: a zone's latest non-empty windows at or before ``as_of``, whatever their
  age (empty windows are skipped). This is what the ranked forecast uses.
* ``aligned``: the gap-free panel exactly as in training: the four buckets right before
  ``as_of``, zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.timefn import day_of_week, hour_of, is_weekend, ntz_literal
from zonecast.operators.demand import COUNT, WINDOW


def calendar_of(as_of: str, with_weekend: bool) -> list:
    t = ntz_literal(as_of)
    cols = [hour_of(t).alias("hour"), day_of_week(t).alias("day_of_week")]
    if with_weekend:
        cols.append(is_weekend(day_of_week(t)).alias("is_weekend"))
    return cols


def observed_features(counts: DataFrame, zone_col: str, as_of: str, min_history: int = 4) -> DataFrame:
    """Per zone with at least ``min_history`` non-empty buckets at or before ``as_of``:
    ``n_history``, ``lag_1``/``lag_2`` (latest and second-latest non-empty counts) and
    ``rolling_mean_4`` (mean of the latest four).

    The latest-four selection is a ``row_number() <= 4`` filter, which Spark runs as a
    WindowGroupLimit before and after the shuffle, so only four rows per zone and task
    move; the history length comes from a separate partial aggregate."""
    history = counts.where(F.col(WINDOW) <= ntz_literal(as_of))
    newest_first = Window.partitionBy(zone_col).orderBy(F.col(WINDOW).desc())
    rn = F.col("_rn")
    latest = (
        history.withColumn("_rn", F.row_number().over(newest_first))
        .where(rn <= 4)
        .groupBy(zone_col)
        .agg(
            F.max(F.when(rn == 1, F.col(COUNT))).cast("double").alias("lag_1"),
            F.max(F.when(rn == 2, F.col(COUNT))).cast("double").alias("lag_2"),
            F.avg(F.col(COUNT)).alias("rolling_mean_4"),
        )
    )
    sizes = history.groupBy(zone_col).agg(F.count(F.lit(1)).alias("n_history"))
    return (
        sizes.where(F.col("n_history") >= min_history)
        .join(latest, zone_col)
        .select(zone_col, "n_history", "lag_1", "lag_2", "rolling_mean_4")
    )


def aligned_features(
    panel: DataFrame, zone_col: str, as_of: str, minutes: int, extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Per panel zone: counts at ``as_of`` - 1 and - 2 buckets and the mean of the four
    buckets before ``as_of``; zones lacking any of the four buckets give no row. The
    count at ``as_of`` itself is not used."""
    t = ntz_literal(as_of)
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    lo = t - F.expr(f"INTERVAL {4 * minutes} MINUTES")
    window_rows = panel.where((F.col(WINDOW) >= lo) & (F.col(WINDOW) < t))
    c = F.col(COUNT)
    return (
        window_rows.groupBy(zone_col, *extra_cols)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max(F.when(F.col(WINDOW) == t - step, c)).cast("double").alias("lag_1"),
            F.max(F.when(F.col(WINDOW) == t - step - step, c)).cast("double").alias("lag_2"),
            F.avg(c).alias("rolling_mean_4"),
        )
        .where(F.col("_n") == 4)
        .drop("_n")
    )


def observed_series_features(counts: DataFrame, zone_col: str) -> DataFrame:
    """``counts`` plus ``s``: for every non-empty cell, the observed-history features
    that hold from that cell until the zone's next non-empty cell, as a struct of
    ``n_history`` (cells so far), ``lag_1``, ``lag_2`` and ``rolling_mean_4`` (mean of
    the latest four). One window pass per zone over the sparse counts."""
    w = Window.partitionBy(zone_col).orderBy(WINDOW)
    last4 = w.rowsBetween(-3, 0)
    c = F.col(COUNT)
    state = F.struct(
        F.row_number().over(w).cast("long").alias("n_history"),
        c.cast("double").alias("lag_1"),
        F.lag(c, 1).over(w).cast("double").alias("lag_2"),
        F.avg(c).over(last4).alias("rolling_mean_4"),
    )
    return counts.select("*", state.alias("s"))
