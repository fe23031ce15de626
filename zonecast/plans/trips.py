"""Trip demand jobs: counts, windows, panel, features, split, baselines, as-of features
and the naive ranking. Every function takes ``(spark, data_dir)``; ``data_dir`` holds
``taxi_trips`` (and ``taxi_zones`` where names are needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.timefn import floor_to_bucket, ntz_literal
from zonecast.operators import demand as D
from zonecast.operators import features as FT
from zonecast.operators.asof import aligned_features, calendar_of, observed_features
from zonecast.operators.zones import with_zone_names
from zonecast.plans.demand import as_of_text, trip_history
from zonecast.profiles import TRIPS
from zonecast.sources.tables import read_trips, read_zone_lookup


def zone_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zone lookup with ``N/A`` read as missing, keyed by LocationID."""
    return read_zone_lookup(spark, data_dir)


def trip_demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 15-minute pickup window and pickup zone over the profile's date range."""
    return trip_history(spark, data_dir).counts


def trip_demand_counts_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts decorated with the zone's name and borough, joined by id."""
    counts = trip_history(spark, data_dir).counts
    return with_zone_names(counts, read_zone_lookup(spark, data_dir)).select(
        D.WINDOW, "zone_id", D.COUNT, "Zone", "Borough"
    )


def trip_top_demand_cells(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest (window, zone) cells, ranked."""
    return D.top_cells(trip_history(spark, data_dir).counts, "zone_id", k)


def trip_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty pickup windows with labels; the latest is the default forecast time."""
    return D.demand_windows(trip_history(spark, data_dir).counts)


def trip_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window x every observed zone, zero-filled."""
    return trip_history(spark, data_dir).panel


def trip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature rows with calendar fields, lags, trailing mean and next-window label."""
    return trip_history(spark, data_dir).features


def trip_split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label of every feature row at the 0.8 quantile of bucket time."""
    h = trip_history(spark, data_dir)
    return FT.split_membership(h.features, "zone_id", h.cutoff)


def trip_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoff time and the sizes of the training and test sets."""
    h = trip_history(spark, data_dir)
    return FT.split_summary(h.features, h.cutoff)


def trip_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of predicting the trailing four-window mean."""
    h = trip_history(spark, data_dir)
    return FT.rolling_mean_baseline(h.features, h.cutoff)


def trip_mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of predicting the training-set mean target."""
    h = trip_history(spark, data_dir)
    return FT.training_mean_baseline(h.features, h.cutoff)


def trip_asof_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Forecast-time features per zone from its latest non-empty windows at ``as_of``
    (default: the latest non-empty window)."""
    h = trip_history(spark, data_dir)
    as_of = h.resolve_as_of(as_of_text(as_of))
    if as_of is None:
        as_of = "1970-01-01 00:00:00"
    feats = observed_features(h.counts, "zone_id", as_of, h.profile.min_history)
    return feats.select(
        "zone_id", "n_history", *calendar_of(as_of, True), "lag_1", "lag_2", "rolling_mean_4"
    )


def trip_asof_features_aligned(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Forecast-time features per zone from the gap-free series, as in training."""
    h = trip_history(spark, data_dir)
    as_of = h.resolve_as_of(as_of_text(as_of))
    if as_of is None:
        as_of = "1970-01-01 00:00:00"
    feats = aligned_features(h.panel, "zone_id", as_of, h.profile.bucket_minutes)
    return feats.select("zone_id", *calendar_of(as_of, True), "lag_1", "lag_2", "rolling_mean_4")


def trip_naive_zone_ranking(spark: SparkSession, data_dir: str, as_of=None, k: int = 20) -> DataFrame:
    """Top zones by the mean of their latest four non-empty windows, with names."""
    feats = trip_asof_features(spark, data_dir, as_of)
    scored = feats.select("zone_id", F.col("rolling_mean_4").alias("predicted_demand"))
    top = scored.orderBy(F.col("predicted_demand").desc(), F.col("zone_id").asc()).limit(k)
    named = with_zone_names(top, read_zone_lookup(spark, data_dir))
    return named.select("zone_id", "Zone", "Borough", "predicted_demand").orderBy(
        F.col("predicted_demand").desc(), F.col("zone_id").asc()
    )


def trip_fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-minute window and zone: taxis that arrived and left, and the balance of both since
    the start of the range. Pickups and drop-offs are judged by their own times."""
    trips = read_trips(spark, data_dir)
    def moves(time: str, zone: str, arrived: int) -> DataFrame:
        inside = (F.col(time) >= ntz_literal(TRIPS.start)) & (F.col(time) < ntz_literal(TRIPS.end))
        return trips.where(inside).select(floor_to_bucket(F.col(time), TRIPS.bucket_minutes).alias("window_start"),
                                          F.col(zone).cast("int").alias("zone_id"), F.lit(arrived).alias("arrived"))

    both = moves("tpep_dropoff_datetime", "DOLocationID", 1).union(moves("tpep_pickup_datetime", "PULocationID", 0))
    cells = both.groupBy("window_start", "zone_id").agg(
        F.count_if(F.col("arrived") == 1).alias("arrivals"), F.count_if(F.col("arrived") == 0).alias("departures"))
    so_far = Window.partitionBy("zone_id").orderBy("window_start")
    return cells.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
