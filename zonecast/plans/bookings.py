"""Booking demand jobs: pickup times, counts, dictionary, panel, features, split,
baselines, as-of features and the naive ranking. Every function takes
``(spark, data_dir)``; ``data_dir`` holds ``ride_bookings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.text import date_and_clock
from zonecast.operators import demand as D
from zonecast.operators import features as FT
from zonecast.operators.asof import aligned_features, calendar_of, observed_features
from zonecast.operators.zones import zone_aliases
from zonecast.plans.demand import as_of_text, booking_history
from zonecast.sources.tables import read_bookings
from zonecast.workspace import fingerprint, job_path


def booking_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking with its parsed pickup time and a validity flag."""
    return D.booking_pickup_times(read_bookings(spark, data_dir))


def booking_demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking requests of every status per 15-minute window and exact zone name."""
    return booking_history(spark, data_dir).counts


def booking_top_demand_cells(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return D.top_cells(booking_history(spark, data_dir).counts, "zone_name", k)


def booking_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.demand_windows(booking_history(spark, data_dir).counts)


def booking_zone_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone name -> dense id in code-point order, over all bookings. It is saved beside the booking
    models, in place of an earlier one for the same input."""
    path = job_path(spark, "models", f"zone-dictionary-{fingerprint(data_dir)}")
    booking_history(spark, data_dir).dictionary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def booking_zone_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spellings of each pickup zone and the one name they stand for, so that its demand can be counted together."""
    return zone_aliases(read_bookings(spark, data_dir))


def booking_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window x every observed zone (dictionary ids), zero-filled."""
    return booking_history(spark, data_dir).panel.select(D.WINDOW, "zone_id", "zone_name", D.COUNT)


def booking_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_history(spark, data_dir).features


def booking_split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    h = booking_history(spark, data_dir)
    return FT.split_membership(h.features, "zone_id", h.cutoff)


def booking_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    h = booking_history(spark, data_dir)
    return FT.split_summary(h.features, h.cutoff)


def booking_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    h = booking_history(spark, data_dir)
    return FT.rolling_mean_baseline(h.features, h.cutoff)


def booking_mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    h = booking_history(spark, data_dir)
    return FT.training_mean_baseline(h.features, h.cutoff)


def booking_asof_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Forecast-time features per named zone from its latest non-empty windows."""
    h = booking_history(spark, data_dir)
    as_of = h.resolve_as_of(as_of_text(as_of)) or "1970-01-01 00:00:00"
    feats = observed_features(h.counts, "zone_name", as_of, h.profile.min_history)
    return feats.join(h.dictionary, "zone_name").select(
        "zone_name", "zone_id", "n_history", *calendar_of(as_of, False), "lag_1", "lag_2", "rolling_mean_4"
    )


def booking_asof_features_aligned(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Forecast-time features per zone from the gap-free series, as in training."""
    h = booking_history(spark, data_dir)
    as_of = h.resolve_as_of(as_of_text(as_of)) or "1970-01-01 00:00:00"
    feats = aligned_features(h.panel, "zone_id", as_of, h.profile.bucket_minutes, ("zone_name",))
    return feats.select("zone_id", "zone_name", *calendar_of(as_of, False), "lag_1", "lag_2", "rolling_mean_4")


def booking_naive_zone_ranking(spark: SparkSession, data_dir: str, as_of=None, k: int = 20) -> DataFrame:
    """Top named zones by the mean of their latest four non-empty windows, ranked."""
    h = booking_history(spark, data_dir)
    as_of = h.resolve_as_of(as_of_text(as_of)) or "1970-01-01 00:00:00"
    feats = observed_features(h.counts, "zone_name", as_of, h.profile.min_history)
    order = [F.col("predicted_demand").desc(), F.col("zone_name").asc()]
    top = feats.select("zone_name", F.col("rolling_mean_4").alias("predicted_demand")).orderBy(*order).limit(k)
    return D.number_rows(top, order, "rank").select("rank", "zone_name", "predicted_demand")


def booking_unserved_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and hour of day: booking requests by outcome, the share that wasn't
    completed and the booking value lost with it."""
    status, value = F.col("booking_status"), F.col("booking_value")
    pickup = date_and_clock(F.col("booking_date"), F.col("booking_time"))
    lost = F.when((status == "Success") | value.isNull() | F.isnan(value), 0.0).otherwise(value)
    outcome = lambda name, text: F.count_if(status == text).alias(name)
    return (read_bookings(spark, data_dir).withColumn("pickup", pickup).where("pickup is not null and pickup_location is not null")
            .groupBy(F.col("pickup_location").alias("zone_name"), F.hour("pickup").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), outcome("completed", "Success"),
                 outcome("canceled_by_driver", "Canceled by Driver"), outcome("canceled_by_customer", "Canceled by Customer"),
                 outcome("incomplete", "Incomplete"), F.sum(lost).alias("unserved_value"))
            .select("zone_name", "hour", "requests", "completed", "canceled_by_driver", "canceled_by_customer", "incomplete",
                    ((F.col("requests") - F.col("completed")) / F.col("requests")).alias("unserved_share"), "unserved_value"))
