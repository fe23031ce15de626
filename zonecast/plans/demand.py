"""Shared demand history for both profiles: counts, panel, features and split.

A :class:`DemandHistory` is built once per job and writes the sparse counts to the shared
checkpoint folder, because the panel reads them three times (bounds, zones, cells) and as-of
features, windows and rankings read them again. Nothing is cached in the session, so a later
job on the same path sees the data that is there then.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import demand as D
from zonecast.operators import features as FT
from zonecast.operators.zones import zone_dictionary
from zonecast.profiles import BOOKINGS, TRIPS, DemandProfile
from zonecast.sources.tables import read_bookings, read_trips
from zonecast.workspace import cut_lineage


@dataclass
class DemandHistory:
    spark: SparkSession
    data_dir: str
    profile: DemandProfile
    start: str | None = None
    end: str | None = None
    bookings: DataFrame | None = None  # in place of the data folder's bookings

    def __post_init__(self):
        if self.start is None:
            self.start = self.profile.start
        if self.end is None:
            self.end = self.profile.end
        if self.bookings is None and not self.is_trips:
            self.bookings = read_bookings(self.spark, self.data_dir)

    @property
    def is_trips(self) -> bool:
        return self.profile.trip_time is not None

    @property
    def zone_col(self) -> str:
        return self.profile.zone_col

    @cached_property
    def dictionary(self) -> DataFrame:
        """Booking zone dictionary, fitted on every booking row."""
        return zone_dictionary(self.bookings)

    @cached_property
    def events(self) -> DataFrame:
        if self.is_trips:
            prof = replace(self.profile, start=self.start, end=self.end)
            return D.trip_events_in_range(read_trips(self.spark, self.data_dir), prof)
        return D.booking_events(self.bookings)

    @cached_property
    def counts(self) -> DataFrame:
        """Non-empty (pickup_window, zone) cells with their counts."""
        return cut_lineage(D.demand_counts(self.events, self.zone_col, self.profile.bucket_minutes))

    @cached_property
    def bounds(self) -> tuple[str, str] | None:
        return D.window_bounds(self.counts)

    @property
    def latest(self) -> str | None:
        return None if self.bounds is None else self.bounds[1]

    @cached_property
    def keyed_counts(self) -> DataFrame:
        """Counts keyed by the model's numeric zone id (bookings: via the dictionary)."""
        if self.is_trips:
            return self.counts
        return self.counts.join(self.dictionary, "zone_name").select(
            D.WINDOW, "zone_id", "zone_name", D.COUNT
        )

    @cached_property
    def panel(self) -> DataFrame:
        extra = () if self.is_trips else ("zone_name",)
        return D.dense_panel(self.keyed_counts, "zone_id", self.profile.bucket_minutes, extra)

    @cached_property
    def features(self) -> DataFrame:
        with_weekend = "is_weekend" in self.profile.features
        return cut_lineage(FT.feature_table(self.panel.drop("zone_name"), "zone_id", with_weekend))

    @cached_property
    def cutoff(self) -> FT.Cutoff:
        return FT.quantile_cutoff(self.features, self.profile.split_quantile)

    def resolve_as_of(self, as_of: str | None) -> str | None:
        return self.latest if as_of is None else as_of


def trip_history(spark: SparkSession, data_dir: str, **kw) -> DemandHistory:
    return DemandHistory(spark, data_dir, TRIPS, **kw)


def booking_history(spark: SparkSession, data_dir: str) -> DemandHistory:
    return DemandHistory(spark, data_dir, BOOKINGS)


def as_of_text(value) -> str | None:
    """Accept ``as_of`` as text or a datetime; return ``yyyy-MM-dd HH:mm:ss`` text."""
    if value is None:
        return None
    if hasattr(value, "strftime"):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return str(value)
