"""Demand per window and zone from a live topic, without losing late events.

A watermarked count drops an event once its window has closed. A forecast reads whole histories, so here
every event counts: each micro-batch adds the counts of its own events, and the demand is the sum over
all batches. Nothing but these counts is kept between batches. The checkpoint makes a restart go on
where the last run stopped, and a batch that is run again replaces its own counts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.timefn import floor_to_bucket, micros_to_ntz
from zonecast.operators.demand import COUNT, WINDOW
from zonecast.profiles import DemandProfile
from zonecast.streaming.counts import TopicSource, event_schema
from zonecast.streaming.events import decode
from zonecast.streaming.snapshots import since_snapshot, store_snapshot
from zonecast.workspace import is_folder


@dataclass
class LiveDemand:
    """Counts per bucket and zone of all events that have reached ``workdir``."""

    spark: SparkSession
    profile: DemandProfile
    workdir: str
    snapshot_every: int = 100  # batches

    def update(self, source: TopicSource) -> None:
        """Count all events that have arrived in ``source`` since the last update."""
        events = decode(source.read_stream(self.spark), event_schema(self.profile)).where(F.col("pickup_ts").isNotNull())
        query = (events.select("pickup_ts", F.col(self.profile.stream_zone_col).alias(self.profile.zone_col))
                 .writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.workdir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        # event times are instants; buckets are cut on the UTC clock, whatever the session's time zone
        clock = micros_to_ntz(F.unix_micros("pickup_ts"))
        (batch.groupBy(floor_to_bucket(clock, self.profile.bucket_minutes).alias(WINDOW), self.profile.zone_col)
         .agg(F.count(F.lit(1)).alias(COUNT), F.max(clock).alias("latest"))
         .write.mode("overwrite").parquet(f"{self.workdir}/counts/batch_id={batch_id}"))
        if (batch_id + 1) % self.snapshot_every == 0:
            store_snapshot(self.cells(batch_id + 1), f"{self.workdir}/snapshots", batch_id)

    def cells(self, before: int | None = None) -> DataFrame:
        """``pickup_window``, zone (null for events without one), ``trip_count`` and the ``latest`` event time."""
        zone = self.profile.zone_col
        if not is_folder(self.spark, f"{self.workdir}/counts"):
            kind = event_schema(self.profile)[self.profile.stream_zone_col].dataType.simpleString()
            return self.spark.createDataFrame([], f"{WINDOW} timestamp_ntz, {zone} {kind}, {COUNT} long, latest timestamp_ntz")
        added = self.spark.read.parquet(f"{self.workdir}/counts").withColumn("batch_id", F.col("batch_id").cast("long"))
        return since_snapshot(added, f"{self.workdir}/snapshots", before).groupBy(WINDOW, zone).agg(
            F.sum(COUNT).alias(COUNT), F.max("latest").alias("latest"))

    def closed(self) -> tuple[DataFrame, str | None]:
        """The counts of events with a zone, and the start of the latest window that has them and is closed: its
        end is as far behind the latest event as the watermark."""
        cells = self.cells()
        latest = cells.agg(F.max("latest")).first()[0]
        counts = cells.where(F.col(self.profile.zone_col).isNotNull()).select(WINDOW, self.profile.zone_col, COUNT)
        if latest is None:
            return counts, None
        behind = dt.timedelta(minutes=self.profile.watermark_minutes + self.profile.bucket_minutes)
        as_of = counts.where(F.col(WINDOW) <= F.lit(latest - behind)).agg(F.max(WINDOW).cast("string")).first()[0]
        return counts, as_of
