"""A topic's events as a clean table by day, each event once.

Records with equal fields are copies of one event, wherever in the topic they stand. Each micro-batch keeps
the events it brought, with the number of their copies. The days that these fall on are then written anew from
all batches, so an event that comes again later, or late, still has one row. A batch that is run again
replaces its own events first, so a stop at any point neither loses nor repeats one.

    <workdir>/arrived/batch_id=.../event_date=...   what each batch brought
    <workdir>/events/event_date=...                 the table to read
    <workdir>/quarantine/batch_id=...               records without a pickup time"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.profiles import DemandProfile
from zonecast.streaming.counts import TopicSource, event_schema
from zonecast.streaming.events import decode
from zonecast.workspace import is_folder

_DAY = 86_400_000_000  # microseconds


@dataclass
class TopicArchive:
    """The events of a topic that have reached ``workdir``."""

    spark: SparkSession
    profile: DemandProfile
    workdir: str

    def update(self, source: TopicSource) -> None:
        """Archive all records that have arrived in ``source`` since the last update."""
        records = decode(source.read_stream(self.spark), event_schema(self.profile), keep=("timestamp", "value"))
        query = (records.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.workdir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    @property
    def _fields(self) -> list[str]:
        return event_schema(self.profile).fieldNames()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        timed = F.col("pickup_ts").isNotNull()
        batch.where(~timed).select("partition", "offset", "value").write.mode("overwrite").parquet(
            f"{self.workdir}/quarantine/batch_id={batch_id}")
        micros = F.unix_micros("pickup_ts")
        day = F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int"))  # on the UTC clock
        events = batch.where(timed).withColumns({
            "event_date": day, "first": F.struct("timestamp", "partition", "offset"), "copies": F.lit(1).cast("long")})
        self._once(events).write.mode("overwrite").partitionBy("event_date").parquet(f"{self.workdir}/arrived/batch_id={batch_id}")

        arrived = self._read("arrived", "first struct<timestamp: timestamp, partition: int, offset: bigint>, batch_id bigint")
        arrived = arrived.where(F.col("batch_id") <= batch_id)
        days = [row[0] for row in arrived.where(F.col("batch_id") == batch_id).select(F.col("event_date").cast("string")).distinct().collect()]
        if days:
            self._once(arrived.where(F.col("event_date").cast("string").isin(days))).select("*", "first.partition", "first.offset").drop("first").write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(f"{self.workdir}/events")

    def _once(self, events: DataFrame) -> DataFrame:
        return events.groupBy("event_date", "pickup_ts", *self._fields).agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies"))

    def _read(self, table: str, more: str) -> DataFrame:
        fields = T.StructType.fromDDL(f"event_date date, copies bigint, pickup_ts timestamp, {more}").fields
        schema = T.StructType(fields + event_schema(self.profile).fields)
        if not is_folder(self.spark, f"{self.workdir}/{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.workdir}/{table}")

    def events(self) -> DataFrame:
        """One row per event: its day, where its first copy stands, its number of copies, and its fields."""
        return self._read("events", "partition int, offset bigint").select(
            "event_date", "partition", "offset", "copies", "pickup_ts", *self._fields)

    def quarantine(self) -> DataFrame:
        """The records without a readable pickup time."""
        schema = "partition int, offset bigint, value binary"
        if not is_folder(self.spark, f"{self.workdir}/quarantine"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.workdir}/quarantine")
