"""Watermarked tumbling-window demand counts with Structured Streaming.

The stream reads the event topic from the earliest offset, decodes each message, puts a
watermark on the pickup time and counts events per (window, zone) in update mode. Each
micro-batch's changed groups are appended, by batch id, to a changelog table in the
shared job folder; the result table is the latest count per key in that changelog
(an upsert that never sums). Every so many batches the result is stored as a snapshot, so that
reading it takes one snapshot and the batches since. The checkpoint makes a restart continue where it stopped:
no record is counted twice or lost.

Offline, the topic is a table of broker records (``partition, offset, timestamp,
value``) and the file source stands in for the broker. :func:`replay` feeds such a table
to the stream in broker-time slices, one micro-batch per slice with a restart from the
checkpoint in between, which is how late arrivals become visible and are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.profiles import DemandProfile, TRIPS
from zonecast.sources.tables import TOPIC_SCHEMA
from zonecast.streaming.events import BOOKING_EVENT_SCHEMA, TRIP_EVENT_SCHEMA, decode
from zonecast.streaming.snapshots import since_snapshot, store_snapshot
from zonecast.workspace import is_folder, move_folder


def event_schema(profile: DemandProfile):
    return TRIP_EVENT_SCHEMA if profile.name == TRIPS.name else BOOKING_EVENT_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """A broker topic, or a folder standing in for it: of Parquet broker records or, with ``lines``, of
    JSON lines as a :class:`~zonecast.streaming.events.TopicSink` writes them."""

    topic: str | None = None
    bootstrap_servers: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    lines: bool = False

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.bootstrap_servers:
            raw = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .load()
            )
            return raw.select("partition", "offset", "timestamp", "value")
        if self.lines:
            raw = spark.readStream.option("recursiveFileLookup", "true").text(self.folder)
            return raw.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields[:-1]],
                              F.col("value").cast("binary").alias("value"))
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        else:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(self.folder)


def table_topic(spark: SparkSession, data_dir: str, table: str) -> TopicSource:
    """The offline copy ``<data_dir>/<table>.parquet`` of a topic, one file or a folder of part
    files, read as a stream."""
    if is_folder(spark, f"{data_dir}/{table}.parquet"):
        return TopicSource(folder=f"{data_dir}/{table}.parquet")
    return TopicSource(folder=data_dir, file_glob=f"{table}.parquet")


READ_METRICS = "topic_records"


def windowed_counts(records: DataFrame, profile: DemandProfile) -> DataFrame:
    """Running count per (tumbling window, zone) of decoded events with a watermark on
    pickup time. Records whose pickup text does not parse are not counted; a null zone
    is a group of its own. Each micro-batch reports how many records it read and how
    many were not readable JSON (``observedMetrics`` of the progress)."""
    events = decode(records, event_schema(profile), observe=READ_METRICS)
    zone = profile.stream_zone_col
    agg = (
        events.withWatermark("pickup_ts", profile.watermark)
        .groupBy(F.window("pickup_ts", profile.stream_window), F.col(zone))
        .agg(F.count(F.lit(1)).alias(profile.stream_count_col))
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        zone,
        profile.stream_count_col,
    )


@dataclass
class StreamRun:
    spark: SparkSession
    profile: DemandProfile
    workdir: str
    progress: list[dict] = field(default_factory=list)
    slices: dict[int, int] = field(default_factory=dict)  # batch id -> replay slice
    snapshot_every: int = 100  # batches

    @property
    def checkpoint(self) -> str:
        return f"{self.workdir}/checkpoint"

    @property
    def changelog_path(self) -> str:
        return f"{self.workdir}/changelog"

    def changelog(self) -> DataFrame:
        """Every emitted change: ``batch_id``, window, zone and the running count."""
        p = self.profile
        if not is_folder(self.spark, self.changelog_path):
            zone = event_schema(p)[p.stream_zone_col].dataType.simpleString()
            return self.spark.createDataFrame([], f"batch_id long, window_start timestamp, window_end timestamp, "
                                                  f"{p.stream_zone_col} {zone}, {p.stream_count_col} long")
        return self.spark.read.parquet(self.changelog_path).select(
            F.col("batch_id").cast("long"), "window_start", "window_end", p.stream_zone_col, p.stream_count_col
        )

    def counts(self, before: int | None = None) -> DataFrame:
        """Result table: the latest running count of every key (upsert, never a sum), as it was
        ``before`` a batch if one is given. Reads the latest snapshot and the changes since."""
        p = self.profile
        changes = since_snapshot(self.changelog(), self._snapshots, before)
        latest = changes.groupBy("window_start", p.stream_zone_col).agg(
            F.max_by(F.struct("window_end", p.stream_count_col), "batch_id").alias("_v")
        )
        return latest.select("window_start", "_v.window_end", p.stream_zone_col, f"_v.{p.stream_count_col}")

    @property
    def _snapshots(self) -> str:
        return f"{self.workdir}/snapshots"

    def store_snapshot(self, batch_id: int) -> None:
        """Store the result table as it is after a batch."""
        store_snapshot(self.counts(batch_id + 1), self._snapshots, batch_id)

    def reports(self) -> DataFrame:
        """One row per finished run that read records: its ``first_batch``, how many ``records`` it read, how
        many were ``unreadable``, and how many were dropped as ``late``."""
        schema = "first_batch long, records long, unreadable long, late long"
        if not is_folder(self.spark, f"{self.workdir}/reports"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.workdir}/reports")

    def store_report(self, batches: list[dict]) -> None:
        """Store the report of a run over ``batches``. Each record with a pickup time was either late or has
        raised a count, so the late ones are those that the result table didn't grow by."""
        metrics = [(b["batchId"], m) for b in batches if (m := (b.get("observedMetrics") or {}).get(READ_METRICS)) and m["records"]]
        if not metrics:
            return
        first = min(batch for batch, _ in metrics)
        size = lambda counts: counts.agg(F.coalesce(F.sum(self.profile.stream_count_col), F.lit(0))).first()[0]
        total = lambda name: sum(int(m[name]) for _, m in metrics)
        late = total("timed") - (size(self.counts()) - size(self.counts(first)))
        self.spark.createDataFrame([(first, total("records"), total("unreadable"), late)], self.reports().schema).coalesce(1).write.mode(
            "append").parquet(f"{self.workdir}/reports")

    @property
    def dropped_by_watermark(self) -> int:
        """Groups that the stateful operator dropped as late, from the query progress. Spark counts
        them after each task has pre-aggregated its records, so several late records of one
        window and zone can count as one; :meth:`reports` counts the records."""
        return sum(
            op.get("numRowsDroppedByWatermark", 0)
            for pr in self.progress for op in pr.get("stateOperators", [])
        )

    @property
    def unreadable(self) -> int:
        """Records whose JSON could not be read, over all batches run."""
        total = 0
        for pr in self.progress:
            metrics = (pr.get("observedMetrics") or {}).get(READ_METRICS)
            if metrics is not None:
                total += int(metrics["unreadable"] or 0)
        return total

    def watermarks(self) -> list[tuple[int, str | None]]:
        """(batch id, event-time watermark in force) for every batch run."""
        return sorted({(pr["batchId"], pr.get("eventTime", {}).get("watermark")) for pr in self.progress})


def _changelog_writer(run: StreamRun):
    def write(batch: DataFrame, batch_id: int) -> None:
        # one folder per batch, overwritten on a retry of the same batch: idempotent
        batch.write.mode("overwrite").parquet(f"{run.changelog_path}/batch_id={batch_id}")
        if (batch_id + 1) % run.snapshot_every == 0:
            run.store_snapshot(batch_id)

    return write


def run_once(run: StreamRun, source: TopicSource) -> list[dict]:
    """Process everything available in ``source`` from the checkpoint, stop, and store a report."""
    spark = run.spark
    counts = windowed_counts(source.read_stream(spark), run.profile)
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(run))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    new = [p for p in (query.recentProgress or [])]
    run.progress.extend(new)
    run.store_report(new)
    return new


def start(run: StreamRun, source: TopicSource, every: str = "30 seconds", echo: bool = False):
    """Start the count as a long-running query that processes new records every
    ``every`` until it is stopped; returns the ``StreamingQuery``. With ``echo`` each
    batch's changed groups are also printed, untruncated, on the Spark driver's console
    (for watching a small topic by eye)."""
    spark = run.spark
    writer = _changelog_writer(run)

    def write(batch: DataFrame, batch_id: int) -> None:
        writer(batch, batch_id)
        if echo:
            spark.read.parquet(f"{run.changelog_path}/batch_id={batch_id}").show(truncate=False)

    counts = windowed_counts(source.read_stream(spark), run.profile)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", run.checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def count_topic(spark: SparkSession, source: TopicSource, profile: DemandProfile, workdir: str) -> StreamRun:
    """Count the whole topic from the earliest offset in one trigger."""
    run = StreamRun(spark, profile, workdir)
    run_once(run, source)
    return run


def replay(spark: SparkSession, topic: DataFrame, profile: DemandProfile, workdir: str, slices: int = 8) -> StreamRun:
    """Feed an offline topic table to the stream in ``slices`` consecutive broker-time
    slices. The slices are written in one pass over the topic; each is then moved to the stream's folder and
    consumed by one restart of the query from the same checkpoint, so each slice is one micro-batch and
    the watermark advances between slices as it would on a live broker."""
    run = StreamRun(spark, profile, workdir)
    bounds = topic.agg(
        F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")
    ).first()
    stage = f"{workdir}/stage"
    if bounds["lo"] is None:
        return run
    lo, hi = bounds["lo"], bounds["hi"]
    place = F.floor(F.lit(slices) * (F.unix_micros("timestamp") - lo) / (hi - lo + 1))
    topic.withColumn("slice", place).write.partitionBy("slice").parquet(f"{workdir}/slices")
    source = TopicSource(folder=stage)
    for i in range(slices):
        if not move_folder(spark, f"{workdir}/slices/slice={i}", f"{stage}/slice={i}"):
            continue
        for pr in run_once(run, source):
            if pr.get("numInputRows", 0) > 0:
                run.slices[pr["batchId"]] = i
    return run


def late_rows(run: StreamRun) -> DataFrame:
    """The records that came too late during a :func:`replay`, with the ``run`` (slice) that
    brought them and its watermark: the latest pickup time of all earlier slices, to the
    millisecond, minus the profile's delay. A record is late if its window ended at or before
    the watermark; each late record is a row of its own."""
    spark, p = run.spark, run.profile
    staged_schema = T.StructType(TOPIC_SCHEMA.fields + [T.StructField("slice", T.IntegerType())])
    staged = (spark.read.schema(staged_schema).parquet(f"{run.workdir}/stage") if is_folder(spark, f"{run.workdir}/stage")
              else spark.createDataFrame([], staged_schema))
    events = decode(staged, event_schema(p), keep=("slice",)).where(F.col("pickup_ts").isNotNull())
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # one row per slice
    marks = events.groupBy("slice").agg(F.max("pickup_ts").alias("latest")).select(
        "slice", (F.date_trunc("millisecond", F.max("latest").over(earlier)) - F.expr(f"interval {p.watermark}")).alias("watermark"))
    window = F.window("pickup_ts", p.stream_window)
    return (events.withColumns({"window_start": window.start, "window_end": window.end}).join(F.broadcast(marks), "slice")
            .where(F.col("window_end") <= F.col("watermark"))
            .select("partition", "offset", F.col("slice").alias("run"), "pickup_ts", p.stream_zone_col, "window_start", "watermark"))
