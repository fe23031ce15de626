"""Tables that a stream grows batch by batch, with a snapshot now and then.

Each micro-batch adds its rows under its own ``batch_id``. A snapshot holds what all batches up to one amount
to, so a reader takes the latest snapshot and the batches since, however long the stream has run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.workspace import latest_version


def since_snapshot(changes: DataFrame, snapshots: str, before: int | None = None) -> DataFrame:
    """The rows of the latest snapshot and of the batches after it. With ``before``, later batches and
    their snapshots are left out."""
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    found = latest_version(changes.sparkSession, snapshots, "_SUCCESS", None if before is None else f"{before:012d}")
    if found is None:
        return changes
    upto = int(found.rsplit("=", 1)[1].split("-")[0])
    stored = changes.sparkSession.read.parquet(found).withColumn("batch_id", F.lit(upto).cast("long"))
    return changes.where(F.col("batch_id") > upto).unionByName(stored)


def store_snapshot(table: DataFrame, snapshots: str, batch_id: int) -> None:
    """Store ``table`` as what the batches up to ``batch_id`` amount to."""
    table.write.parquet(f"{snapshots}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}")
