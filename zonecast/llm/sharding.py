"""Contiguous output shards of near-equal byte size.

Documents stand in one global order, by a hash of their text and then by id. Prefix sums of
their sizes place each one on the line from 0 to the total, and the line is cut at equal
targets. Copies of a text are neighbours in that order, so a cut that falls into a group of
copies moves to the nearer end of the group, unless the group is larger than the largest
single document; such a group is cut between two of its documents. No shard is therefore
further from its target than about one largest document at either end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.ordering import RunningTotals, running_totals

#: Bytes that one document takes in a shard beside its text: a length field.
RECORD_OVERHEAD = 8
SHARDS = 24


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its ``size``, its text's CRC-32, its
    ``shard`` (0 to ``shards`` - 1) and its ``slot`` there, without gaps from 0.

    A null text has no bytes and the checksum 0; it still takes its record overhead. Rows with
    equal ids and texts take any order among themselves, unless the columns ``key``, which the
    result keeps, tell them apart. With fewer documents than shards some shards stay empty.
    Other columns are ignored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        *key,
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    line = running_totals(rows, ["text_hash", "text_crc32", "doc_id", *key], "size")
    cuts = _cuts(line, shards)
    offsets = np.array([c[0] for c in cuts], dtype=np.int64)
    positions = np.array([0, *(c[1] for c in cuts)], dtype=np.int64)

    @F.pandas_udf("shard int, slot long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for before, position in parts:
            shard = np.searchsorted(offsets, before.to_numpy(), side="right")
            yield pd.DataFrame({"shard": shard.astype(np.int32), "slot": position.to_numpy() - positions[shard]})

    return (line.rows.withColumn("place", place("before", "position"))
            .select(*key, "doc_id", "size", "text_crc32", "place.shard", "place.slot"))


def _cuts(line: RunningTotals, shards: int) -> list[tuple[int, int]]:
    """For each shard but the first, the offset and position of its first row. Only the rows
    on which a target falls, and the extents of their groups, reach the Spark driver."""
    if not line.total:
        return []
    at = lambda offset: F.floor(offset * F.lit(shards / line.total))
    end = F.col("before") + F.col("size")
    hits = line.rows.where(at(F.col("before")) < F.least(at(end), F.lit(shards - 1))).collect()
    groups = {
        (g["text_hash"], g["text_crc32"]): g
        for g in line.rows.where(F.col("text_hash").isin([h["text_hash"] for h in hits]))
        .groupBy("text_hash", "text_crc32")
        .agg(F.min("before").alias("before"), F.sum("size").alias("size"),
             F.min("position").alias("position"), F.count(F.lit(1)).alias("rows")).collect()
    } if hits else {}
    cuts = []
    for k in range(1, shards):
        target = k * line.total / shards
        hit = next((h for h in hits if h["before"] <= target <= h["before"] + h["size"]), None)
        if hit is None:
            continue
        group = groups[hit["text_hash"], hit["text_crc32"]]
        unit, rows = (group, group["rows"]) if group["size"] <= line.largest else (hit, 1)
        later = target - unit["before"] > unit["size"] / 2
        cuts.append((unit["before"] + later * unit["size"], unit["position"] + later * rows))
    return cuts


def shard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, to be written as one file each."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
