"""Running totals over a whole table in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.workspace import cut_lineage


@dataclass(frozen=True)
class RunningTotals:
    """``rows`` carry ``before`` (the amount in all earlier rows) and ``position`` (from 0)."""

    rows: DataFrame
    total: int
    count: int
    largest: int


def running_totals(rows: DataFrame, order: list[str], amount: str) -> RunningTotals:
    """Put ``rows`` into the global order of the columns ``order`` and sum ``amount`` along it.

    The rows are range-partitioned and sorted once and written to the shared checkpoint
    folder. One total per partition then reaches the Spark driver, whose prefix sums give
    each partition its start; the partitions add up their own rows batch by batch. The
    result depends on the order alone, so ``order`` should single out every row. ``amount``
    must hold no nulls."""
    ordered = cut_lineage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    parts = (ordered.groupBy("part")
             .agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("rows"), F.max(amount).alias("largest"))
             .orderBy("part").collect())
    starts, total, count = {}, 0, 0
    for p in parts:
        starts[p["part"]] = (total, count)
        total, count = total + p["amount"], count + p["rows"]

    names = rows.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = position = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if before is None:
                before, position = starts[batch.column("part")[0].as_py()]
            amounts = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(amounts)
            columns = [batch.column(c) for c in names]
            columns += [pa.array(ends - amounts), pa.array(np.arange(position, position + len(amounts)))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "before", "position"])
            before, position = int(ends[-1]), position + len(amounts)

    schema = T.StructType([*rows.schema.fields, T.StructField("before", T.LongType()), T.StructField("position", T.LongType())])
    return RunningTotals(ordered.mapInArrow(add, schema), total, count, max((p["largest"] for p in parts), default=0))
