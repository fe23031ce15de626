"""Zone dictionary (name -> dense id), zone list and zone name decoration."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonecast.workspace import cut_lineage


def ordinal_index(values: DataFrame, col: str, index_col: str) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 in ascending order, without pulling
    them into one task.

    Values are range-partitioned and sorted within each partition; each row's position is
    its partition's starting offset plus its position inside the partition. Only one
    count per partition reaches the Spark driver, and the offsets go back as a literal
    map of that size. Spark orders strings by their UTF-8
    bytes, which is Unicode code-point order."""
    # the range partitioner samples its input before shuffling it; keeping the distinct
    # values (far fewer than the rows) spares that sample a second scan and aggregate
    distinct = cut_lineage(values.select(col).distinct())
    ranged = distinct.repartitionByRange(col).sortWithinPartitions(col)
    tagged = ranged.select(
        col,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = cut_lineage(tagged)
    sizes = sorted((r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in sizes:
        offsets += [F.lit(part), F.lit(running).cast("long")]
        running += n
    # one entry per partition: a proven size bound, looked up in place (no join)
    offset_of = F.create_map(*offsets) if offsets else F.create_map().cast("map<int,bigint>")
    indexed = tagged.select(
        col,
        (F.element_at(offset_of, F.col("_part")) + F.col("_mid")
         - F.shiftleft(F.col("_part").cast("long"), 33)).cast("int").alias(index_col),
    )
    return indexed


@F.pandas_udf(StringType())
def _composed_lower(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower())


def _plain_name(name: Column) -> Column:
    """The name in composed Unicode form and lower case, with single spaces and none around it."""
    return F.trim(F.regexp_replace(_composed_lower(name), r"\p{IsWhite_Space}+", " "))


def zone_aliases(bookings: DataFrame) -> DataFrame:
    """Every ``spelling`` of a pickup zone with its number of ``bookings`` and the ``zone_name`` it stands for: the
    most frequent spelling that differs only in case, white space or Unicode form, on a tie the first in
    code-point order. Only the different spellings are compared, not the bookings."""
    spellings = bookings.where(F.col("pickup_location").isNotNull()).groupBy(F.col("pickup_location").alias("spelling")).agg(
        F.count(F.lit(1)).alias("bookings"))
    common = Window.partitionBy("plain").orderBy(F.desc("bookings"), "spelling")
    return spellings.withColumn("plain", _plain_name(F.col("spelling"))).select(
        "spelling", F.first("spelling").over(common).alias("zone_name"), "bookings")


def zone_dictionary(bookings: DataFrame) -> DataFrame:
    """Distinct non-null pickup names over all bookings (any time, any status), compared
    exactly, numbered 0..n-1 in code-point order."""
    names = bookings.select(F.col("pickup_location").alias("zone_name")).where(F.col("zone_name").isNotNull())
    return ordinal_index(names, "zone_name", "zone_id")


def encode_zones(df: DataFrame, dictionary: DataFrame, name_col: str = "zone_name") -> DataFrame:
    """Attach ``zone_id`` by exact name; names missing from the dictionary drop out.
    The dictionary is small, so adaptive execution turns this into a broadcast join once
    its runtime size is known."""
    return df.join(dictionary.withColumnRenamed("zone_name", name_col), name_col, "inner")


def with_zone_names(df: DataFrame, lookup: DataFrame, zone_col: str = "zone_id") -> DataFrame:
    """Add ``Zone`` and ``Borough`` by id; ids missing from the lookup keep null names.
    Names are never keys: two ids with the same name stay apart. The lookup is a fixed
    file of a few hundred rows, so the planner broadcasts it by its measured size."""
    names = lookup.select(F.col("LocationID").alias(zone_col), "Zone", "Borough")
    return df.join(names, zone_col, "left")
