"""Documents that hold benchmark items, found by size-partitioned MinHash containment.

A short item inside a long document makes up so little of it that the sketch of the whole
document says nothing about the item. Documents are therefore compared window by window, with
windows cut for each size class of items: any run of as many shingles as an item of the class
has lies whole in one window of twice that length. Item and window meet if they share a value
among their lowest shingle hashes (a MinHash of k values); exact shingle containment over the
whole document then decides. All steps are column expressions and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Values in the sketch of a window. An item at the containment limit, of the least size of its
#: class, holds every fifth shingle of its window: its chance to share none of 32 values is 0.1 %.
SKETCH = 32


def with_shingles(texts: DataFrame, key: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``hashes``, those of the text's different word shingles in order of their first
    place, letter case and punctuation aside. Each step is a projection of its own, so none is computed twice."""
    split = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    tokens = texts.where(F.col(key).isNotNull()).select(key, F.transform(split, lambda w: F.xxhash64(w)).alias("tokens"))
    count = F.greatest(F.size("tokens") - (words - 1), F.lit(0))
    shifted = [F.slice("tokens", i + 1, count) for i in range(words)]
    return tokens.select(key, F.arrays_zip(*shifted).alias("shingles")).select(
        key, F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s))).alias("hashes"))


def window_sketches(size: int, sketch: int) -> Column:
    """The lowest hashes of each window of a document, for items of up to ``size`` shingles.
    Windows no longer than a sketch are kept whole."""
    if 2 * size <= sketch:
        return F.col("hashes")
    lowest = lambda start: F.slice(F.sort_array(F.slice("hashes", start, 2 * size)), 1, sketch)
    return F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(F.size("hashes"), F.lit(1)), F.lit(size)), lowest))


def find_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED, sketch: int = SKETCH) -> DataFrame:
    """``doc_id``, ``item_id``, the item's number of different ``shingles`` and the ``containment``, the
    share of them that the document holds, for each pair at ``contained`` or above.

    ``docs`` (``doc_id``, ``text``) and ``items`` (``item_id``, ``text``) may have other columns.
    A null text, or one of fewer than five words, has no shingle: it holds nothing and is held by
    nothing. Rows without an id can't be named and give no pair. Rows with the same id count as
    one text."""
    shingles = with_shingles(items, "item_id").select("item_id", F.explode("hashes").alias("hash")).distinct()
    sized = shingles.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("all")).withColumn(
        "class", F.pow(F.lit(2), F.ceil(F.log2(F.size("all")))).cast("int"))
    classes = sorted(r[0] for r in sized.select("class").distinct().collect())  # at most one for each power of two

    # class 0 holds all shingles of an item or a document and decides; the others propose
    size = F.size("all").alias("shingles")
    wanted = sized.select("item_id", size, F.lit(0).alias("class"), F.explode("all").alias("hash")).union(
        sized.select("item_id", size, "class", F.explode(F.slice("all", 1, 2 * sketch)).alias("hash")))
    offered = F.create_map(F.lit(0), F.col("hashes"), *(x for n in classes for x in (F.lit(n), window_sketches(n, sketch))))
    held = (with_shingles(docs, "doc_id").select("doc_id", F.explode(offered).alias("class", "hashes"))
            .select("doc_id", "class", F.explode("hashes").alias("hash"))
            .join(wanted, ["class", "hash"]).distinct())
    pairs = held.groupBy("doc_id", "item_id", "shingles").agg(
        F.max("class").alias("proposed"), F.count_if(F.col("class") == 0).alias("held"))
    return (pairs.withColumn("containment", F.col("held") / F.col("shingles"))
            .where((F.col("proposed") > 0) & (F.col("containment") >= contained))
            .select("doc_id", "item_id", "shingles", "containment"))


def leak_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that is found in a document."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
