"""SimHash near-duplicate groups by deletion-variant signatures.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its word shingles.
Two fingerprints within ``max_bits`` bits are linked. They are cut into so few segments that
in at least one of them two linked fingerprints differ by one bit at most. Each segment is
indexed once per bit with that bit deleted: linked fingerprints then agree in at least one
variant and meet in an equality join, which the true distance verifies."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.workspace import cut_lineage

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Variants shared by more fingerprints than this aren't joined pair by pair.
CROWD = 256


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without any word.

    A-Z are lower-cased, words end at ASCII white space, shingles repeat as they occur, and a
    text of fewer words than a shingle has one shingle of all its words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    ones, n = np.zeros(BITS, dtype=np.int64), len(tokens) - width + 1
    for start in range(0, n, 1 << 16):
        part = tokens[start:min(start + (1 << 16), n) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs``; a null text has no word."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Edges ``a``, ``b`` between distinct values of ``prints.fingerprint`` that connect every two
    values within ``max_bits`` (1 to 3) bits, directly or over others that are as close.

    Where more than ``crowd`` values share a variant, pairs would grow with the square of the
    crowd. Its members are instead indexed with every ``max_bits`` bits deleted from the whole
    fingerprint. All who share such a key are within ``max_bits`` bits of each other, so one
    edge from each to the smallest of them loses no link."""
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    segments = max_bits // 2 + 1
    width = BITS // segments
    masks = [((1 << width) - 1 << p // width * width) & ~(1 << p) for p in range(BITS)]
    variants = prints.select("fingerprint").distinct().select("fingerprint", _variants(masks))
    shared = cut_lineage(
        variants.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("deleted", "rest"))).where("n > 1"))

    few = shared.where(F.col("n") <= crowd)
    a, b = few.select(F.col("fingerprint").alias("a"), "deleted", "rest"), few.select(F.col("fingerprint").alias("b"), "deleted", "rest")
    pairs = a.join(b, ["deleted", "rest"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))

    every = (1 << BITS) - 1
    deletions = [every & ~sum(1 << p for p in bits) for bits in combinations(range(BITS), max_bits)]
    crowded = shared.where(F.col("n") > crowd).select("fingerprint").distinct().select("fingerprint", _variants(deletions))
    stars = crowded.select(F.col("fingerprint").alias("a"),
                           F.min("fingerprint").over(Window.partitionBy("deleted", "rest")).alias("b"))
    return pairs.select("a", "b").union(stars.where("a != b")).distinct()


def _variants(masks: list[int]) -> Column:
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    return F.posexplode(F.transform(F.array(*map(F.lit, signed)), lambda m: m.bitwiseAND(F.col("fingerprint")))).alias("deleted", "rest")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its ``fingerprint`` and ``component_id``,
    the smallest id among all documents that links lead to, its own included.

    Texts without words share the fingerprint 0 and are linked like any others. An empty table
    gives no rows. Other columns are ignored."""
    prints = cut_lineage(fingerprints(docs, words))
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    component = connected_components(links(prints, max_bits, crowd))
    member = groups.join(component, F.col("node") == F.col("fingerprint"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")).select("fingerprint", "first", "component")
    heads = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(member.join(heads, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
