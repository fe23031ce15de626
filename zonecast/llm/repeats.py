"""Bytes of long passages that occur more than once in a corpus.

Every start of a 400-byte string belongs to a run: the neighbouring starts whose strings have
the same lowest hash of a shorter stretch in them. Runs depend on content alone, so inside a repeated passage they
are the same wherever it stands. Equal runs settle whole stretches with one comparison. Only
where a passage begins or ends do runs differ although they share their lowest hash; these are cut
into finer runs, by the hash of a longer stretch, and compared again. At last the stretch is the whole string.
Most hashes occur once in the corpus. Their runs can't repeat anything and go before any is compared.
Strings are compared by 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.stored import stored

#: A run is named by the lowest hash of this many bytes. Long ones are rarely shared by chance, so few
#: strings need a comparison of their own; short ones make fewer runs.
PASSAGE_BYTES, ANCHOR_BYTES = 400, 240
#: Finer runs are named by a stretch this share of the way from the first one's length to the whole string's.
FINER = 7 / 8

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


class ByteHashes:
    """Hashes of any stretch of a text, by polynomial prefix sums modulo 2**64."""

    def __init__(self, text: bytes):
        n = len(text)
        powers = np.full(n + 1, _BASE, dtype=np.uint64)
        inverse = np.full(n + 1, _INVERSE, dtype=np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.add.accumulate(_VALUES[np.frombuffer(text, dtype=np.uint8)] * np.multiply.accumulate(powers)[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))

    def windows(self, size: int) -> np.ndarray:
        n = len(self.sums) - 1
        return self.of(slice(0, n - size + 1), slice(size, n + 1))


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - size + 1
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[size - 1:size - 1 + n])


def _loops(anchors: np.ndarray, width: int, lowest: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a run meets its lowest hash in two places. Only then can it hold a string twice."""
    windows = np.lib.stride_tricks.sliding_window_view(anchors, width)
    loops = last - first >= width
    for part in np.array_split(np.arange(len(first)), -(-len(first) // 4096)):
        low = lowest[part, None]
        leftmost = first[part] + (windows[first[part]] == low).argmax(axis=1)
        rightmost = last[part] + width - 1 - (windows[last[part]] == low)[:, ::-1].argmax(axis=1)
        loops[part] |= leftmost < rightmost
    return loops


def runs_of(text: bytes, passage: int, anchor: int, among: list[dict] | None = None) -> list[np.ndarray]:
    """First start, number of starts, lowest hash and content hash of each run, whether some of its
    strings occur in it twice, whether all do, as in a text that repeats one short line, and whether it is settled.
    With ``among``, ranges of starts and whether each is settled, only runs in these, cut at their ends."""
    hashes = ByteHashes(text)
    anchors = hashes.windows(anchor)
    lowest = _sliding_minimum(anchors, passage - anchor + 1)
    part = np.zeros(len(lowest), dtype=np.int64)
    for i, r in enumerate(among or ()):
        part[r["first"]:r["first"] + r["starts"]] = 2 * i + 1 + r["settled"]
    first = np.flatnonzero(np.r_[True, (lowest[1:] != lowest[:-1]) | (part[1:] != part[:-1])])
    last = np.r_[first[1:], len(lowest)]
    if among is not None:
        first, last = first[part[first] > 0], last[part[first] > 0]
    key = hashes.of(first, last - 1 + passage) + (last - first).astype(np.uint64)
    if anchor == passage:
        key = lowest[first]
    loops = _loops(anchors, passage - anchor + 1, lowest[first], first, last - 1)
    whole = np.zeros(len(first), dtype=bool)
    for i in np.flatnonzero(loops):
        starts = np.arange(first[i], last[i])
        _, count = np.unique(hashes.of(starts, starts + passage), return_counts=True)
        loops[i], whole[i] = (count > 1).any(), (count > 1).all()
    settled = (part[first] > 0) & (part[first] % 2 == 0)
    return [first, last - first, lowest[first].view(np.int64), key.view(np.int64), loops & ~whole, whole, settled]


def _batch(columns: list[str], parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], columns)


def _cover(starts: list[dict], passage: int) -> list[tuple[int, int]]:
    """Maximal stretches covered by the passages that begin in the given ranges of starts."""
    merged: list[list[int]] = []
    for low, high in sorted((s["first"], s["first"] + s["starts"] - 1 + passage) for s in starts):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return [(a, b) for a, b in merged]


def remove_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_bytes`` of the UTF-8 text, the ``removed``
    stretches (``first``, ``end``) covered by strings of ``passage`` bytes that also start anywhere
    else, in the same text or another, and ``kept``, the other bytes.

    A null text is empty. Texts shorter than a passage are kept whole. Repeats are judged on the
    texts as they come, so all copies of a passage go. Other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes")).withColumn(
        "digest", F.xxhash64("bytes"))
    long_texts = texts.where(F.octet_length("bytes") >= passage).select(F.coalesce("doc_id", F.lit(-1)).alias("at"), "digest", "bytes")

    def compare(texts: DataFrame, anchor: int) -> tuple[DataFrame, DataFrame]:
        """Ranges of starts whose strings all repeat, and those to cut finer, from one copy of each."""
        def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = []
                for at, digest, text, among in zip(*(batch.column(c).to_pylist() for c in ("at", "digest", "bytes", "among"))):
                    found = runs_of(text, passage, anchor, among)
                    parts.append([np.full(len(found[0]), at), np.full(len(found[0]), digest), *found])
                yield from _batch(["at", "digest", "first", "starts", "lowest", "run", "loops", "inside", "settled"], parts)

        runs = stored(texts.select("at", "digest", "bytes", "among").mapInArrow(
            find_runs, "at long, digest long, first long, starts long, lowest long, run long, loops boolean, inside boolean, settled boolean"), "runs")
        shared = stored(runs.groupBy("lowest").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("loops") | F.col("inside")).alias("inner"))
                        .where("n > 1 or inner").select("lowest"), "shared")
        runs = stored(runs.join(shared, "lowest", "left_semi"), "shared-runs")
        kinds = stored(runs.groupBy("lowest", "run").agg(
            ((F.count(F.lit(1)) > 1) | F.max("inside") | F.max("settled")).alias("settled"), F.max("loops").alias("loops"),
            F.min(F.struct("at", "digest", "first", "starts")).alias("one")), "run-kinds")
        repeated = runs.where("not settled").join(kinds.where("settled").select("lowest", "run"), ["lowest", "run"], "left_semi")
        mixed = kinds.groupBy("lowest").agg(F.count(F.lit(1)).alias("kinds"), F.max("loops").alias("loops"), F.min("settled").alias("settled")).where(
            "not settled and (kinds > 1 or loops)")
        unclear = stored(kinds.join(mixed, "lowest", "left_semi").groupBy("one.at", "one.digest").agg(
            F.collect_list(F.struct("one.first", "one.starts", "settled")).alias("among")), "unclear")
        return repeated.select("digest", "first", "starts"), unclear

    no_ranges = F.lit(None).cast("array<struct<first: long, starts: long, settled: boolean>>")
    covered, unclear = compare(long_texts.withColumn("among", no_ranges), anchor)
    for finer in (anchor + int((passage - anchor) * FINER), passage):
        repeated, unclear = compare(long_texts.join(unclear, ["at", "digest"]), finer)
        covered = covered.union(repeated)
    covered = stored(covered.distinct().groupBy(F.col("digest").alias("of")).agg(F.collect_list(F.struct("first", "starts")).alias("starts")), "covered")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch.column("bytes"), batch.column("starts")):
                text, spans = text.as_py(), _cover(starts.as_py() or [], passage)
                edges = [0, *(x for span in spans for x in span), len(text)]
                sizes.append(len(text))
                removed.append([{"first": a, "end": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(covered, F.col("digest") == F.col("of"), "left").select("doc_id", "bytes", "starts").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<first: long, end: long>>, kept binary")


def repeat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return cut.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
