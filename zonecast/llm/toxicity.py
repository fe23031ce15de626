"""Toxicity by the nearest labelled examples.

Documents and labelled examples are TF-IDF vectors over the words and word stems that tell
the two labels apart. A document's nearest examples by exact cosine vote with weights that
fall with their distance; the vote's toxic share is the score, and the examples are the
evidence. The examples form an inverted index in blocks. Each block knows the highest weight
of every term in it, so a search skips all blocks that can't beat the neighbours it has."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.workspace import cut_lineage

#: The examples are a sample of this many labelled documents at most.
MOST_EXAMPLES = 20_000
#: Examples that a term needs, and how many standard deviations its toxic share must be off the
#: average. Far lower, chance terms drown the telling ones; far higher, rare insults go unseen.
LEAST_ROWS, CLEAR = 3, 4.0
#: Stems are the first letters of longer words, so that inflected and joined forms meet.
STEMS = (4, 5, 6, 7)
#: Different words whose terms a task remembers.
REMEMBERED = 1 << 17
NEIGHBOURS = 25
#: Votes of the average example that every score starts from.
PRIOR = 1.0
THRESHOLD = 0.7

_words = re.compile(r"\w+").findall


def terms_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass(frozen=True)
class Example:
    """All labelled documents with one vector: how many, how many toxic, one of their ids."""

    terms: Sequence[int]
    weights: Sequence[float]
    rows: int
    toxic: int
    doc_id: int


def votes(cosine: float) -> float:
    """How much an example counts: a few hundredths when it's far away, 20 when it's the same vector."""
    return cosine ** 2 / (1.05 - min(cosine, 1.0))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Inverted lists over examples of unit length, in blocks of ``BLOCK``.

    A list is cut into one piece per block that has the term. A search reads the ``FIRST`` most
    promising blocks, then all others that may still hold a nearer example."""

    BLOCK, FIRST = 64, 8

    def __init__(self, examples: list[Example], terms: int):
        examples = sorted(examples, key=lambda e: (np.asarray(e.terms, ">i4").tobytes(), np.asarray(e.weights, ">f8").tobytes()))
        self.rows, self.toxic, self.ids = (np.array([getattr(e, c) for e in examples], dtype=np.int64) for c in ("rows", "toxic", "doc_id"))
        self.blocks = -(-len(examples) // self.BLOCK)
        term = np.concatenate([np.empty(0, np.int64), *(e.terms for e in examples)]).astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.example = np.repeat(np.arange(len(examples)), [len(e.terms) for e in examples])[order]
        self.weight = np.concatenate([np.empty(0), *(e.weights for e in examples)])[order]
        piece = term[order] * self.blocks + self.example // self.BLOCK
        self.start = np.flatnonzero(np.diff(piece, prepend=-1))
        self.size = np.diff(self.start, append=len(piece))
        self.block = piece[self.start] % max(self.blocks, 1)
        self.highest = np.maximum.reduceat(self.weight, self.start) if len(piece) else self.weight
        self.pieces = np.searchsorted(piece[self.start], np.arange(terms + 1) * self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """Cosines and places of the nearest examples of a cosine above 0, nearest first, until they
        stand for ``k`` rows."""
        sizes = self.pieces[terms + 1] - self.pieces[terms]
        pieces, weights = _ranges(self.pieces[terms], sizes), np.repeat(weights, sizes)
        bounds = np.bincount(self.block[pieces], weights * self.highest[pieces], self.blocks)
        first = np.zeros(self.blocks, dtype=bool)
        first[np.argsort(-bounds, kind="stable")[:self.FIRST]] = True
        found, cosines, worst = np.empty(0, dtype=np.int64), np.empty(0), 0.0
        for turn in (first, ~first):
            read = (turn & (bounds > worst))[self.block[pieces]]
            if not read.any():
                continue
            sizes = self.size[pieces[read]]
            entries = _ranges(self.start[pieces[read]], sizes)
            sums = np.bincount(self.example[entries], np.repeat(weights[read], sizes) * self.weight[entries])
            hits = np.flatnonzero(sums > worst)
            found, cosines = np.append(found, hits), np.append(cosines, sums[hits])
            order = np.lexsort((found, -cosines))
            order = order[:int(np.searchsorted(np.cumsum(self.rows[found[order]]), k)) + 1]
            found, cosines = found[order], cosines[order]
            if self.rows[found].sum() >= k:
                worst = cosines[-1]
        return list(zip(cosines.tolist(), found.tolist()))


def _telling_terms(docs: DataFrame, labelled: DataFrame) -> list[str]:
    """All terms whose documents are toxic clearly more or less often than the average example."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen = {t for w in set(_words((text.as_py() or "").lower())) for t in terms_of(w)}
                rows.update(seen)
                if label:
                    toxic.update(seen)
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(rows, pa.string()), "rows": pa.array(rows.values(), pa.int64()),
            "toxic": pa.array([toxic[t] for t in rows], pa.int64())})

    sample = docs.join(F.broadcast(labelled), "doc_id").select("text", "toxic")
    n, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n or not toxic or toxic == n:
        return []
    share = toxic / n
    counts = (sample.mapInArrow(count, "term string, rows long, toxic long").groupBy("term")
              .agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")))
    off = F.abs(F.col("toxic") - F.col("rows") * share) / F.sqrt(
        F.col("rows") * share * (1 - share) * F.greatest(1 - F.col("rows") / n, F.lit(1 / n)))
    return sorted(r["term"] for r in counts.where((F.col("rows") >= LEAST_ROWS) & (off >= CLEAR)).select("term").collect())


def _count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, and the numbers and counts of those ``terms`` that the text holds."""
    numbers = {t: i for i, t in enumerate(terms)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(REMEMBERED)
        def numbered(word: str) -> tuple[int, ...]:
            return tuple(numbers[t] for t in terms_of(word) if t in numbers)

        for batch in batches:
            found = []
            for text in batch.column("text"):
                counts = {}
                for word, n in Counter(_words((text.as_py() or "").lower())).items():
                    for t in numbered(word):
                        counts[t] = counts.get(t, 0) + n
                found.append(sorted(counts.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[t for t, _ in f] for f in found], pa.list_(pa.int32())),
                 pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32()))], ["doc_id", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, terms array<int>, counts array<int>")


def score_documents(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES,
                    neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``score`` (0 to 1) and ``evidence``, the
    nearest labelled examples with their cosine and toxic share.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) is sampled down to ``most_examples`` documents;
    repeated labels of an id count as toxic if one is, null labels don't count. Terms are chosen
    on the sample, document frequencies cover all of ``docs``. A text without any chosen term, an
    empty or null one included, has no neighbours; it scores as the examples without any do.
    Without labels of both kinds every score is the average label, or 0.5 without labels. A
    labelled document has no vote on itself, so its score doesn't tell its own label. Other columns are ignored."""
    docs = docs.select("doc_id", "text")
    labelled = cut_lineage(
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    terms = _telling_terms(docs, labelled)
    counted = cut_lineage(_count_terms(docs, terms))
    total = counted.count()
    seen = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    idf = np.array([1 + math.log((1 + total) / (1 + seen.get(i, 0))) for i in range(len(terms))])

    def unit(found: list[int], counts: list[int]) -> np.ndarray:
        weights = (1 + np.log(np.array(counts, dtype=float))) * idf[found]
        return weights / np.sqrt((weights ** 2).sum())

    groups = (counted.join(F.broadcast(labelled), "doc_id").groupBy("terms", "counts")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")).toArrow())
    rows, toxic, ids = (groups.column(c).to_pylist() for c in ("rows", "toxic", "doc_id"))
    average = sum(toxic) / sum(rows) if rows else 0.5
    examples, no_term = [], (0, 0)
    for i, (found, counts) in enumerate(zip(groups.column("terms"), groups.column("counts"))):
        if len(found):
            found = found.values.to_numpy()
            examples.append(Example(found, unit(found, counts.values.to_numpy()), rows[i], toxic[i], ids[i]))
        else:
            no_term = rows[i], toxic[i]
    index = ExampleIndex(examples, len(terms))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [], []
            for doc_id, found, counts, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "terms", "counts", "toxic"))):
                labelled_rows = int(own is not None)
                near = index.nearest(np.array(found), unit(found, counts), neighbours + labelled_rows) if found else []
                if near:
                    weight = sum(votes(c) * index.rows[i] for c, i in near) - votes(1.0) * labelled_rows
                    against = sum(votes(c) * index.toxic[i] for c, i in near) - votes(1.0) * (own or 0)
                else:
                    weight, against = no_term[0] - labelled_rows * (not found), no_term[1] - (own or 0) * (not found)
                scores.append(min(max((against + PRIOR * average) / (weight + PRIOR), 0.0), 1.0))
                others = [(c, i) for c, i in near if index.rows[i] > 1 or index.ids[i] != doc_id]
                evidence.append([{"doc_id": index.ids[i], "cosine": c, "toxic_share": index.toxic[i] / index.rows[i]} for c, i in others[:3]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.struct(
                    [("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic_share", pa.float64())])))],
                ["doc_id", "score", "evidence"])

    return counted.join(F.broadcast(labelled), "doc_id", "left").mapInArrow(
        vote, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic_share: double>>")


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from two thirds of the labels by a checksum
    of the id; ``held_out`` marks the documents of the other third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
