"""Ranked lexical search with range-maximum tables.

Documents are indexed in blocks: each term has one posting list per block. Every list has a sparse table
that names the posting of highest impact in any range. A search keeps intervals of documents. The maxima
of the query's lists within an interval, summed, bound the score of every document in it. The intervals
with the highest bounds are split first, each at the document where its strongest term has its maximum,
until no interval can hold a better document than those found."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.stored import stored

BEST = 20
#: Queries that one task answers over one block of documents.
QUERY_BLOCK = 256
#: Intervals split at a time.
SPLITS = 128

#: Letters, digits and all characters beyond ASCII belong to terms; A-Z are lower-cased.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(texts: pa.Array) -> pa.Array:
    """The list of terms of each text. Null has none."""
    plain = [(t or "").encode().translate(_TERM_BYTES).strip() or None for t in texts.to_pylist()]
    return pc.ascii_split_whitespace(pa.array(plain, pa.string()))


@dataclass(frozen=True)
class TextIndex:
    """``postings``: block, term, and the ``docs`` (places in the block) that hold it ``times`` often.
    ``blocks``: the ids of a block's documents and their ``sizes`` in terms. ``documents`` counts those with
    a term, ``terms`` all their terms."""

    postings: DataFrame
    blocks: DataFrame
    documents: int
    terms: int


def index_documents(docs: DataFrame) -> TextIndex:
    """Index all rows of ``docs`` (``doc_id``, ``text``), whole texts and all terms."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            terms = terms_of(batch.column("text"))
            sizes = pc.fill_null(pc.list_value_length(terms), 0).to_numpy()
            found = terms.flatten().dictionary_encode()
            if not len(found):
                continue
            n = len(found.dictionary)
            cell, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * n + found.indices.to_numpy(), return_counts=True)
            doc, term = np.divmod(cell, n)
            order = np.argsort(term, kind="stable")
            ends = np.r_[np.flatnonzero(np.diff(term[order], prepend=-1)), len(order)].astype(np.int32)
            split = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].astype(np.int32)))
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            # a row for each term, and one without a term for the documents
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n + 1, block)), pa.concat_arrays([found.dictionary, pa.nulls(1, pa.string())]),
                 pa.concat_arrays([split(doc), whole(pa.array(sizes.astype(np.int32)))]),
                 pa.concat_arrays([split(times), pa.nulls(1, pa.list_(pa.int32()))]),
                 pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), whole(batch.column("doc_id"))])],
                ["block", "term", "docs", "times", "doc_id"])
            block += 1

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "block long, term string, docs array<int>, times array<int>, doc_id array<long>"), "text-index")
    blocks = rows.where("term is null").select("block", "doc_id", F.col("docs").alias("sizes"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    counted = blocks.agg(total(F.size(F.filter("sizes", lambda n: n > 0))), total(size)).first()
    return TextIndex(rows.where("term is not null").drop("doc_id"), blocks, *counted)


class BlockSearch:
    """Posting lists of one block, one after the other, with the range-maximum table of their impacts."""

    def __init__(self, lists: list[np.ndarray], impacts: list[np.ndarray], documents: int):
        self.documents = documents
        # lists and places in one number, closed by an empty posting
        self.ends = np.cumsum([len(x) for x in lists])
        self.starts = np.r_[0, self.ends[:-1]]
        self.keys = np.concatenate([*(x.astype(np.int64) + i * documents for i, x in enumerate(lists)), [len(lists) * documents]])
        self.impacts = np.concatenate([*impacts, [0]])
        self.table = [np.arange(len(self.impacts), dtype=np.int32)]
        width = 1
        while 2 * width <= max(map(len, lists)):
            left, right = self.table[-1][:-width], self.table[-1][width:]
            self.table.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
            width *= 2
        self.offsets = np.cumsum([0, *map(len, self.table[:-1])])
        self.table = np.concatenate(self.table)

    def strongest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The posting of highest impact in each range of postings; the last, empty one for an empty range."""
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        row = self.offsets[level]
        left = self.table[row + np.minimum(low, len(self.keys) - 1)]
        right = self.table[row + np.maximum(high - (1 << level), 0)]
        best = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return np.where(high > low, best, len(self.keys) - 1)

    def best(self, lists: np.ndarray, times: np.ndarray, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents for a query of these ``lists``, each wanted
        ``times`` often. Equal scores go by ``ids``."""
        low, high = self.starts[lists][None, :], self.ends[lists][None, :]
        peak = self.strongest(low, high)
        bound = self.impacts[peak] @ times
        docs, scores, least = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 1
        while len(bound):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:SPLITS], order[SPLITS:]
            parts = self.impacts[peak[now]] * times
            at = self.keys[peak[now, parts.argmax(axis=1)]] % self.documents
            place = np.searchsorted(self.keys, lists * self.documents + at[:, None])
            held = self.keys[place] == lists * self.documents + at[:, None]
            docs = np.r_[docs, at]
            scores = np.r_[scores, np.where(held, self.impacts[place], 0) @ times]
            keep = np.lexsort((ids[docs], -scores))[:k]
            docs, scores = docs[keep], scores[keep]
            least = max(scores[-1], 1) if len(scores) == k else 1
            new_low, new_high = np.vstack([low[now], place + held]), np.vstack([place, high[now]])
            new_peak = self.strongest(new_low, new_high)
            new_bound = self.impacts[new_peak] @ times
            low, high, peak, bound = (np.concatenate([old[later], new]) for old, new in (
                (low, new_low), (high, new_high), (peak, new_peak), (bound, new_bound)))
            open_ = bound >= least
            low, high, peak, bound = low[open_], high[open_], peak[open_], bound[open_]
        found = scores > 0
        return docs[found], scores[found]


def search(index: TextIndex, items: DataFrame, k: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each of ``items``
    (``item_id``, ``text``), all if fewer score above 0; equal scores go by the smaller ``doc_id``.

    A term of weight w that a document holds tf times adds w * tf / (tf + b), once for each time
    that the item has it; b grows with the document's length. Rows of ``items`` that are equal count once, different texts
    of one id make up one query. Null is an id like any other, the last among equal scores. Items
    without a known term give no row. Other columns are ignored."""
    documents, terms = index.documents, max(index.terms, 1)
    split = lambda batches: (pa.RecordBatch.from_arrays([b.column("item_id"), terms_of(b.column("text"))], ["item_id", "terms"]) for b in batches)
    asked = (items.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(split, "item_id long, terms array<string>")
             .select("item_id", F.explode("terms").alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("wanted")))
    asked = stored(asked, "queries")
    blocks = max(-(-asked.select("item_id").distinct().count() // QUERY_BLOCK), 1)

    lists = index.postings.join(asked.select("term").distinct(), "term", "left_semi")
    frequency = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    queries = (asked.join(frequency, "term").withColumn("queries", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
               .groupBy("queries", "term").agg(F.max(weight).alias("weight"), F.collect_list(F.struct("item_id", "wanted")).alias("items")))

    def answer(lists: pa.Table, block: pa.Table) -> pa.Table:
        found = {"item_id": [], "doc_id": [], "score": []}
        if lists.num_rows:
            sizes, ids = (block.column(c)[0].values for c in ("sizes", "doc_id"))
            length = 75 + 25 * sizes.to_numpy().astype(np.int64) * documents // terms
            docs, times = ([x.values.to_numpy() for x in lists.column(c)] for c in ("docs", "times"))
            impacts = [w * (10 ** 9 * t.astype(np.int64) // (1000 * t.astype(np.int64) + 12 * length[d]))
                       for w, t, d in zip(lists.column("weight").to_pylist(), times, docs)]
            ranked, order = BlockSearch(docs, impacts, len(sizes)), pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy()
            wanted: dict[int | None, list[tuple[int, int]]] = {}
            for number, items in enumerate(lists.column("items").to_pylist()):
                for item in items:
                    wanted.setdefault(item["item_id"], []).append((number, item["wanted"]))
            for item, query in wanted.items():
                places, scores = ranked.best(*np.array(query, dtype=np.int64).T, k, order)
                found["item_id"] += [item] * len(places)
                found["doc_id"] += ids.take(pa.array(places)).to_pylist()
                found["score"] += scores.tolist()
        return pa.table(found, pa.schema([(c, pa.int64()) for c in found]))

    keys, parts = ["block", "queries"], int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = lists.join(queries, "term").select(*keys, "docs", "times", "weight", "items")
    texts = index.blocks.select(F.col("block").alias("of"), "doc_id", "sizes", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("queries"))
    # a set number of partitions keeps small groups from being merged into one long task
    found = needed.repartition(parts, *keys).groupBy(*keys).cogroup(texts.repartition(parts, "of", "queries").groupBy("of", "queries")).applyInArrow(
        answer, "item_id long, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search(index_documents(spark.read.parquet(f"{data_dir}/documents.parquet")), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
