"""Nearest vectors by inner product, over robust-pruned graphs.

Each shard of the vectors is a directed graph. Greedy searches from a central vector propose
neighbours for a vector, and relaxed distance pruning keeps those that aren't reached as well
over one already kept, so edges lead in different directions. A query walks the graph of every
shard with a beam of the best vectors so far, and the shards' results are merged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.workspace import cut_lineage

SHARD_VECTORS, QUERY_BLOCK = 8192, 16_384
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 48, 96
#: An edge is dropped if a kept neighbour is this many times closer to its end than the vector is.
RELAXED = 1.2
BATCH = 512


def _on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Add a coordinate that gives all vectors one length, so that the largest inner product is
    also the least distance; a last row of zeros stands for a missing neighbour."""
    squares = (vectors ** 2).sum(axis=1)
    longest = squares.max()
    extra = np.sqrt(np.maximum(longest - squares, 0))
    return np.vstack([np.column_stack([vectors, extra]) / np.sqrt(longest), np.zeros((1, vectors.shape[1] + 1))]).astype(np.float32)


def beam_search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: int, width: int) -> np.ndarray:
    """The ``width`` best rows found for each query, best first, padded with ``len(links)``."""
    none, rows = len(links), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), none + 1), dtype=bool)
    seen[:, [start, none]] = True
    beam = np.full((len(queries), width), none)
    near = np.full(beam.shape, -np.inf, dtype=np.float32)
    beam[:, 0], near[:, 0] = start, queries @ points[start]
    fresh = beam < none
    while fresh.any():
        best = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
        nodes = np.where(fresh[rows, best], beam[rows, best], none)
        fresh[rows, best] = False
        ends = np.sort(np.vstack([links, np.full((1, links.shape[1]), none)])[nodes].reshape(len(queries), -1), axis=1)
        ends[seen[rows, ends]] = none
        ends[:, 1:][ends[:, 1:] == ends[:, :-1]] = none
        seen[rows, ends] = True
        reach = np.where(ends < none, (points[ends] @ queries[:, :, None])[..., 0], -np.inf)
        beam, near = np.hstack([beam, ends]), np.hstack([near, reach])
        fresh = np.hstack([fresh, ends < none])
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        beam, near, fresh = beam[rows, order], near[rows, order], fresh[rows, order]
    return beam


def robust_prune(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` of the ``proposed`` neighbours of each node, nearest and diverse ones first."""
    none, rows = len(points) - 1, np.arange(len(nodes))
    proposed = np.sort(proposed, axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = none
    proposed[proposed == nodes[:, None]] = none
    ends = points[proposed]
    far = np.where(proposed < none, 1 - (ends @ points[nodes][:, :, None])[..., 0], np.inf)
    apart = 1 - ends @ ends.transpose(0, 2, 1)
    kept = np.full((len(nodes), degree), none)
    for i in range(degree):
        pick = far.argmin(axis=1)
        alive = np.isfinite(far[rows, pick])
        if not alive.any():
            break
        kept[alive, i] = proposed[rows, pick][alive]
        far[relaxed ** 2 * apart[rows, pick] <= far] = np.inf
        far[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE) -> tuple[np.ndarray, int]:
    """The neighbours of each of ``points`` (without the last, missing one) and the central row."""
    n, rng = len(points) - 1, np.random.default_rng(0)
    start = int((points[:n] @ points[:n].mean(axis=0)).argmax())
    links = rng.integers(0, n, (n, min(degree, n)))
    for relaxed in (1.0, RELAXED):
        for nodes in np.array_split(rng.permutation(n), -(-n // BATCH)):
            found = beam_search(points, links, points[nodes], start, BUILD_BEAM)
            links[nodes] = robust_prune(points, nodes, np.hstack([found, links[nodes]]), links.shape[1], relaxed)
            ends, begins = links[nodes].ravel(), np.repeat(nodes, links.shape[1])
            begins, ends = begins[ends < n], ends[ends < n]
            order = np.lexsort((-(points[begins] * points[ends]).sum(axis=1), ends))
            begins, ends = begins[order], ends[order]
            back, first, count = np.unique(ends, return_index=True, return_counts=True)
            place = np.arange(len(ends)) - np.repeat(first, count)
            near = place < links.shape[1]
            offered = np.full((len(back), links.shape[1]), n)
            offered[np.repeat(np.arange(len(back)), count)[near], place[near]] = begins[near]
            for part in np.array_split(np.arange(len(back)), -(-len(back) // BATCH) or 1):
                links[back[part]] = robust_prune(points, back[part], np.hstack([links[back[part]], offered[part]]), links.shape[1], relaxed)
    return links, start


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first", ignore_index=True)
    links, start = build_graph(_on_sphere(np.stack(shard["vector"]).astype(np.float64)))
    return shard.assign(row=np.arange(len(shard)), links=list(links.astype(np.int32)), start=np.arange(len(shard)) == start)


def _search_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(shard) and len(queries):
        shard = shard.sort_values("row", ignore_index=True)
        vectors, links = np.stack(shard["vector"]).astype(np.float64), np.stack(shard["links"]).astype(np.int64)
        points, start, ids = _on_sphere(vectors), int(shard["start"].to_numpy().argmax()), shard["ids"].to_numpy()
        asked = np.stack(queries["vector"]).astype(np.float64)
        walk = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
        for low in range(0, len(asked), BATCH):
            found = beam_search(points, links, walk[low:low + BATCH], start, beam)
            for query, own, rows in zip(asked[low:], queries["vec_id"].to_numpy()[low:], found):
                rows = rows[rows < len(vectors)]
                scores = (vectors[rows] * query).sum(axis=1)
                named = np.concatenate([ids[r] for r in rows])
                scores = np.repeat(scores, [len(ids[r]) for r in rows])
                named, scores = named[named != own], scores[named != own]
                best = np.lexsort((named, -scores))[:k]
                out["query_id"].append(np.full(len(best), own))
                out["vec_id"].append(named[best])
                out["score"].append(scores[best])
    return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in out.items()})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM,
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product, of the ``k`` nearest
    rows of ``vectors`` found for each row of ``queries`` (both ``vec_id``, ``embedding``), without the
    query's own id; ties go to the smaller id.

    Equal vectors are one point of the graph. It names the ``k`` + 1 smallest of their ids, more than
    any result can hold. Vectors that are null, zero or hold a null or non-finite number take no
    part, and a vector is only compared with those of its own length. Other columns are ignored."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    proper = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    sound = lambda df: df.where("vec_id is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(proper).withColumn("length", F.size("vector"))

    order = Window.partitionBy("length", "vector").orderBy("vec_id")
    points = cut_lineage(
        sound(vectors).dropDuplicates(["vec_id", "vector"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
        .groupBy("length", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("first", F.col("ids")[0]))
    shards = points.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    # one number for all shards; a partition for each, so that they are built side by side
    tasks = 2 * (shards.agg(F.sum("shards")).first()[0] or 1)
    indexed = cut_lineage(
        points.join(shards, "length").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))
        .repartition(tasks, "length", "shard").groupBy("length", "shard")
        .applyInPandas(_index_shard, "length int, vector array<double>, ids array<long>, first long, shards int, shard int, row int, links array<int>, start boolean"))

    asked = sound(queries).dropDuplicates(["vec_id", "vector"])
    blocks = -(-asked.count() // QUERY_BLOCK)
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int")).join(shards, "length")
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))))
    search = lambda shard, part: _search_shard(shard, part, k, beam)
    keys = ["length", "shard", "block"]
    found = (indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))).groupBy(*keys)
             .cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # an id with several vectors is one neighbour, at its best
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
