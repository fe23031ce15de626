"""Recall, scores and order against brute force."""

import numpy as np

from zonecast.llm.graph_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, shard string, vector string"


def brute(vectors, query, own, k):
    scored = sorted((-float((v * query).sum()), i) for i, v in vectors if i != own)
    return [(i, -s) for s, i in scored[:k]]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24)) * rng.uniform(0.5, 2)) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(300)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] + [1.0] * 23), (5003, [None] + [1.0] * 23), (5004, [float("inf")] * 24), (5005, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "s", "v") for i, v in rows + odd], SCHEMA)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, shard_vectors=600).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = [(i, np.asarray(v, dtype=np.float32).astype(float)) for i, v in rows]
    queries = [(i, v) for i, v in exact if i % 20 == 0]
    assert set(got) == {i for i, _ in queries}
    hits = 0
    for i, v in queries:
        found = sorted(got[i])
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert [(-s, j) for _, j, s in found] == sorted((-s, j) for _, j, s in found)
        hits += len({j for _, j, _ in found} & {j for j, _ in brute(exact, v, i, 10)})
    assert hits >= 0.95 * 10 * len(queries)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0], "", ""), (21, [0.5, 0.5], "", ""), (22, [0.5, 0.5], "", "")], SCHEMA)
    got = nearest_vectors(table, table.where("vec_id = 20")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 21, 0.5), (2, 22, 0.5)]
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def test_repeated_queries_name_each_neighbour_once(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0], "", ""), (21, [0.5, 0.5], "", ""), (21, [0.8, 0.5], "", ""), (22, [0.5, 0.5], "", "")], SCHEMA)
    asked = table.where("vec_id = 20")
    got = nearest_vectors(table, asked.union(asked)).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 21), (2, 22)]
