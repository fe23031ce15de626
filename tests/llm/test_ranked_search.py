"""Ranked search against scores of every document. Made-up texts are drawn from a few words, so many scores are equal."""

import math
import random
import re
from collections import Counter

import pytest

from zonecast.llm.ranked_search import benchmark_ranking, index_documents, search


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranking(docs, items, k=20):
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    sizes = [c.total() for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counted for t in c)
    rows = set()
    for item in {i for i, _ in items}:
        query = Counter(t for i, text in set(items) if i == item for t in terms_of(text))
        scores = []
        for (doc, c), size in zip(counted, sizes):
            m = 75 + 25 * size * n // total if total else 0
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, q in query.items() if c[t])
            if score:
                scores.append((-score, doc is None, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("parts", [1, 5])
def test_every_item_gets_its_best_documents(spark, parts):
    rng = random.Random(parts)
    words = ["a", "B", "b", "Été", "été", "x1", "Ω", "rare", "the", "the", "the", "Ж-ж", "日本", "_", " ", "it's", "\x7f"]
    text = lambda n: " ".join(rng.choices(words, k=rng.randrange(n)))
    docs = [(i, text(30)) for i in range(500)] + [(1000 + i, "the same copy") for i in range(60)]
    docs += [(7000, None), (7001, ""), (7002, "the " * 20_000), (None, "rare rare the")]
    items = [(i, text(12)) for i in range(30)] + [(40, None), (41, "unseen"), (42, "copy copy"), (42, "copy copy"), (42, "rare"), (None, "Ω")]
    found = search(index_documents(spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, term string").repartition(parts)),
                   spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, score int"))
    assert Counter(map(tuple, found.collect())) == Counter(ranking(docs, items))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "word")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert [tuple(r) for r in search(index_documents(docs), items).collect()] == [tuple(r) for r in ranking([(1, "word")], [(1, "word")])]
    assert search(index_documents(docs.limit(0)), items).count() == 0
    assert search(index_documents(docs), items.limit(0)).count() == 0


def test_given_documents(spark, sf0001):
    docs, items = (list(map(tuple, spark.read.parquet(f"{sf0001}/{t}.parquet").select(i, "text").collect()))
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert set(map(tuple, benchmark_ranking(spark, sf0001).collect())) == ranking(docs, items)
