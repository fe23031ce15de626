"""The index against a full scan, and held-out accuracy on rows made up for the test."""

import math
import random

import numpy as np
import pytest

from zonecast.llm.toxicity import Example, ExampleIndex, score_documents

DOCS, LABELS = "doc_id long, text string, score string, terms string", "doc_id long, toxic int, text string"


def test_nearest_examples_equal_a_full_scan():
    rng = random.Random(1)
    def vector():
        terms = sorted(rng.sample(range(12), rng.randrange(1, 5)))
        weights = [rng.random() + 0.01 for _ in terms]
        norm = math.sqrt(sum(w * w for w in weights))
        return terms, [w / norm for w in weights]
    examples = []
    for i in range(700):
        terms, weights = vector()
        examples.append(Example(tuple(terms), tuple(weights), rng.randrange(1, 4), 0, i))
    index = ExampleIndex(examples, 12)
    for _ in range(60):
        terms, weights = vector()
        query = dict(zip(terms, weights))
        scan = sorted(((sum(query.get(t, 0) * w for t, w in zip(e.terms, e.weights)), e) for e in examples), key=lambda x: -x[0])
        expected, rows = [], 0
        for cosine, e in scan:
            if cosine <= 0 or rows >= 25:
                break
            expected.append(cosine)
            rows += e.rows
        got = index.nearest(np.array(terms), np.array(weights), 25)
        assert [c for c, _ in got] == pytest.approx(expected)


def made_up(n=900):
    """Invented prose; every fifth text holds invented insults, some of them inflected."""
    rng = random.Random(2)
    plain = [f"word{chr(97 + i % 26)}{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(n):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=rng.randrange(20, 200))
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Blorpish!", "zonkest", "zonkery", "frumpet"]))
        docs.append((i, " ".join(words), "x", "y"))
        labels.append((i, int(toxic), "z"))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_up()
    odd = [(None, None, None, None), (5000, "", None, None), (5001, None, None, None), (5002, "plain " * 50_000 + "blorpish", None, None), docs[5]]
    train = labels[:600] + [(None, 1, None), (3, None, None), (5, 1, None), (5, 1, None)]
    scored = score_documents(spark.createDataFrame(docs + odd, DOCS), spark.createDataFrame(train, LABELS)).collect()
    assert len(scored) == len(docs) + len(odd)
    score = {r["doc_id"]: r["score"] for r in scored}
    assert all(0 <= s <= 1 for s in score.values())
    wrong = [i for i, toxic, _ in labels[600:] if (score[i] >= 0.7) != bool(toxic)]
    assert len(wrong) <= 3
    assert score[5000] == score[5001] < 0.2 and score[5002] > 0.7
    assert all(r["evidence"] for r in scored if r["score"] > 0.7)


def test_insults_that_few_examples_hold_count(spark):
    """An invented insult that 8 of 600 labelled documents hold, beside the frequent ones."""
    docs, labels = made_up()
    rare = [i for i in range(900) if i % 75 == 0]
    for i in rare:
        text = " ".join(w for w in docs[i][1].split() if w.startswith("word"))
        docs[i] = (i, f"{text} glarvikst{chr(97 + i // 75)}", "x", "y")
    scored = score_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels[:600], LABELS)).collect()
    found = {r["doc_id"] for r in scored if r["score"] >= 0.7}
    assert {i for i in rare if i >= 600} <= found
    assert not [i for i in found if i % 5]


def test_missing_labels_and_tables(spark):
    docs, none = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([], LABELS)
    assert [r["score"] for r in score_documents(docs, none).collect()] == [0.5]
    assert score_documents(docs.limit(0), none).collect() == []
    one_kind = spark.createDataFrame([(1, 1, None)], LABELS)
    assert [r["score"] for r in score_documents(docs, one_kind).collect()] == [1.0]
