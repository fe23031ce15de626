"""Found items against exact containment of all pairs, on texts made up for the test."""

import random
import re

from zonecast.llm.decontamination import find_items

DOCS, ITEMS = "doc_id long, text string, hashes string, item_id string", "item_id long, text string, class string"


def shingles(text):
    words = [w for w in re.split(r"[^\w]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_pairs_equal_those_of_exact_containment(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(n) for n in (5, 6, 9, 14, 20, 37, 38, 60, 68, 90, 150, 300)]
    docs = []
    for i in range(150):
        words = prose(rng.choice([0, 3, 30, 400, 2500]))
        item = list(rng.choice(items))
        for _ in range(i % 4):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(words) + 1)
        words[at:at] = item if i % 5 else item[: len(item) // 2]
        docs.append((i, (", " if i % 2 else " ").join(words).title(), "h", "i"))
    docs += [(900, None, None, None), (901, "", None, None), (None, docs[1][1], None, None), docs[2], (902, " ".join(items[5]) * 40, None, None)]
    rows = [(i, " ".join(t), "c") for i, t in enumerate(items)] + [(50, None, None), (51, "too short", None), (None, "a b c d e f", None), (3, " ".join(items[3]), None)]
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, ITEMS)).collect()}
    expected = {}
    for d, text, *_ in docs:
        held = shingles(text)
        for i, item, _ in rows:
            if d is not None and i is not None and (wanted := shingles(item)) and len(wanted & held) / len(wanted) >= 0.8:
                expected[d, i] = len(wanted & held) / len(wanted)
    assert got == expected and len(expected) > 60


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", "", "")], DOCS), spark.createDataFrame([(1, "a b c d e f", "")], ITEMS)
    assert find_items(docs, items.limit(0)).collect() == []
    assert find_items(docs.limit(0), items).collect() == []
    assert len(find_items(docs, items).collect()) == 1
