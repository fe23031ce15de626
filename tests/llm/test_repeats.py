"""Removed stretches against a count of every string, on texts made up for the test."""

import random
from collections import Counter

from zonecast.llm.repeats import remove_repeats

DOCS = "doc_id long, text string, bytes string, digest string, starts string"


def plain(texts, size):
    count = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if count[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        yield sum(gone), bytes(c for c, g in zip(t, gone) if not g), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b"")


def test_removed_bytes_equal_those_of_a_full_count(spark):
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [prose(n) for n in (38, 40, 41, 60, 150)]
    texts = [None, "", "short", "a" * 300, "ab" * 100, "x" * 39, "y" * 40, "z" * 41]
    for i in range(120):
        text = prose(rng.randrange(200))
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages)
            p = p[rng.randrange(5):len(p) - rng.randrange(5)]
            at = rng.randrange(len(text) + 1)
            text = text[:at] + p + text[at:]
        texts.append(text)
    texts += texts[10:14] + [texts[12]] * 5
    rows = [(i, t, "b", "d", "s") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, DOCS), passage=40, anchor=8).collect()}
    assert len(got) == len(rows)
    for i, (removed, kept, spans) in enumerate(plain([(t or "").encode() for t in texts], 40)):
        r = got[i]
        assert (sum(s["end"] - s["first"] for s in r["removed"]), bytes(r["kept"]), len(r["removed"])) == (removed, kept, spans), texts[i]


def test_passages_of_the_usual_length(spark):
    """Parts of one made-up passage, just long enough to repeat or just too short, between random letters."""
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(1200)
    texts = [prose(rng.randrange(300)) + passage[a:a + n] + prose(rng.randrange(300))
             for n in (399, 400, 401, 420, 700) for a in (0, 130, 390, 500)] + ["line of text " * 90, prose(900)]
    got = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame([(i, t, "b", "d", "s") for i, t in enumerate(texts)], DOCS)).collect()}
    for i, (removed, kept, spans) in enumerate(plain([t.encode() for t in texts], 400)):
        assert (sum(s["end"] - s["first"] for s in got[i]["removed"]), bytes(got[i]["kept"]), len(got[i]["removed"])) == (removed, kept, spans)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).collect() == []
