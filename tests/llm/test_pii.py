"""Spans against the bare patterns, and identifiers that only their labels give away. All names
and numbers are made up."""

import re
import random

from zonecast.llm.pii import KINDS, base_spans, find_personal_data, luhn

DOCS = "doc_id long, text string, spans string, label string"


def plain(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: "".join(c for c in m[0] if c in "0123456789")
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_base_spans_equal_the_bare_patterns():
    rng = random.Random(8)
    pieces = ["a.b@c.example", "@", "x@y", "x@y.z@w.v", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-2030", "+1 . .", "+12", " ", "é", "😀", "\n", "0", "7", "-", "."]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(9)))
        assert sorted(base_spans(text)) == sorted(plain(text)), text


def test_very_long_runs_stay_linear():
    assert base_spans("1" * 300_000 + " " + "a" * 300_000 + "@") == []


def test_labels_find_unseen_identifiers(spark):
    docs = [(i, f"Some prose. Contact: user{i}@mail.example or not.", "x", "y") for i in range(8)]
    docs += [(20, "Contact: member-77123 please", "x", "y"), (21, "Contact: somebody please", "x", "y"), (22, "Colour: blue-77123", "x", "y"),
             (23, None, None, None), (24, "", None, None), docs[0]]
    got = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    listed = lambda i: [(KINDS[s["kind"]], s["start"], s["end"]) for s in got[i]["spans"]]
    assert listed(20) == [("identifier", 9, 21)] and got[20]["base"] == []
    assert listed(21) == listed(22) == listed(23) == listed(24) == []
    assert listed(0) == [("email", 21, 39)]
    assert find_personal_data(spark.createDataFrame([], DOCS)).collect() == []


def test_words_around_seeds_and_long_keys_find_identifiers(spark):
    """Made-up prose and keys: ``me at`` is followed by seeds, ``of the`` mostly by other words."""
    docs = [(i, f"You can reach me at user{i}@mail.example today. Most of the user{i}@mail.example " + "part of the prose " * 9, "", "") for i in range(8)]
    docs += [(10 + i, f'so token = "{i}{"ab34" * 9}cde" and', "", "") for i in range(5)]
    docs += [(20, "Please reach me at member-77123 today", "", ""), (21, "one of the blue-77123 things", "", ""), (22, 'my token = "xyz-77-q" here', "", "")]
    got = {r["doc_id"]: [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert got[20] == [("identifier", 19, 31)] and got[21] == []
    assert got[10] == [("identifier", 12, 52)] and got[22] == [("identifier", 12, 20)]


def test_long_values_are_marked_whole(spark):
    docs = [(i, f"Contact: user{i}@mail.example or not.", "", "") for i in range(8)] + [(20, f"Contact: {'member-7' * 20} please", "", "")]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert [(s["start"], s["end"]) for s in got[20]] == [(9, 169)]
