"""Fingerprints against a plain bit count, links and groups against all pairs."""

import random

import pytest
import xxhash

from zonecast.llm.simhash import fingerprint, near_duplicates

COLUMNS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << p for p in range(64) if 2 * sum(h >> p & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {d: d for d in prints}
    moved = True
    while moved:
        moved = False
        for d in prints:
            low = min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= bits)
            moved |= low != group[d]
            group[d] = low
    return group


def test_fingerprint_takes_the_majority_of_each_bit():
    for text in ["", " \t", "One", "ÄRGER two", "a b c", "a b c d A b C", "x " * 500 + "y", None]:
        assert fingerprint(None if text is None else text.encode()) % (1 << 64) == plain_fingerprint(text), text


def test_fingerprint_of_a_very_long_text_counts_every_shingle():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [256, 2])
def test_groups_equal_those_of_all_pairs(spark, crowd):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(900)]
    texts = [None, "", " ", "one", "One", "one two"]
    for k in range(60):
        words = list(base)
        for _ in range(k % 6):
            words[rng.randrange(900)] = f"n{rng.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=40)) for _ in range(20)]
    rows = [(100 + i * 7 % 97, t, "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, COLUMNS), crowd=crowd).collect()}
    prints = {d: plain_fingerprint(t) for d, t, _ in rows}
    assert {d: r["fingerprint"] % (1 << 64) for d, r in got.items()} == prints
    expected = plain_groups(prints, 2)
    assert {d: r["component_id"] for d, r in got.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], COLUMNS)).collect() == []
