"""Personal data in texts: fixed patterns, then identifiers found by the words around them.

Emails, IP addresses, card and phone numbers are found by their form. These seeds, and long hex
strings such as keys, also show which labels announce personal data: a word with a sign, as in
``contact:`` or ``acct #``, or two words before or after, as in ``reach me at``. Labels and their values
form a graph. A label scores as the average of its values, and a value as the best of
its labels; after a few rounds, values of other forms beside high-scoring labels are personal
data too."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.workspace import cut_lineage

#: In the order in which spans are listed; ``identifier`` is what labels announce.
KINDS = ("email", "ip", "card", "phone", "identifier")
ROUNDS = 3
#: Different values that a label needs, and its least score, to announce identifiers.
LEAST_VALUES, CONFIDENT = 4, 0.6
#: Two words are no label if less than this share of their places has a seed or a number beside it.
TELLING = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# possessive repeats and the look-behind keep very long runs of digits linear
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_VALUE = re.compile(r"""[=:#]+[\x20]?["']?([^\s"',;=:#]{4,})""")
_SECRET = re.compile(r"(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}")
# whole words that hold a digit; each is tried from its start only
_NUMBERED = re.compile(r"""(?<![^\s"',;=:#])[^\s"',;=:#0-9]*+[0-9][^\s"',;=:#]*+""")
#: Characters on each side of a value in which two words are looked for.
_REACH = 80
_DIGIT = re.compile("[0-9]")
_LABEL = re.compile(r"([^\W\d_]{2,20})[\x20]?\Z")

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_LABELLED = pa.struct([("label", pa.string()), ("value", pa.binary()), ("numbered", pa.bool_()), ("seed", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])


def luhn(digits: str) -> bool:
    odd = sum(int(d) for d in digits[::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches start at the first character before an ``@`` that an address may hold."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if found := _EMAIL.match(text, start):
            end = found.end()
            yield found.span()
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of all that is found by its form."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    short = lambda part: len(part.lstrip("0")) <= 3 and int(part) <= 255
    return ([(0, *s) for s in _emails(text)]
            + [(1, *m.span()) for m in _IP.finditer(text) if all(map(short, m[0].split(".")))]
            + [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and luhn(d)]
            + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def labelled_values(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, str, bool, int, int]]:
    """Label, value, whether it is a seed, and its start and end. ``a b _`` and ``_ a b`` are the labels
    of values with the words a and b before or after them."""
    starts = {s for _, s, _ in spans}
    found = []
    for m in _VALUE.finditer(text):
        if label := _LABEL.search(text, max(0, m.start() - 24), m.start()):
            start, end = m.span(1)
            seed = any(i in starts for i in range(start, end)) or bool(_SECRET.fullmatch(m[1]))
            found.append((label[1].lower(), m[1], seed, start, end))
    rest, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if end > done:
            rest += [text[done:start], " " * (end - max(start, done))]
            done = end
    others = [m.span() for m in _NUMBERED.finditer("".join(rest) + text[done:]) if len(m[0]) >= 4]
    for start, end in {s[1:] for s in spans} | set(others):
        value = text[start:end]
        seed = start in starts or bool(_SECRET.fullmatch(value))
        found += [(label, value, seed, start, end) for label in _words_beside(text, start, end)]
    return found


def _words_beside(text: str, start: int, end: int) -> Iterator[str]:
    """The labels that two whole words before and two after a value make."""
    before = text[max(0, start - _REACH):start].rstrip("\"'(<[")
    words = before.rsplit(None, 2)
    if before[-1:].isspace() and (len(words) == 3 or start <= _REACH) and len(words) > 1 and all(map(str.isalpha, words[-2:])):
        yield " ".join([*words[-2:], "_"]).lower()
    after = text[end:end + _REACH].lstrip("\"')>]")
    words = after.split(None, 2)
    if after[:1].isspace() and (len(words) == 3 or end + _REACH >= len(text)) and len(words) > 1 and all(map(str.isalpha, words[:2])):
        yield " ".join(["_", *words[:2]]).lower()


def common_words(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``label`` of the word pairs that mostly stand beside other things than seeds and numbers. Only
    pairs with enough different values, a seed among them, are counted in the texts."""
    pairs = labelled.where(F.col("label").contains("_")).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("values"), F.max("seed").alias("seed"))
    beside = {r["label"]: r["rows"] for r in pairs.where((F.col("values") >= LEAST_VALUES) & F.col("seed")).collect()}
    words = lambda label: tuple(w for w in label.split() if w != "_")
    wanted = {words(label) for label in beside}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column("text"):
                tokens = (text.as_py() or "").lower().split()
                seen.update(p for p in zip(tokens, tokens[1:]) if p in wanted)
        yield pa.RecordBatch.from_pydict({"pair": pa.array([" ".join(p) for p in seen], pa.string()), "n": pa.array(seen.values(), pa.int64())})

    places = {}
    if wanted:
        counted = docs.select("text").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        places = {tuple(r["pair"].split()): r["n"] for r in counted.collect()}
    common = [(label,) for label, n in beside.items() if n < TELLING * places.get(words(label), 0)]
    return docs.sparkSession.createDataFrame(common, "label string")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans and labelled values of each text. A hash stands for the whole value, however long."""
    for batch in batches:
        spans, labelled = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = base_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            labelled.append([
                {"label": label, "value": xxhash.xxh128_digest(value.encode("utf-8", "surrogatepass")), "numbered": bool(_DIGIT.search(value)),
                 "seed": seed, "start": start, "end": end} for label, value, seed, start, end in labelled_values(text, found)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(_SPAN)), pa.array(labelled, pa.list_(_LABELLED))],
            ["doc_id", "spans", "labelled"])


def confident_labels(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``label`` and ``confidence`` of the labels that announce personal data, from ``pairs`` of
    ``label``, ``value`` and ``seed``. Pairs are reduced to different ones before they are joined, so a
    value that is copied a million times counts once."""
    graph = cut_lineage(pairs.groupBy("label", "value").agg(F.max("seed").cast("double").alias("seed")))
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        labels = scored.groupBy("label").agg(F.avg("score").alias("confidence"), F.count(F.lit(1)).alias("values")).where(
            F.col("values") >= LEAST_VALUES)
        values = graph.join(labels, "label").groupBy("value").agg(F.max("confidence").alias("best"))
        scored = cut_lineage(graph.join(values, "value", "left").withColumn(
            "score", F.greatest("seed", F.when(F.col("best") >= CONFIDENT, F.col("best")).otherwise(0.0))))
    return labels.where(F.col("confidence") >= CONFIDENT).select("label", "confidence")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``base``, the spans found by form, and ``spans``,
    those and the identifiers beside confident labels; each an array of ``kind`` (place in
    ``KINDS``), ``start`` and ``end`` (characters, end exclusive), in this order.

    A null text is empty. An identifier holds a digit and overlaps no span found by form. Other
    columns are ignored."""
    scan = "doc_id long, spans array<struct<kind: int, start: long, end: long>>, labelled array<struct<label: string, value: binary, numbered: boolean, seed: boolean, start: long, end: long>>"
    found = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, scan)
                        .withColumn("row", F.monotonically_increasing_id()))
    labelled = found.select("row", "spans", F.inline("labelled"))
    labels = confident_labels(labelled.join(F.broadcast(common_words(docs, labelled)), "label", "left_anti").select("label", "value", "seed"))
    apart = F.forall("spans", lambda s: (s["end"] <= F.col("start")) | (s["start"] >= F.col("end")))
    more = (labelled.where(F.col("numbered") & apart).join(labels, "label").groupBy("row")
            .agg(F.collect_set(F.struct(F.lit(KINDS.index("identifier")).alias("kind"), "start", "end")).alias("more")))
    return found.join(more, "row", "left").select(
        "doc_id", F.sort_array("spans").alias("base"),
        F.sort_array(F.concat("spans", F.coalesce("more", F.slice("spans", 1, 0)))).alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
