"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, over as many passes as its target
needs. A document's virtual finish time is its source's words up to its own middle word,
divided by the source's target (at the middle, a long document at the cut is as likely to
overshoot the target as to miss it). All queues are merged by finish time, and the merged line is
cut where the word budget is used up, so that at the cut, and at any earlier point, each
source has given words in proportion to its target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order (null last), repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: A document may be used this often at most, and so may its source.
MOST_PASSES = 3


@dataclass(frozen=True)
class SourceTarget:
    source: str | None
    size: int
    target: float


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.0, most_passes: int = MOST_PASSES) -> list[SourceTarget]:
    """Share ``share`` of all words among the sources by weight. A source's target stops at
    ``most_passes`` times its size; what is over goes to the others by weight, again and again
    until no target is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, opened = share * sum(sizes.values()), {}, list(names)
    while opened:
        unit = left / sum(weight[s] for s in opened)
        over = [s for s in opened if unit * weight[s] > most_passes * sizes[s]]
        if not over:
            break
        for s in over:
            full[s] = float(most_passes * sizes[s])
            left -= full[s]
        opened = [s for s in opened if s not in full]
    return [SourceTarget(s, sizes[s], full[s] if s in full else unit * weight[s]) for s in names]


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                  most_passes: int = MOST_PASSES, seed: int = 17, key: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``) with its ``size`` in words,
    its source's size and target, the number of ``copies`` the mix holds and the words
    ``taken`` by them.

    A null text has no words; null is a source of its own. The shuffle depends on id, size and
    ``seed`` only, so reruns agree. Rows equal in all of these are interchangeable, unless the
    columns ``key``, which the result keeps, tell them apart. Only one figure per source reaches
    the Spark driver."""
    sized = docs.select(*key, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    queued = running_totals(sized.withColumn("shuffle", F.xxhash64("doc_id", F.lit(seed))),
                            ["source", "shuffle", "doc_id", "size", *key], "size")
    starts = {r["source"]: r for r in queued.rows.groupBy("source").agg(
        F.sum("size").alias("size"), F.min("before").alias("start")).collect()}
    targets = source_targets({s: r["size"] for s, r in starts.items()}, weights, share, most_passes)
    table = docs.sparkSession.createDataFrame(
        [(t.source, t.size, t.target, starts[t.source]["start"]) for t in targets],
        "name string, source_size long, target double, start long")
    # one row per source, each of which the Spark driver has just held
    rows = queued.rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))) - 1, F.lit(0)).cast("int"))
    finish = lambda n: F.struct(
        ((n * F.col("source_size") + F.col("before") - F.col("start") + F.col("size") / 2) / F.greatest("target", F.lit(1e-9))).alias("finish"),
        F.col("position").alias("place"), n.alias("pass"))
    merged = running_totals(
        rows.select(F.explode(F.transform(passes, finish)).alias("turn"), "size").select("turn.*", "size"),
        ["finish", "place", "pass"], "size")
    budget = round(sum(t.target for t in targets))
    over = merged.rows.where(F.col("before") + F.col("size") / 2 > budget).agg(
        F.min(F.struct("finish", "place", "pass")).alias("first")).first()["first"]
    kept = passes
    if over is not None:
        cut = F.struct(F.lit(over["finish"]).alias("finish"), F.lit(over["place"]).alias("place"), F.lit(over["pass"]).alias("pass"))
        kept = F.filter(passes, lambda n: finish(n) < cut)
    return (rows.withColumn("copies", F.size(kept))
            .select(*key, "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words every document gives to a mix of all sources at weights 1, 2, 3, repeating."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
