"""From raw documents to balanced training shards.

Five stages run one after the other, each on everything that the stage before kept: toxic
documents go, one document of each near-duplicate group stays, documents that hold benchmark
items go, sources are mixed to their target weights, and the mix is cut into shards.

A stage decides on rows by their place in the files they are read from, so each row gets its own
decision, whether its ``doc_id`` is repeated, null or neither. Only rows that a decision changes are
stored, as numbers, and joined to the texts. The planner knows the size of that table and broadcasts it while
it is small, so texts are neither copied nor shuffled for it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.decontamination import find_items
from zonecast.llm.mixing import mix_documents
from zonecast.llm.sharding import shard_documents
from zonecast.llm.simhash import near_duplicates
from zonecast.llm.stored import stored
from zonecast.llm.toxicity import THRESHOLD, score_documents
from zonecast.workspace import fresh_path


def number_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a ``row`` number that is the same on every read: its file and its
    place there. Rows that don't come straight from files are stored first."""
    try:
        found = docs.select(F.struct("*").alias("doc"), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return number_rows(stored(docs, "rows"))
    files = sorted(r[0] for r in found.select("file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(path, n) for n, path in enumerate(files)], "file_path string, file long")
    # one row for each file
    return found.join(F.broadcast(numbers), "file_path").select("doc", (F.shiftleft("file", 40) + F.col("row_index")).alias("row"))


def by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the row's number for an id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row`` is not among ``dropped``."""
    return rows.join(stored(dropped, "dropped"), "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score as toxic. A label counts for all rows with its id."""
    rows = number_rows(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = rows.select("doc.doc_id", "row").join(labels, "doc_id").select(F.col("row").alias("doc_id"), "toxic")
    toxic = score_documents(by_row(rows), labelled).where(F.col("score") >= THRESHOLD)
    return without(rows, toxic.select(F.col("doc_id").alias("row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id, or without an id if
    none has any."""
    rows = number_rows(docs)
    groups = stored(near_duplicates(by_row(rows)).select(F.col("doc_id").alias("row"), "component_id"), "groups")
    shared = groups.join(groups.groupBy("component_id").count().where("count > 1"), "component_id")
    named = rows.select("doc.doc_id", "row").join(shared.select("row", "component_id"), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return without(rows, shared.select("row").join(first.select("first.row"), "row", "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    rows = number_rows(docs)
    found = find_items(by_row(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(rows, found.select(F.col("doc_id").alias("row")).distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words. A
    document that the mix takes twice is two equal rows."""
    rows = number_rows(docs)
    # rows without an id are shuffled by their text
    named = rows.select("row", F.coalesce("doc.doc_id", F.xxhash64("doc.text")).alias("doc_id"), "doc.text", "doc.source")
    changed = stored(mix_documents(named, key=("row",)).where("copies != 1").select("row", "copies"), "mixed")
    repeated = rows.join(changed, "row", "left").withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return repeated.select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` and the ``slot`` that each row is written to, in place of columns of these names."""
    rows = number_rows(docs)
    texts = rows.select("row", "doc.doc_id", "doc.text")
    placed = stored(shard_documents(texts, key=("row",)).select("row", "shard", "slot"), "placed")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(placed, "row").select(*kept, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet below the shared folder
    and read back as the next stage's input, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
