"""Verdicts on page URLs: curated host rules first, then a learnt filter.

Rules decide the hosts and sections they name. All other URLs get the verdict of a logistic
regression on hashed character n-grams of host and path, trained from a small table of
labelled URLs, such as those the rules have decided. Everything runs as column expressions
and Spark ML stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.workspace import cut_lineage

NGRAMS = (3, 4, 5)
FEATURES = 1 << 14
#: The filter is trained on this many labelled URL patterns at most.
MOST_PATTERNS = 5000


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and a path prefix, such as ``example.net/en/``."""

    where: str
    verdict: str

    def fits(self) -> Column:
        host, slash, path = self.where.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without a ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.withColumn("rest", rest)
            .withColumn("host", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), upper, upper.lower()))
            .withColumn("path", F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1)).drop("rest"))


def with_rule(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``ruled``, the longest fitting rule and its verdict, or nulls. The rules are
    a short hand-kept list; each becomes one condition."""
    longest = sorted(rules, key=lambda r: (-len(r.where), r.where))
    pick = lambda value: F.coalesce(*(F.when(r.fits(), F.lit(value(r))) for r in longest), F.lit(None).cast("string"))
    return urls.withColumns({"rule": pick(lambda r: r.where), "ruled": pick(lambda r: r.verdict)})


def _ngrams(letters: str, n: int, mark: str) -> Column:
    return F.transform(letters, lambda _, i: F.concat(F.lit(mark), F.array_join(F.slice(letters, i + 1, n), "")))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Character n-grams of host and path, marked as such; all digits count as one."""
    spelled = urls.withColumns({
        "host_letters": F.split(F.concat(F.lit("^"), "host", F.lit("$")), ""),
        "path_letters": F.split(F.concat(F.regexp_replace("path", "[0-9]+", "0"), F.lit("$")), "")})
    grams = [_ngrams(letters, n, letters[0]) for letters in ("host_letters", "path_letters") for n in NGRAMS]
    return spelled.withColumn("ngrams", F.array_distinct(F.concat(*grams)))


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
               most_patterns: int = MOST_PATTERNS) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict`` (allow or
    block) and ``block_score``, the filter's probability of block.

    ``labelled`` has a ``url`` and a ``verdict``; without it, the pages that a rule decides are the
    labelled URLs. They are reduced to patterns (host, and path without numbers), of which
    ``most_patterns`` at most are used. Labels of one kind only give that verdict throughout, no
    labels give allow. A null URL has an empty host and path and is judged like any other. Other
    columns are ignored."""
    urls = with_rule(with_url_parts(pages.select("page_id", "url")), rules)
    known = urls.where("ruled is not null").select("host", "path", F.col("ruled").alias("verdict")) if labelled is None else (
        with_url_parts(labelled.select("url", "verdict")).where("verdict in ('allow', 'block')"))
    patterns = (known.withColumn("path", F.regexp_replace("path", "[0-9]+", "0")).groupBy("host", "path")
                .agg(F.avg((F.col("verdict") == "block").cast("double")).alias("share"))
                .select("host", "path", F.round("share").alias("label")))
    sample = cut_lineage(patterns.orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_patterns))
    kinds = [r[0] for r in sample.select("label").distinct().collect()]

    if len(kinds) == 2:
        hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features")
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(hashing.transform(_with_ngrams(sample)))
        urls = model.transform(hashing.transform(_with_ngrams(urls))).withColumn(
            "block_score", vector_to_array("probability")[1])
    else:
        urls = urls.withColumn("block_score", F.lit(float(kinds[0]) if kinds else 0.0))
    learnt = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return urls.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "block_score")


def url_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
