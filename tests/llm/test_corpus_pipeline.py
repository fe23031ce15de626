"""Every stage on rows whose ids are repeated or null. All texts are made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, source string, note string"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def notes(rows):
    return sorted(r["note"] for r in rows.collect())


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(1, prose(1), "s", "a"), (1, prose(1), "s", "a"), (1, prose(2), "s", "b"), (0, prose(2), "s", "c"),
            (None, prose(3), "s", "d"), (None, prose(3), "s", "d"), (None, prose(1), "s", "e")]
    assert notes(pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")) == ["a", "c", "d"]


def test_only_the_rows_with_leaks_go(spark, tmp_path):
    spark.createDataFrame([(1, prose(9, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{prose(1)} {prose(9, 20)}"
    rows = [(1, leak, "s", "leak"), (1, prose(2), "s", "clean"), (None, leak, "s", "leak"), (None, prose(3), "s", "clean")]
    assert notes(pipeline.drop_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))) == ["clean", "clean"]


def test_only_the_toxic_rows_go(spark, tmp_path):
    rows = [(i, prose(i) + " blorpish" * (i % 5 == 0), "s", "toxic" if i % 5 == 0 else "clean") for i in range(200)]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows += [(900, prose(900) + " blorpish", "s", "toxic"), (900, prose(901), "s", "clean"),
             (None, prose(902) + " blorpish", "s", "toxic"), (None, prose(903), "s", "clean")]
    assert notes(pipeline.drop_toxic(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))) == ["clean"] * 162


@pytest.mark.parametrize("doc_id", [None, 7])
def test_each_row_is_mixed_and_placed_by_itself(spark, doc_id):
    rows = [(doc_id, prose(i, 20), f"s{i % 2}", str(i)) for i in range(60)] + [(doc_id, "same", "s0", f"same {i}") for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS)
    copies = Counter(notes(pipeline.mix_sources(spark, docs, "")))
    total = sum(len(t.split()) * copies[n] for _, t, _, n in rows)
    assert abs(total - sum(len(t.split()) for _, t, _, _ in rows)) <= 20
    placed = pipeline.shard(spark, docs, "").collect()
    assert sorted(r["note"] for r in placed) == sorted(n for *_, n in rows)
    assert len({(r["shard"], r["slot"]) for r in placed}) == len(rows)


def test_all_stages_in_a_row(spark, tmp_path):
    """Rows from files, with columns that stages use names of. The last stage replaces ``shard``."""
    texts = [prose(i) + " blorpish" * (i % 5 == 0) for i in range(150)]
    rows = [(i, t, f"s{i % 2}", "kept", i, i) for i, t in enumerate(texts)]
    rows += [(500, texts[1], "s0", "copy", 0, 0), (501, f"{prose(7)} {prose(999, 20)}", "s1", "leak", 0, 0)]
    spark.createDataFrame(rows, DOCS + ", shard int, row int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = pipeline.run(spark, str(tmp_path))
    found = out.collect()
    assert out.columns == ["doc_id", "text", "source", "note", "row", "shard", "slot"]
    assert {r.note for r in found} == {"kept"} and not any("blorpish" in r.text for r in found)
    assert all(r.row == r.doc_id for r in found) and len({(r.shard, r.slot) for r in found}) == len(found) > 90


def test_no_documents(spark, tmp_path):
    for name, columns in (("documents", DOCS), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
