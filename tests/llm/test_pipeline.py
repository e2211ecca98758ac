"""The stages of the corpus pipeline on small made-up documents, with columns whose names the stages use themselves."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, size string, target string, score string, whole string, row_number int"
EXTRA = ("s", "t", "u", "w", 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(k, int(k % 4 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    # Made-up texts; every fourth one holds made-up insults.
    plain, insults = [f"word{k}" for k in range(60)], ["blockhead", "nitwit", "dunce"]
    texts = [" ".join(rng.choices(plain + insults * 9 if k % 4 == 0 else plain, k=60)) for k in range(200)]
    return [(k, text, "ab"[k % 2], *EXTRA) for k, text in enumerate(texts)] + [(500, None, None, *EXTRA), (501, "", "a", *EXTRA)]


def test_toxic_documents_go_and_columns_stay(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert {r["doc_id"] for r in kept} == {r[0] for r in rows if r[0] % 4 or r[0] >= 500}
    assert all(tuple(r)[3:] == EXTRA for r in kept)


def test_one_of_each_group_stays_whatever_its_id(spark, folder):
    x, y = " ".join(f"x{k}" for k in range(30)), " ".join(f"y{k}" for k in range(30))
    rows = [(1, x), (1, y), (3, y), (None, x), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "a", *EXTRA) for i, text in rows], SCHEMA).coalesce(1)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept if r["text"]) == [("1", x), ("1", y)]
    assert sum(not r["text"] for r in kept) == 3 and all(tuple(r)[3:] == EXTRA for r in kept)


def test_mix_keeps_columns_and_pack_places_all(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} == {EXTRA}
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == len(rows)


def test_whole_run_on_documents(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty() and not result.isEmpty()
    none = f"{folder}/none"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{none}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{none}/labels.parquet")
    assert corpus_pipeline.run(spark, none).isEmpty()
