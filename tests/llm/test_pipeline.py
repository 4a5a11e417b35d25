"""The corpus pipeline over small made-up tables with one document for each reason to go."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

INSULT = "zorkwit"  # an invented insult


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(4)

    def prose(n):
        return ["".join(rng.choice("abcdefg") for _ in range(6)) for _ in range(n)]

    rows = []
    for i in range(600):
        text = prose(60)
        if i % 4 == 0:
            text[rng.randrange(60)] = INSULT
        rows.append((i, " ".join(text)))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(500)]
    passage, copied, other = prose(12), prose(80), prose(40)
    rows += [(1000, None), (1001, ""), (1002, "12 !"),
             (1010, " ".join(copied)), (1011, " ".join(copied)), (1012, " ".join([*copied, "more"])),
             (1020, " ".join([*prose(30), *passage, *prose(30)])),
             # Equal rows, rows that share an id with another text, and rows without an id.
             (1030, " ".join(other)), (1030, " ".join(other)),
             (1040, " ".join(copied)), (1040, " ".join(prose(50))),
             (None, " ".join([*passage, "end"])), (None, " ".join(prose(50)))]
    docs = [(i, t, "xx", "web", len(t or ""), "kept", 1) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, count int"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", " ".join(passage)), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_rejects_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.filter("doc_id >= 1000 OR doc_id IS NULL")

    def dropped(stage, given=odd):
        kept = stage(spark, given, folder)
        assert kept.columns == given.columns
        return sorted((r.doc_id or -1) for r in given.exceptAll(kept).collect())

    toxic = dropped(corpus_pipeline.drop_toxic, docs)
    insulted = {i for i in range(600) if i % 4 == 0}
    assert len(insulted & set(toxic)) > 0.95 * len(insulted) and len(set(toxic) - insulted) < 10
    assert dropped(corpus_pipeline.drop_unknown_languages) == [1000, 1001, 1002]
    copies = dropped(corpus_pipeline.drop_near_duplicates)
    assert copies.count(1030) == 1 and len(copies) == 4 and set(copies) <= {1010, 1011, 1012, 1030, 1040}
    assert dropped(corpus_pipeline.drop_contaminated) == [-1, 1020]


@pytest.mark.parametrize("label", [None, "und"])
def test_a_corpus_without_languages_loses_only_letterless_texts(spark, folder, label):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, folder)
    assert sorted(r.doc_id for r in docs.exceptAll(kept).collect()) == [1000, 1001, 1002]


def test_foreign_and_garbled_texts_go_and_clean_documents_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(3)
    odd = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
           "Все люди рождаются свободными и равными в своем достоинстве и правах.",
           "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400))]  # garbled on purpose
    given = docs.unionByName(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], docs.schema))
    kept = corpus_pipeline.drop_unknown_languages(spark, given, sf001)
    assert sorted(r.doc_id for r in given.exceptAll(kept).collect()) == [-3, -2, -1]


def test_the_run_packs_what_all_stages_keep(spark, folder):
    packed = [i for r in corpus_pipeline.run(spark, folder).collect() for i in r.doc_ids]
    assert not {1000, 1001, 1002, 1020} & set(packed)
    assert sum(i in (1010, 1011, 1012) or i == 1040 for i in packed) == 2  # one of the copies, and the other text of 1040
    assert len([i for i in packed if i is not None and i < 600]) > 430


def test_the_report_accounts_for_every_document_and_character(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wide = docs.withColumn("text", F.concat("text", F.lit(" é€😀")))  # characters of two to four bytes
    wide.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.report(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.stage for r in rows] == [name for name, _ in corpus_pipeline.STAGES]
    left = (wide.count(), sum(len(r.text or "") for r in wide.collect()))
    for r in rows:
        assert (r.documents_kept + r.documents_dropped, r.characters_kept + r.characters_dropped) == left
        left = (r.documents_kept, r.characters_kept)
    assert all(r.documents_dropped > 0 for r in rows[:4]) and rows[4].documents_dropped == rows[4].characters_dropped == 0


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").filter("false")
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
