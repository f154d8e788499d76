"""Stages keep what they should, pass all columns on and agree with their operators."""

import pytest

import corpus_pipeline
from cabflow.llm import simhash, source_mix
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_follow_on(spark, scratch, scale):
    root = data_dir(scale)
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "1 as score", "2 as hash", "3 as row")
    kept = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{scratch}/{n}")
        after = spark.read.parquet(f"{scratch}/{n}")
        kept.append((docs, after))
        docs = after
    ids = [[r.doc_id for r in after.select("doc_id").collect()] for _, after in kept]
    assert all(after.columns == before.columns for before, after in kept[:-1])
    first = kept[0][0].collect()
    assert sorted(ids[0]) == sorted(r.doc_id for r in first if any(c.isalpha() for c in r.text or ""))
    groups = {r.component_id for r in simhash.near_duplicate_groups(kept[1][0]).collect()}
    assert sorted(ids[1]) == sorted(groups)
    mix = {r.doc_id: r.copies for r in source_mix.mix_sources(kept[2][0]).collect()}
    assert sorted(ids[2]) == sorted(i for i, n in mix.items() for _ in range(n))
    assert set(ids[3]) == set(ids[2])


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (None, "état", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"some words", "état"}


def test_empty_corpus(spark, scratch):
    folder = f"{scratch}/none"
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
