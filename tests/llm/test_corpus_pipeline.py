"""The stages of the corpus pipeline on small made-up documents, with repeated, empty and clashing input."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, decoded string"
WORDS = {
    "en": "the ship and tree with things that were there when night came over hills where people sing about water",
    "de": "der Baum und das Schiff mit Dingen die nicht da sind wenn Nacht über Berge kommt wo Menschen vom Wasser singen",
}
ITEM = " ".join(f"question{i}" for i in range(14))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, near copies, a benchmark passage, and texts in no language."""
    rng = random.Random(4)
    text = lambda lang, n=120: " ".join(rng.choices(WORDS[lang].split(), k=n))
    docs = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(60)]
    near = text("en", 2000)
    docs += [(100, docs[0][1], "de"), (101, near, "en"), (102, f"{near} end", "en"), (103, "12 34 !", None), (104, None, "en"), (105, "", None)]
    docs += [(106, f"{docs[1][1]} new {ITEM} {docs[3][1]}", "en"), (107, ITEM, "en"), (60, text("de"), "de"), (60, text("en"), "en")]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, "made up", len(t or ""), "clash") for i, t, lang in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = kept(docs)
    found = pipeline.known_language(spark, docs, folder)
    assert found.columns == docs.columns and texts.keys() - kept(found).keys() >= {103, 104, 105}
    assert kept(found).keys() >= set(range(61)) | {100, 101, 102}
    found = pipeline.distinct_texts(spark, docs, folder)
    assert found.columns == docs.columns and texts.keys() - kept(found).keys() == {0, 104}
    found = pipeline.distinct_fingerprints(spark, docs, folder)
    assert found.columns == docs.columns and {100, 102} <= texts.keys() - kept(found).keys()
    found = pipeline.without_benchmark(spark, docs, folder)
    left = kept(found)
    assert found.columns == docs.columns and 107 not in left and "question" not in left[106] and left[106].startswith(texts[1])
    assert all(left[i] == texts[i] for i in range(60))
    found = pipeline.pieces(spark, docs, folder).collect()
    assert len(found) == docs.count() and all(r.restored for r in found)


def test_stages_without_rows(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_whole_pipeline(spark, folder):
    found = pipeline.run(spark, folder)
    ids = [r.doc_id for r in found.collect()]
    assert set(ids) >= set(range(1, 60)) and not {0, 102, 103, 104, 105, 107} & set(ids)
    assert os.environ["TOKENIZER_DIR"] and "text" not in found.columns
