"""The corpus pipeline over the small tables."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.conftest import sf_dir


def test_pipeline_keeps_most_documents_and_encodes_them(spark):
    folder = sf_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert 0.5 * docs.count() < found.count() < docs.count()
    assert found.columns == [*(c for c in docs.columns if c != "text"), "ids", "decoded_sha256"]


def test_last_stage_decodes_every_document(spark):
    texts = ["naïve 漢字 🙂\t end", "", "a  b\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in enumerate(texts)}


def test_repeated_rows_and_null_ids_keep_one_whole_text(spark):
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in ("one", "two", "three", "four")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    found = corpus_pipeline.remove_repeated_passages(spark, kept, "")
    expected = {(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3])}
    assert found.count() == 4 and {(r.doc_id, r.text) for r in found.collect()} == expected
