"""Empty tables, columns with the operators' own names, very long words, and rare samples.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stormdesk.llm import contamination, frames, language, quality, repeats, simhash, top_k

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators would like to use for columns of their own.
NAMES = ["covered", "n_hit", "row", "_row", "place", "shard", "quality", "_quality", "n_words", "n_removed", "words"]


@pytest.fixture
def empty(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", [language.document_languages, quality.document_quality, corpus_pipeline.run])
def test_no_documents_give_no_rows(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_nothing_to_learn_from_has_a_defined_result(spark, empty):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s"), "n_chars": F.lit(6)}).write.mode("append").parquet(f"{empty}/documents.parquet")
    assert {(r.lang_pred, r.score) for r in language.document_languages(spark, empty).collect()} == {("und", 0.0)}
    assert {(r.score, r.predicted) for r in quality.document_quality(spark, empty).collect()} == {(0.5, 1)}


def test_own_columns_come_back_as_they_were(spark):
    texts = ["some line of words here", "some line of words here", "x " * 80, "y z " + "x " * 80]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES}).withColumn("notes", F.create_map(F.lit("k"), "doc_id"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    counts = {name: frames.unused(docs, name) for name in ("n_words", "n_removed")}
    benchmark = spark.createDataFrame([("b", "line of words")], "item_id string, text string")
    for kept in (
        quality.keep_good(docs, labels), simhash.keep_first(docs), repeats.remove_repeats(docs, **counts),
        contamination.remove_contaminated_documents(docs, benchmark), contamination.remove_contaminated_spans(docs, benchmark),
    ):
        rows = kept.collect()
        assert rows and set(docs.columns) <= set(kept.columns)
        for row in rows:
            assert [row[name] for name in NAMES] == [f"{name}{row.doc_id}" for name in NAMES] and row.notes == {"k": row.doc_id}


def test_empty_vectors_take_no_part(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, []), (3, [3, 1]), (4, None)], "vec_id long, vector array<long>")
    assert [(r.query_id, r.vec_id, r.score) for r in top_k.top_k(vectors, vectors).orderBy("query_id").collect()] == [(1, 3, 5), (3, 1, 5)]


def _divisions(word, pieces, odds):
    """The probability of a word, division by division."""
    total = np.zeros(odds.shape[1])
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        parts = [word[a:b] for a, b in zip(edges, edges[1:])]
        if all(p in pieces or len(p) == 1 for p in parts):
            total += np.prod([odds[pieces.get(p, len(pieces))] for p in parts], axis=0)
    return total


def test_word_odds_sum_over_every_division(monkeypatch):
    names = ["a", "ab", "abc", "b", "bca", "ca", "▁a"]
    lattice, pieces = language.Lattice(names), {p: n for n, p in enumerate(names)}
    odds = np.vstack([np.random.default_rng(2).uniform(0.01, 0.3, (len(names) + 1, 3)), np.zeros((1, 3))])
    words = ["▁abcabcabca", "▁bbcaabcxab"]
    exact = np.log([_divisions(w, pieces, odds) for w in words])
    for block in (1, 3, 4, 24):
        monkeypatch.setattr(language, "BLOCK", block)
        assert np.allclose(language.word_logs(lattice, words, odds), exact)


def test_very_long_words_are_read_to_their_end():
    lattice = language.Lattice(["a", "b"])
    odds = np.array([[0.5, 0.1], [0.1, 0.5], [0.01, 0.01], [0, 0]])
    logs = language.word_logs(lattice, ["a" * 1000 + "b" * 3000], odds)[0]
    assert np.allclose(logs, [1000 * math.log(0.5) + 3000 * math.log(0.1), 1000 * math.log(0.1) + 3000 * math.log(0.5)])


def test_a_sample_of_one_in_billions_is_not_empty_by_rounding(spark):
    keys = spark.range(200_000)
    least = keys.select(F.min(F.shiftrightunsigned(F.xxhash64(F.col("id").cast("string")), 11) / F.lit(2.0**53))).first()[0]
    assert keys.where(frames.sampled("id", least * 1.01)).count() == 1
    assert abs(keys.where(frames.sampled("id", 0.1)).count() - 20_000) < 1000
    assert keys.where(frames.sampled("id", 1000 / 5e9)).count() <= 1
