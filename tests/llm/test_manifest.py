"""The dataset manifest against a plain Python tree. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stormdesk.llm import manifest

SCHEMA = "doc_id long, source string, text string, node string, root int"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(level):
    while len(level) > 1:
        level = [_digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0]


def _proved(spark, rows, tasks=3):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(tasks)
    docs = docs.withColumn("digest", manifest.row_digest("doc_id", "source", "text"))
    return manifest.prove(docs, "digest", "source", "doc_id")


@pytest.mark.parametrize("sizes", [[1], [2], [3], [4], [27], [28], [85, 1, 9, 10], [1] * 30])
def test_roots_equal_a_plain_tree_and_every_proof_leads_to_the_root(spark, sizes):
    rows = [(n, f"s{g:02}", f"text {n}", "own", 7) for g, size in enumerate(sizes) for n in range(g * 1000, g * 1000 + size)]
    subroots = {
        f"s{g:02}": _root([_leaf(r[0], r[1], r[2]) for r in rows if r[1] == f"s{g:02}"]) for g in range(len(sizes))
    }
    root = _root([subroots[s] for s in sorted(subroots)])
    found = _proved(spark, rows).withColumn("folded", manifest.folded("digest", "proof")).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for row in found:
        assert (row.subroot, row.root, row.folded, row.node) == (subroots[row.source], root, root, "own")


def test_nulls_repeated_rows_and_long_texts_have_leaves_of_their_own(spark):
    rows = [(None, None, None, None, None), (None, "é", "", None, None), (None, "é", "", None, None),
            (5, "é", "x\n" * 500_000, "n", 1), (5, "é", None, "n", 1), (5, None, "漢", "n", 1), (5, "z", "", "n", 1)]
    leaves = {s: sorted((r[0] is not None, r[0] or 0, _leaf(*r[:3])) for r in rows if r[1] == s) for s in (None, "z", "é")}
    root = _root([_root([x[2] for x in leaves[s]]) for s in (None, "z", "é")])
    found = _proved(spark, rows).withColumn("folded", manifest.folded("digest", "proof")).collect()
    assert len(found) == len(rows)
    assert {(r.root, r.folded) for r in found} == {(root, root)}


def test_changed_rows_lead_to_another_root(spark):
    found = _proved(spark, [(n, "s", f"a\n{n}", None, None) for n in range(40)])
    changed = manifest.row_digest("doc_id", "source", F.replace("text", F.lit("\n"), F.lit("")))
    assert found.where(manifest.folded(changed, "proof") == F.col("root")).count() == 0


def test_an_empty_dataset_has_no_rows(spark):
    found = _proved(spark, [])
    assert found.columns == ["doc_id", "source", "text", "node", "digest", "subroot", "root", "proof"]
    assert found.count() == 0
