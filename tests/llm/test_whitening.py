"""Whitening against numpy's decompositions. All vectors are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from stormdesk.llm import whitening

NAN, INF = float("nan"), float("inf")


def _matrices():
    rng = np.random.default_rng(4)
    turned = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    even = np.linalg.qr(rng.normal(size=(40, 12)))[0]
    return {
        "plain": rng.normal(size=(60, 12)),
        "graded": rng.normal(size=(60, 12)) * np.logspace(0, -9, 12),
        "equal values": even @ np.diag([5, 5, 5] + [1] * 9) @ turned,
        "separate blocks": np.kron(np.eye(3), rng.normal(size=(9, 4))),
        "fewer rows than columns": np.vstack([rng.normal(size=(3, 12)), np.zeros((9, 12))]),
        "zero": np.zeros((12, 12)),
        "one column": rng.normal(size=(5, 1)),
    }


@pytest.mark.parametrize("name", _matrices())
def test_singular_values_and_directions(name):
    matrix = _matrices()[name]
    diagonal, above, right = whitening.bidiagonal(np.linalg.qr(matrix, mode="r"))
    values = whitening.squared_singular_values(diagonal, above)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, exact, rtol=1e-12, atol=1e-14 * max(exact[0], 1e-300))
    wanted = values[:3]
    directions = right @ whitening.singular_directions(diagonal, above, wanted)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * wanted, atol=1e-12 * max(exact[0], 1e-300))
    assert np.allclose((directions**2).sum(axis=0), 1)
    if exact[0]:
        assert np.allclose(directions.T @ directions, np.eye(len(wanted)), atol=1e-10)


def test_small_singular_values_keep_their_relative_accuracy():
    diagonal, above = np.logspace(0, -12, 30), np.full(29, 0.5) * np.logspace(0, -12, 30)[:-1]
    values = whitening.squared_singular_values(diagonal, above)
    # The product of all squared values is the squared determinant, however small they are.
    assert np.isclose(np.log(values).sum(), 2 * np.log(diagonal).sum(), rtol=1e-13)


def _run(spark, folder, rows, schema="vec_id long, embedding array<float>, deviation string"):
    spark.createDataFrame(rows, schema).repartition(7).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(folder)).collect()


def test_every_usable_vector_in_the_directions_of_the_distinct_ones(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(90, 6)) * [4, 3, 2, 1, 0.5, 0.2]
    vectors[60:] = vectors[0]  # repeated vectors count once
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [NAN] * 6, [INF] * 6, [1.0]]
    found = _run(spark, tmp_path, [(n, v, "x") for n, v in enumerate([*vectors.tolist(), *odd])])
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(vectors)
    for row in found:
        x, direction = whole[row.vec_id], directions[:, -row.component]
        assert (row.n, row.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert np.isclose(abs(row.whitened), abs((x - sums / n) @ direction) / variances[-row.component] ** 0.5, atol=1e-9)
        assert np.isclose(row.explained, variances[-row.component] / variances.sum())
        assert row.identity_error < 1e-9
    by_component = {c: {np.sign(r.whitened * ((whole[r.vec_id] - sums / n) @ directions[:, -c])) for r in found if r.component == c} for c in (1, 2, 3, 4)}
    assert all(len(signs) == 1 for signs in by_component.values())


def test_directions_without_spread_are_null(spark, tmp_path):
    found = _run(spark, tmp_path, [(n, [float(n), 1.0, 1.0], "x") for n in range(5)])
    assert {(r.component, r.whitened is None) for r in found} == {(1, False), (2, True), (3, True)}
    alone = _run(spark, tmp_path / "one", [(1, [2.0, 3.0], "x")] * 3)
    assert [(r.n, r.deviation, r.whitened) for r in alone] == [(1, 0, None)] * 6


def test_no_usable_vector_gives_no_rows(spark, tmp_path):
    assert _run(spark, tmp_path, []) == []
    assert _run(spark, tmp_path / "odd", [(1, None, None), (2, [], None)]) == []


def test_given_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = whitening.whitened_embeddings(spark, folder)
    assert found.count() == 2000
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-9
