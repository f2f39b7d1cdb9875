"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from moorline.llm import whitening


@pytest.mark.parametrize("values", [[0.0] * 6, [1, 1, 1, 2, 2, 5], [1, 2, 3, 4, 5, 6], [0, 0, 1, 1, 1, 1e9]])
def test_updated_spectrum_is_that_of_the_updated_matrix(values):
    rng = np.random.default_rng(1)
    vectors, _ = np.linalg.qr(rng.normal(size=(6, 6)))
    values = np.array(values, dtype=float)
    rows = [rng.normal(size=6), np.eye(6)[2], vectors[:, 4] * 3, np.zeros(6), rng.normal(size=6) * 1e-9,
            vectors[:, 0] + vectors[:, 5]]
    whole = (vectors * values) @ vectors.T
    for row in rows:
        values, vectors = whitening.rank_one_update(values, vectors, row)
        whole += np.outer(row, row)
        most = max(1.0, values[-1])
        assert np.abs(np.sort(values) - values).max() == 0
        assert np.abs((vectors * values) @ vectors.T - whole).max() < 1e-12 * most
        assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-12


def rows_with(vectors):
    return [(i, v if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]


def test_whitened_vectors_equal_those_of_the_whole_matrix(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(whitening, "BLOCK", 30)
    rng = np.random.default_rng(5)
    given = (rng.normal(size=(300, 8)) * np.arange(1, 9) / 5).astype("f4")
    given = np.concatenate([given, given[:40], given[:1].repeat(50, axis=0)])
    frame = spark.createDataFrame(rows_with(given), "vec_id long, embedding array<float>").selectExpr(
        "*", "1 AS n", "'clash' AS x", "2 AS whitening")
    found = {r["vec_id"]: r["whitening"] for r in whitening.whiten(frame.repartition(7)).collect()}
    assert len(found) == 390
    x = np.floor(given.astype("f8") * 256).astype("i8")
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i]["whitened"] for i in range(390)])
    assert np.abs(got * np.sign(got[0]) - expected * np.sign(expected[0])).max() < 1e-9
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9
    for i in (0, 7, 389):
        assert found[i]["n"] == len(fit)
        assert found[i]["deviation"] == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(x[i], fit.sum(axis=0)))


def test_unusable_vectors_and_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    odd = [None, [], [1, None], [1, float("nan")], [1, float("inf")], [1, 2, 3], [1, 2], [2, 1], [4, 4]]
    found = whitening.whiten(spark.createDataFrame(rows_with(odd), schema)).collect()
    assert [r["vec_id"] for r in found] == [6, 7, 8]
    assert {len(r["whitening"]["whitened"]) for r in found} == {2}
    same = whitening.whiten(spark.createDataFrame(rows_with([[1, 2]] * 3), schema)).collect()
    assert [(r["whitening"]["n"], r["whitening"]["deviation"], r["whitening"]["whitened"]) for r in same] == [(1, 0, [])] * 3
    assert whitening.whiten(spark.createDataFrame(rows_with(odd[:5]), schema)).collect() == []
    huge = whitening.whiten(spark.createDataFrame(rows_with([[1e9, 0], [-1e9, 1], [0, 5]]), schema)).collect()
    assert huge[0]["whitening"]["deviation"] is None
