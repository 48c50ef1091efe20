"""Whitening against a plain eigen-decomposition of all vectors."""

import math

import numpy as np
import pytest

from tillflow.llm.whitening import embedding_components, fit_whitening, principal_components, whiten


def test_principal_components_of_odd_matrices():
    rng = np.random.default_rng(3)
    full = rng.standard_normal((40, 12)) * np.logspace(0, -4, 12)
    turned = np.linalg.qr(rng.standard_normal((9, 9)))[0]
    matrices = [np.cov(full.T), np.diag([3.0, 3, 3, 1, 0]), np.eye(6), np.array([[2.0]]), np.ones((5, 5)),
                turned @ np.diag([5, 5, 5 - 1e-9, 4, 1, 1, 1, 0, 0]) @ turned.T, np.diag([1.0, 2]), np.zeros((3, 3))]
    for matrix in matrices:
        values, vectors = principal_components(matrix, 8)
        expected = np.linalg.eigvalsh(matrix)[::-1]
        expected = expected[expected > 1e-12 * max(expected[0], 1e-300)][:8]
        assert np.allclose(values, expected, rtol=0, atol=1e-13 * max(expected, default=0))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(expected, default=1))


def reference(vectors):
    """Every column of the query but for the key, in plain numpy and Python integers."""
    whole = {i: v for i, v in vectors if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for v in whole.values()])
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    y = x - x.mean(axis=0)
    values, components = np.linalg.eigh(y.T @ y / n)
    values, components = values[::-1][:8], components[:, ::-1][:, :8]
    return {i: (n, sum((n * int(c) - s) ** 2 for c, s in zip(row, sums)), centred @ components / np.sqrt(values),
                values / np.trace(y.T @ y / n)) for i, row, centred in zip(whole, x, y)}


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_embeddings_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected = reference([(r.vec_id, r.embedding) for r in table])
    got = {}
    for row in embedding_components(spark, folder).collect():
        got.setdefault(row.vec_id, {})[row.component] = row
        assert row.identity_error < 1e-10
    assert got.keys() == expected.keys()
    signs = {c: np.sign(sum(rows[c].whitened * expected[i][2][c - 1] for i, rows in got.items())) for c in range(1, 9)}
    for i, (n, deviation, whitened, explained) in expected.items():
        assert sorted(got[i]) == list(range(1, 9))
        for c, row in got[i].items():
            assert (row.n, row.deviation) == (n, deviation)
            assert abs(row.whitened * signs[c] - whitened[c - 1]) < 1e-8
            assert abs(row.explained / explained[c - 1] - 1) < 1e-10


def test_damaged_vectors_and_clashing_names(spark):
    # Made up for the test: nulls, non-finite entries, other lengths, huge entries and repeated rows.
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (None, [-3.0, 1.0], None), (2, [0.5, None], "b"), (3, None, "c"),
            (4, [nan, 1.0], "d"), (5, [inf, 1.0], "e"), (6, [1.0], "f"), (7, [], "g"), (8, [1e300, 1.0], "h"),
            (9, [2.0**39, -(2.0**39)], "i")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(vectors)
    out = whiten(vectors, model).collect()
    assert model.n == 4 and sorted(r.vec_id or 0 for r in out) == [0, 1, 1, 9]
    x = [[math.floor(1024 * c) + 100_000 for c in r.embedding] for r in out]
    sums = [sum(column) for column in zip(*x)]
    assert [int(r.deviation) for r in out] == [sum((4 * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    assert fit_whitening(vectors.limit(0)) is None and fit_whitening(vectors.where("vec_id = 3")) is None
    same = fit_whitening(vectors.where("vec_id = 1"))
    assert same.n == 2 and len(same.eigenvalues) == 0
    assert [r.whitened for r in whiten(vectors.where("vec_id = 1"), same).collect()] == [[], []]
