"""Whitening against a plain eigenvalue solver, on vectors made up for the tests."""

import numpy as np
import pytest

from llm import whitening


@pytest.mark.parametrize("values", [[5.0], [3, 2, 1], [1, 1, 1, 1], [4, 4, 1, 0, 0], [1e6, 1, 1e-6, 0],
                                    list(range(30, 0, -1)), [2] * 20 + [1] * 20])
def test_components_are_eigenvectors(values):
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    a = q * np.array(values, dtype=float) @ q.T
    a = (a + a.T) / 2
    found = whitening.principal_components(a, 4)
    top = np.array(values[:4])
    assert found.shape == (len(values), len(top))
    assert np.abs(found.T @ found - np.eye(len(top))).max() < 1e-13
    assert np.abs(a @ found - found * top).max() < 1e-13 * max(values)


def test_whitened_vectors(spark):
    """Repeated vectors count once; unusable ones are left out."""
    draw = np.random.default_rng(3)
    x = (draw.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5] + 3).astype("float32")
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*x, *x[:1].repeat(200, axis=0)])]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    rows += [(-1 - i, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, count int").repartition(5)
    model = whitening.fit(frame, wanted=4)
    found = {r.vec_id: r for r in whitening.whiten(frame, model).collect()}
    assert sorted(found) == list(range(500)) and found[499].whitened == found[0].whitened
    fixed = np.floor(x.astype(float) * 256).astype(int)
    n, sums = len(fixed), fixed.sum(axis=0)
    assert model.count == n and (model.sums == sums).all()
    assert [found[i].deviation for i in range(n)] == ((n * fixed - sums) ** 2).sum(axis=1).tolist()
    values, vectors = np.linalg.eigh(np.cov(fixed.T, bias=True))
    want = (fixed - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([found[i].whitened for i in range(n)])
    assert np.abs(got - want * np.sign(got[0] * want[0])).max() < 1e-9
    assert model.explained == pytest.approx(values[:-5:-1] / values.sum())
    assert model.identity_error < 1e-10


def test_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    model = whitening.fit(frame)
    assert [r.whitened for r in whitening.whiten(frame, model).collect()] == [[], []]
    assert whitening.fit(frame.where("vec_id > 2")) is None


def test_deviation_beyond_64_bits():
    model = whitening.Whitening(1, 1 << 40, np.array([0]), np.eye(1), np.ones(1), np.ones(1))
    assert model.deviations(np.array([[1], [0]])) == [None, 0]
