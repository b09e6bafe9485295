"""Whitening equals numpy on the whole matrix, and its sums are exact."""

from __future__ import annotations

import numpy as np
import pytest

from tellerlake.llm.whitening import squares, whiten


def test_squares_are_exact():
    r = np.random.default_rng(1)
    for bits, limbs in ((23, 1), (46, 2), (61, 3)):
        z = r.integers(-2**bits, 2**bits, 50)
        assert [sum(int(part[k]) << shift for shift, part in squares(z, limbs)) for k in range(50)] == [int(v)**2 for v in z]


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_whitening_equals_whole_matrix(spark, scale):
    r = np.random.default_rng(4)
    c = (r.normal(size=(300, 7)) @ r.normal(size=(7, 7)) * scale).astype(np.float32)
    c = np.concatenate([c, c[:90], np.repeat(c[:1], 200, 0)])
    odd = [None, [], [1.0] * 6, [float("nan")] * 7, [float("inf")] + [1.0] * 6, [None] + [1.0] * 6]
    rows = [(k // 2 if k else None, v, 1) for k, v in enumerate([*c.tolist(), *odd])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5)).collect()
    x = np.floor(256 * c.astype(np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    value, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(c) and {g.n for g in got} == {n} and max(g.identity_error for g in got) < 1e-9
    deviation = [sum((n * int(a) - int(s))**2 for a, s in zip(row, total, strict=True)) for row in x]
    assert sorted(int(g.deviation) for g in got if g.component == 1) == sorted(deviation)
    for k in range(4):
        own = sorted((g.vec_id or 0, int(g.deviation), abs(g.whitened)) for g in got if g.component == k + 1)
        want = np.abs((x - total / n) @ axes[:, -1 - k] / np.sqrt(value[-1 - k]))
        want = sorted((i // 2, d, w) for i, (d, w) in enumerate(zip(deviation, want, strict=True)))
        assert np.allclose([o[2] for o in own], [w[2] for w in want], atol=1e-7)
        assert next(g.explained for g in got if g.component == k + 1) == pytest.approx(value[-1 - k] / value.sum())


def test_vectors_without_variance(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whiten(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(g.component, g.n, g.deviation, g.whitened, g.identity_error) for g in got] == [(1, 1, 0, None, None), (2, 1, 0, None, None)] * 2
    one = {(g.vec_id, g.component): g.whitened for g in whiten(table([(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()}
    assert abs(one[1, 1]) == pytest.approx(1) and one[1, 1] == -one[2, 1] and one[1, 2] is None
    assert whiten(table([])).collect() == [] and whiten(table([(1, None), (2, [])])).collect() == []
