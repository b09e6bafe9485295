"""Links between vectors equal the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm import vectors


@pytest.mark.parametrize("block", [vectors.BLOCK, 70])
def test_links_equal_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    r = np.random.default_rng(3)
    base = r.normal(size=(60, 8))
    crowd = r.normal(size=8) + r.normal(size=(90, 8)) * 0.02
    loose = r.normal(size=8) + r.normal(size=(80, 8)) * 0.22
    x = np.concatenate([base, base[:30] + r.normal(size=(30, 8)) * 0.1, base[:5] * 7, crowd, loose])
    n = len(x)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    reach = near
    while (more := (reach.astype(int) @ reach.astype(int)) > 0).sum() > reach.sum():
        reach = more
    want = {i: (i, int(near[i].sum()) - 1, int(np.flatnonzero(reach[i])[0]), not reach[i, :i].any()) for i in range(n)}
    odd = [None, [], [0.0] * 8, [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    want |= {n + k: (n + k, 0, n + k, True) for k in range(len(odd))}
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(n + k, v, 1) for k, v in enumerate(odd)]
    table = spark.createDataFrame([*rows, rows[0], (None, rows[1][1], 1)], "vec_id long, embedding array<double>, cell int")
    got = vectors.near_vectors(table).collect()
    assert len(got) == len(rows) + 2
    assert {g.vec_id: tuple(g) for g in got if g.vec_id is not None} == want


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.near_vectors(table).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vectors.near_vectors(table.limit(0)).collect() == []


def test_balls_of_a_block_are_found_once(monkeypatch):
    r = np.random.default_rng(4)
    x = np.concatenate([r.normal(size=(40, 8)), r.normal(size=8) + r.normal(size=(40, 8)) * 0.1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    order = r.permutation(80)
    block = vectors._add_balls(0.95)(pa.table({"vec_id": order, "embedding": x[order].tolist()}))
    monkeypatch.delattr(vectors, "cover")           # comparing has no need to look for balls again
    found = vectors._compare_blocks(0.95)(block.append_column("side", pa.array(np.zeros(80, int))))
    near = (x @ x.T >= 0.95).sum(1) - 1
    assert dict(zip(found["vec_id"].to_pylist(), found["n_links"].to_pylist())) == {i: n for i, n in enumerate(near) if n > 0}
