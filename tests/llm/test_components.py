"""Components over several tasks equal union-find on the whole graph."""

from __future__ import annotations

import numpy as np
import pytest

from tellerlake.llm.components import ONE_TASK, components


def brute(links: list[tuple[int, int]]) -> dict[int, int]:
    name = {n: n for link in links for n in link}

    def root(n: int) -> int:
        while name[n] != n:
            n = name[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        name[high] = low
    return {n: root(n) for n in name}


@pytest.fixture
def apart(spark):
    """Keep small partitions apart, so that a component's links lie in several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("one_task", [ONE_TASK, 0])
@pytest.mark.parametrize("shape", ["chains", "long chain", "star", "random"])
def test_components_equal_union_find(apart, shape, one_task):
    r = np.random.default_rng(5)
    links = {
        "chains": [(3 * k + i, 3 * k + i + 1) for k in range(200) for i in (0, 1)],
        "long chain": [(int(a), int(b)) for a, b in zip(*(lambda p: (p[:-1], p[1:]))(r.permutation(300)), strict=True)],
        "star": [(500, k) for k in range(400)],
        "random": [(int(a), int(b)) for a, b in r.integers(0, 500, (350, 2))],
    }[shape]
    table = apart.createDataFrame(links, "a long, b long").repartition(9)
    assert {x.node: x.component for x in components(table, one_task).collect()} == brute(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
