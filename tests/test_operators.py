"""Operators against brute-force versions on rows built here, with a hot key and odd rows."""

from __future__ import annotations

import hashlib
import random
import statistics
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tellerlake.operators.dedupe import first_per_key
from tellerlake.operators.graph import attribute_edges, connected_components
from tellerlake.operators.joins import bounded_broadcast, salted_join
from tellerlake.operators.quality import key_violations
from tellerlake.operators.ranking import exact_median, value_positions
from tellerlake.operators.sampling import hash_sample


def test_first_per_key_keeps_the_smallest_order_row(spark):
    rng = random.Random(7)
    rows = []
    for line in range(3000):
        key = 1 if line % 3 == 0 else (None if line % 97 == 0 else rng.randint(2, 200))
        rows.append((key, line, f"v{rng.randint(0, 9)}"))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k bigint, line bigint, v string").repartition(7)
    got = {r["k"]: (r["line"], r["v"]) for r in first_per_key(df, ["k"], "line").collect()}
    expected = {}
    for k, line, v in sorted(rows, key=lambda r: r[1]):
        expected.setdefault(k, (line, v))
    assert got == expected


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g, n in [("hot", 2001), ("even", 10), ("odd", 7), ("one", 1), ("ties", 6)]:
        for _ in range(n):
            v = Decimal(rng.randint(-5000, 5000)) / 100 if g != "ties" else Decimal("1.50")
            rows.append((g, v))
    rows.append(("odd", None))
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)").repartition(5)
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    expected = {g: Decimal(statistics.median(vs)).quantize(Decimal("0.001")) for g, vs in by.items()}
    assert got == expected


def test_value_positions_counts_rows_below(spark):
    vals = [5, 5, 1, 9, 3, 3, 3, 7]
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r["v"]: (r["mult"], r["less"], r["group_rows"]) for r in value_positions(df, [], "v", 3).collect()}
    assert got == {v: (vals.count(v), sum(1 for x in vals if x < v), len(vals)) for v in set(vals)}


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_on_chains_and_stars(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 140)]                      # a long chain
    edges += [(500, j) for j in range(501, 560)]                          # a star
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(150)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = {k: v for k, v in _components_brute([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected


def test_attribute_edges_link_without_all_pairs(spark):
    # made-up contact data for the test
    rows = [(1, "p1", "a@x"), (2, "p1", None), (3, None, "a@x"), (4, "p2", "b@x"), (5, "p3", "b@x"), (6, None, None)]
    df = spark.createDataFrame(rows, "id bigint, phone string, email string")
    edges = attribute_edges(df, "id", ["phone", "email"]).collect()
    assert len(edges) <= len(rows)
    comp = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}


def test_hash_sample_matches_md5_rule(spark):
    ids = list(range(1, 5001))
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(4)
    got = sorted(r[0] for r in hash_sample(df, "id", 0.012, 42).collect())
    expected = [i for i in ids if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) < 0.012 * 2 ** 32]
    assert got == expected


def test_key_violations_report_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "k bigint")
    got = {(r["k"], r["occurrences"]) for r in key_violations(df, ["k"]).collect()}
    assert got == {(2, 2), (None, 2)}


def test_first_per_key_combines_map_side_instead_of_windowing(spark, capsys):
    df = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)], "k bigint, line bigint")
    out = first_per_key(df, ["k"], "line")
    out.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan
    # A partial aggregate runs before the shuffle and a final one after it.
    assert plan.count("Aggregate(") >= 2
    assert out.where(F.col("k") == 1).count() == 1


def test_bounded_broadcast_falls_back_to_a_shuffled_join_above_its_bound(spark, capsys):
    big = spark.createDataFrame([(i % 10, i) for i in range(200)], "k bigint, v bigint")
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(10)], "k bigint, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big.join(bounded_broadcast(dim, 50), "k").explain()
        within = capsys.readouterr().out
        big.join(bounded_broadcast(dim, 5), "k").explain()
        beyond = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond and "Join" in beyond


def test_salted_join_does_not_broadcast_copies_of_a_large_table(spark, capsys, tmp_path):
    spark.range(200_000).selectExpr("id as key", "id * 2 as value").write.parquet(str(tmp_path / "keys"))
    per_key = spark.read.parquet(str(tmp_path / "keys"))
    big = spark.range(1000).selectExpr("id", "id % 7 as key")
    joined = salted_join(big, per_key, "key", "id", "left")
    joined.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert sorted((r.id, r.key, r.value) for r in joined.collect()) == [(i, i % 7, i % 7 * 2) for i in range(1000)]
