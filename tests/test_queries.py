"""Queries without reference SQL: brute-force versions, tolerance against exact counts, held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tellerlake import queries
from tellerlake.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tests.compare import duckdb_rows, rows_of


def _union_find(groups):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return comp, size


def test_customer_household_links_match_union_find(spark, sf001):
    customers = Warehouse(spark, sf001).customers.select("customer_id", "phone", "email").collect()
    by_value = defaultdict(set)
    for r in customers:
        if r.phone is not None:
            by_value[("p", r.phone)].add(r.customer_id)
        if r.email is not None:
            by_value[("e", r.email)].add(r.customer_id)
    comp, size = _union_find(by_value.values())
    expected = {(c, comp[c], size[comp[c]]) for c in comp if size[comp[c]] >= 2}
    got = {tuple(r) for r in queries.customer_household_links(spark, sf001).collect()}
    assert got == expected


def test_feed_device_rings_match_union_find(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/raw_feed.parquet").select("AccountID", "DeviceID", "IPAddress").collect()
    by_value = defaultdict(set)
    for r in rows:
        if r.AccountID is None:
            continue
        by_value[("d", r.DeviceID)].add(r.AccountID) if r.DeviceID is not None else None
        by_value[("i", r.IPAddress)].add(r.AccountID) if r.IPAddress is not None else None
        by_value[("a", r.AccountID)].add(r.AccountID)
    comp, size = _union_find(by_value.values())
    expected = {(a, comp[a], size[comp[a]]) for a in comp if size[comp[a]] >= 3}
    got = {tuple(r) for r in queries.feed_device_rings(spark, sf001).collect()}
    assert got == expected


def test_customer_rfm_matches_brute_force(spark, sf001):
    wh = Warehouse(spark, sf001, as_of=DEFAULT_AS_OF)
    known = {r[0] for r in wh.customers.select("customer_id").collect()}
    agg = defaultdict(lambda: [None, 0, 0])
    for r in wh.transactions.where("status = 'SUCCESS'").select("customer_id", "transaction_date", "amount").collect():
        if r.customer_id not in known:
            continue
        a = agg[r.customer_id]
        a[0] = r.transaction_date if a[0] is None or r.transaction_date > a[0] else a[0]
        a[1] += 1
        a[2] += r.amount
    n = len(agg)
    rec = {c: (DEFAULT_AS_OF - a[0]).days for c, a in agg.items()}
    freq = {c: a[1] for c, a in agg.items()}
    mon = {c: a[2] for c, a in agg.items()}

    def score(c_count):
        return min(5, 1 + math.floor(5 * c_count / n))

    expected = set()
    for c in agg:
        r_s = score(sum(1 for x in rec.values() if x > rec[c]))
        f_s = score(sum(1 for x in freq.values() if x < freq[c]))
        m_s = score(sum(1 for x in mon.values() if x < mon[c]))
        expected.add((c, rec[c], freq[c], mon[c], r_s, f_s, m_s))
    got = {tuple(r) for r in queries.customer_rfm(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("name,sql,key,value", [
    ("approx_daily_distinct_customers",
     "SELECT CAST(transaction_date AS DATE) AS full_date, count(DISTINCT customer_id) AS n FROM raw_transactions "
     "WHERE status = 'SUCCESS' AND CAST(transaction_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' "
     "GROUP BY 1", "full_date", "distinct_customers"),
    ("approx_feed_distinct_devices",
     "SELECT source_file, count(DISTINCT DeviceID) AS n FROM raw_feed GROUP BY 1", "source_file", "distinct_devices"),
])
def test_distinct_estimates_within_five_percent(spark, sf001, name, sql, key, value):
    _, exact = duckdb_rows(sql, sf001)
    exact = dict(exact)
    got = {r[key]: r[value] for r in getattr(queries, name)(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_amount_quantiles_within_rank_tolerance(spark, sf001):
    _, rows = duckdb_rows("SELECT transaction_type, CAST(amount AS DECIMAL(18,2)) FROM raw_transactions "
                          "WHERE status = 'SUCCESS'", sf001)
    by = defaultdict(list)
    for t, a in rows:
        by[t].append(a)
    got = {r[0]: r for r in queries.approx_amount_quantiles(spark, sf001).collect()}
    for t, vals in by.items():
        vals.sort()
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[t][col]
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_dimensions_match_reference_sql_apart_from_load_time(spark, sf001):
    dims = {
        "dim_channels": "SELECT channel_id, channel_code, channel_name, channel_category, "
                        "coalesce(lower(is_digital) = 'true', false), description FROM raw_channels",
        "dim_branches": "SELECT branch_id, branch_code, branch_name, city, province, region, branch_type, "
                        "CAST(NULLIF(open_date, '') AS DATE), coalesce(lower(is_active) = 'true', false) FROM raw_branches",
    }
    for name, sql in dims.items():
        got = getattr(queries, name)(spark, sf001).drop("etl_loaded_at").collect()
        assert rows_of(got) == rows_of(duckdb_rows(sql, sf001)[1])


def test_customer_dimension_ages_and_first_rows(spark, sf001):
    got = {r.customer_id: r for r in queries.customer_dimension_load(spark, sf001).collect()}
    _, rows = duckdb_rows(
        "SELECT customer_id, full_name, source_line, CAST(birth_date AS DATE) FROM (SELECT *, row_number() OVER "
        "(PARTITION BY customer_id ORDER BY source_line) rn FROM raw_customers WHERE customer_id IS NOT NULL) "
        "WHERE rn = 1", sf001)
    assert set(got) == {r[0] for r in rows}
    for cid, name, _, birth in rows:
        assert got[cid].full_name == name
        if birth is not None:
            as_of = dt.date(2026, 1, 1)
            years = as_of.year - birth.year - ((as_of.month, as_of.day) < (birth.month, birth.day))
            assert got[cid].age == years


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
