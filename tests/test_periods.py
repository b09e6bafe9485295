"""Distinct customers over any period from stored days, and the branch forecast."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tellerlake import queries
from tellerlake.plans import activity
from tellerlake.plans.warehouse import Warehouse
from tellerlake.sources.store import TableStore

START, END, DAY = dt.date(2023, 1, 1), dt.date(2025, 12, 31), dt.timedelta(days=1)


def periods() -> list[tuple[str, dt.date, dt.date]]:
    days = [START + k * DAY for k in range((END - START).days + 1)]
    mondays = {d - d.weekday() * DAY for d in days}
    months = {d.replace(day=1) for d in days}
    return ([("week", m, m + 6 * DAY) for m in mondays] + [("month", m, (m + 31 * DAY).replace(day=1) - DAY) for m in months]
            + [("year", dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2023, 2024, 2025)] + [("last_30_days", d - 29 * DAY, d) for d in days[29:]])


def test_periods_equal_exact_distinct_counts(spark, sf0001):
    t = Warehouse(spark, sf0001).transactions
    seen = {(r[0], r[1]) for r in t.where("status = 'SUCCESS'").select("transaction_date", "customer_id").distinct().collect() if START <= r[0] <= END}
    first = {}
    for day, customer in sorted(seen, key=lambda s: s[0]):
        first.setdefault(customer, day)
    by_day = {}
    for day, customer in seen:
        by_day.setdefault(day, set()).add(customer)
    want = set()
    for grain, a, b in periods():
        own = set().union(*(by_day.get(a + k * DAY, set()) for k in range((b - a).days + 1)))
        want.add((grain, a, b, len(own), sum(first[c] >= a for c in own)))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    activity.store_days(store, t.where(F.col("transaction_date") < "2025-06-01"))
    files = store.current(activity.TABLE)
    activity.store_days(store, t.where(F.col("transaction_date") >= "2025-06-01"))      # new days, stored beside the others
    assert files["path"] in {e["path"] for e in store._since_whole(activity.TABLE)}
    got = activity.active_customers_by_period(spark, store).collect()
    assert len(got) == 1264 and {tuple(g) for g in got} == want


def test_customers_of_several_buckets(spark):
    rows = [(dt.date(2023, 1, 2), c, "SUCCESS") for c in (1, 40_000, 10**12)] + [(dt.date(2023, 1, 9), 40_000, "SUCCESS"), (dt.date(2023, 1, 9), 5, "FAILED")]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    activity.store_days(store, spark.createDataFrame(rows, "transaction_date date, customer_id long, status string"))
    got = {(r.grain, r.period_start): (r.active_customers, r.new_customers) for r in activity.active_customers_by_period(spark, store).collect()}
    assert got["year", START] == (3, 3) and got["week", dt.date(2023, 1, 9)] == (1, 0) and got["month", dt.date(2024, 1, 1)] == (0, 0)
