"""Reports from stored tables, and months restated by deliveries."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerlake.plans import jobs, reports
from tellerlake.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tellerlake.sources.raw import RawSource
from tellerlake.sources.store import TableStore
from tests.compare import rows_of


@pytest.fixture(scope="module")
def archived(spark, sf0001):
    store, raw = TableStore(spark, tempfile.mkdtemp(prefix="run-")), RawSource(spark, sf0001)
    jobs.warehouse_load(spark, raw, store, by_month=True)
    jobs.customer_dimension_load(spark, raw, store, as_of=DEFAULT_AS_OF)
    return store, jobs.archive_reports(store, [2023, 2024, 2025]).collect()


def test_archive_has_every_report_of_every_year(spark, sf0001, archived):
    store, rows = archived
    assert len(rows) == 24
    wh = Warehouse(spark, sf0001, as_of=DEFAULT_AS_OF)
    for year in (2023, 2025):
        t = wh.transactions.where(F.year("transaction_date") == year)
        plain = {"daily_transactions": reports.daily_transactions(t, wh.calendar), "top_customers": reports.top_customers(t, wh.customers),
                 "segment_distribution": reports.segment_distribution(t, wh.customers),
                 "fraud_watchlist": reports.fraud_watchlist(t, wh.labels, wh.customers, wh.channels)}
        for name, df in plain.items():
            want = df.collect()
            assert rows_of(store.read(f"{name}_{year}").collect()) == rows_of(want), name
            count, value = jobs.YEARLY_REPORTS[name]
            (got,) = [r for r in rows if (r.year, r.report_name) == (year, name)]
            assert got.rows_written == len(want) and got.transactions == (sum(w[count] for w in want) if count else len(want))
            assert got.total_value == sum(w[value] for w in want if w[value] is not None)
    whole = reports.daily_transactions(wh.transactions, wh.calendar).agg(F.sum("total_volume"), F.sum("total_value")).first()
    daily = [r for r in rows if r.report_name == "daily_transactions"]
    assert (sum(r.transactions for r in daily), sum(r.total_value for r in daily)) == tuple(whole)


def test_a_year_reads_its_own_months_only(archived):
    store, _ = archived
    files = jobs.yearly_reports(store, 2024)["daily_transactions"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(booking_month" in files and "202401" in files and "202412" in files


def test_restated_months_equal_full_recomputation(spark, sf0001):
    deliveries = spark.read.parquet(f"{sf0001}/raw_deliveries.parquet")
    lines = sorted((r.delivery_file, r.delivery_line, r.transaction_id, r.transaction_date[:7], r.status, Decimal(r.amount)) for r in deliveries.collect())
    files, table, want, old = sorted({x[0] for x in lines}), {}, [], {}
    for file in files:
        table |= {i: (month, status, amount) for f, _, i, month, status, amount in lines if f == file}
        new = defaultdict(lambda: (0, Decimal(0)))
        for month, status, amount in table.values():
            if status == "SUCCESS":
                new[month] = (new[month][0] + 1, new[month][1] + amount)
        for month in {*new, *old}:
            (n, v), (n0, v0) = new.get(month, (0, 0)), old.get(month, (0, 0))
            if (n, v) != (n0, v0):
                want.append((file, month, n, Decimal(v), n - n0, Decimal(v - v0)))
        old = dict(new)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    assert jobs.apply_deliveries(store, deliveries.where(F.col("delivery_file") <= files[20])) == 21
    assert jobs.apply_deliveries(store, deliveries) == len(files) - 21          # goes on with the rest
    assert jobs.apply_deliveries(store, deliveries) == 0
    got = [(r.delivery_file, str(r.booking_month)[:7], *r[2:]) for r in jobs.restated_months(store).collect()]
    assert rows_of(got) == rows_of(want)
    stored = {r.transaction_id: (str(r.transaction_date)[:7], r.status, r.amount) for r in store.read("transactions").collect()}
    assert stored == table
