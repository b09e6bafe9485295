"""Table store, loads and exports: publish rules, failed checks, reruns and round trips."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tellerlake import queries
from tellerlake.operators.quality import check_primary_key
from tellerlake.plans import jobs
from tellerlake.plans.feed import FEED_COLUMNS, FEED_HEADER
from tellerlake.sources.raw import RAW_TABLES, RawSource
from tellerlake.sources.store import LoadCheckError, TableStore
from tests.compare import rows_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_store_keeps_previous_version_when_a_check_or_the_write_fails(spark):
    store = TableStore(spark, scratch())
    store.write("t", spark.createDataFrame([(1,), (2,)], "k bigint"), [check_primary_key(["k"])])
    with pytest.raises(LoadCheckError):
        store.write("t", spark.createDataFrame([(1,), (1,)], "k bigint"), [check_primary_key(["k"])])
    bad = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("k"))
    with pytest.raises(Exception):
        store.write("t", bad.select(F.raise_error(F.lit("boom")).alias("k")))
    assert sorted(r[0] for r in store.read("t").collect()) == [1, 2]
    store.write("t", spark.createDataFrame([(3,)], "k bigint"))
    assert [r[0] for r in store.read("t").collect()] == [3]


def test_warehouse_load_counts_and_rerun(spark, sf0001):
    raw = RawSource(spark, sf0001)
    store = TableStore(spark, scratch())
    first = {r[0]: r[1] for r in jobs.warehouse_load(spark, raw, store).collect()}
    expected = {"dim_channels": raw.table("raw_channels").count(), "dim_branches": raw.table("raw_branches").count(),
                "dim_accounts": raw.table("raw_accounts").count(), "dim_date": 1096,
                "fact_transaction": raw.table("raw_transactions").count()}
    assert first == expected
    before = {t: rows_of(store.read(t).drop("etl_loaded_at").collect()) for t in expected}
    jobs.warehouse_load(spark, raw, store)
    after = {t: rows_of(store.read(t).drop("etl_loaded_at").collect()) for t in expected}
    assert before == after
    loaded = store.read("fact_transaction").select("etl_loaded_at").distinct().count()
    assert loaded == 1


def _copy_sources(src: str) -> str:
    dst = scratch()
    for t in RAW_TABLES:
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst


def test_failed_fact_check_publishes_nothing(spark, sf0001):
    src = _copy_sources(sf0001)
    store = TableStore(spark, scratch())
    jobs.warehouse_load(spark, RawSource(spark, src), store)
    versions = {t: store.current(t)["version"] for t in jobs.WAREHOUSE_TABLES}
    # Made-up second label for an existing transaction: the label join then repeats its key.
    labels = pq.read_table(os.path.join(src, "raw_fraud_labels.parquet"))
    dup = labels.slice(0, 1)
    pq.write_table(pa.concat_tables([labels, dup]), os.path.join(src, "raw_fraud_labels.parquet"))
    with pytest.raises(LoadCheckError):
        jobs.warehouse_load(spark, RawSource(spark, src), store)
    assert {t: store.current(t)["version"] for t in jobs.WAREHOUSE_TABLES} == versions


def test_text_over_limit_fails_the_customer_load(spark, sf0001):
    src = _copy_sources(sf0001)
    store = TableStore(spark, scratch())
    cust = pq.read_table(os.path.join(src, "raw_customers.parquet")).to_pandas()
    cust.loc[0, "gender"] = "Female"   # made-up value longer than the 5-character limit
    pq.write_table(pa.Table.from_pandas(cust, preserve_index=False), os.path.join(src, "raw_customers.parquet"))
    with pytest.raises(LoadCheckError, match="gender"):
        jobs.customer_dimension_load(spark, RawSource(spark, src), store, as_of=dt.date(2026, 1, 1))
    assert not store.exists("dim_customers")


def _feed_rows():
    # Made-up feed deliveries for the test: repeats within a file, a re-sent id, a NULL id and junk values.
    base = {h: None for h in FEED_HEADER}
    rows = []

    def add(file, line, tid, amount, device="D1"):
        r = dict(base, TransactionID=tid, AccountID="AC1", TransactionAmount=amount, TransactionDate="2023-01-01 10:00:00",
                 TransactionType="Debit", DeviceID=device, IPAddress="10.0.0.1", MerchantID="M1", Channel="ATM",
                 CustomerAge="25.0", LoginAttempts="1", TransactionDuration="n/a", AccountBalance="bad")
        r.update(source_file=file, source_line=line)
        rows.append(r)

    add("f_2023_01.csv", 1, "TX1", "10.00")
    add("f_2023_01.csv", 2, "TX2", "20.00")
    add("f_2023_01.csv", 3, "TX1", "11.00")          # repeat within the file: first one counts
    add("f_2023_01.csv", 4, None, "5.00")
    add("f_2023_02.csv", 5, "TX1", "12.50")          # re-sent later: replaces TX1
    add("f_2023_02.csv", 6, "TX3", "1,234.56")
    add("f_2023_02.csv", 7, "TX3", "99.00")
    return rows


def _feed_source(rows) -> str:
    folder = scratch()
    pd_rows = pd.DataFrame(rows)
    pq.write_table(pa.Table.from_pandas(pd_rows, preserve_index=False), os.path.join(folder, "raw_feed.parquet"))
    return folder


def test_feed_upsert_applies_files_in_order_and_is_idempotent(spark):
    rows = _feed_rows()
    src = _feed_source(rows)
    store = TableStore(spark, scratch())
    raw = RawSource(spark, src)
    jobs.feed_upsert_load(spark, raw, store)
    got = {r["transaction_id"]: r["transaction_amount"] for r in store.read("trx_sample").collect()}
    # Brute force: apply files in name order, first row per id within a file, later files win.
    expected = {}
    for file in sorted({r["source_file"] for r in rows}):
        seen = set()
        for r in sorted((r for r in rows if r["source_file"] == file), key=lambda r: r["source_line"]):
            tid = r["TransactionID"]
            if tid is None or tid in seen:
                continue
            seen.add(tid)
            expected[tid] = r["TransactionAmount"]
    assert {k: (str(v) if v is not None else None) for k, v in got.items()} == {
        "TX1": "12.50", "TX2": "20.00", "TX3": None}
    assert set(got) == set(expected)
    before = rows_of(store.read("trx_sample").collect())
    jobs.feed_upsert_load(spark, raw, store, files=["f_2023_01.csv"])   # a file delivered again
    assert rows_of(store.read("trx_sample").collect()) == before


def test_feed_replace_keeps_first_row_and_metrics_add_up(spark):
    src = _feed_source(_feed_rows())
    store = TableStore(spark, scratch())
    out = jobs.feed_replace_load(spark, RawSource(spark, src), store)
    table = store.read("trx_sample").select(*FEED_COLUMNS)
    got = {r["transaction_id"]: r for r in table.collect()}
    assert str(got["TX1"]["transaction_amount"]) == "10.00"
    assert got["TX3"]["transaction_amount"] is None and got["TX1"]["customer_age"] == 25
    assert got["TX1"]["transaction_duration"] is None and got["TX1"]["account_balance"] is None
    assert out["rows_read"] == 7 and out["rows_loaded"] == 3
    m = queries.feed_load_metrics(spark, src).first()
    assert (m.rows_read, m.duplicates_removed, m.null_keys_removed, m.rows_loaded) == (7, 3, 1, 3)
    rejected = queries.feed_rejected_rows(spark, src).count()
    assert rejected + table.count() == 7


def test_nightly_refresh_writes_eight_tables(spark, sf0001):
    store = TableStore(spark, scratch())
    out = {r[0]: r[1] for r in jobs.nightly_refresh(spark, RawSource(spark, sf0001), store,
                                                   as_of=dt.date(2026, 1, 1)).collect()}
    assert set(out) == {"dim_channels", "dim_branches", "dim_accounts", "dim_date", "fact_transaction",
                        "dim_customers", "churn_clean", "trx_sample"}
    assert all(store.rows(t) == n for t, n in out.items())


def test_jdbc_export_round_trip(spark, sf0001):
    url = "jdbc:derby:memory:tellerlake_test;create=true"
    out = {r[0]: r[1] for r in queries.warehouse_jdbc_export(spark, sf0001, url=url).collect()}
    assert out["fact_transaction"] == RawSource(spark, sf0001).table("raw_transactions").count()
    back = spark.read.jdbc(url, "dim_branches").drop("etl_loaded_at")
    local = queries._wh(spark, sf0001).branches.drop("etl_loaded_at")
    assert rows_of(back.collect()) == rows_of(local.collect())
    queries.warehouse_jdbc_export(spark, sf0001, url=url)     # rerun: rows replaced, not added
    assert spark.read.jdbc(url, "dim_channels").count() == out["dim_channels"]


def test_csv_export_reads_back(spark, sf0001):
    out_root = scratch()
    frames = {"branch_performance": queries.branch_performance(spark, sf0001),
              "fraud_watchlist": queries.fraud_watchlist(spark, sf0001)}
    written = jobs.export_csv(frames, out_root, run_id="r1")
    for name, df in frames.items():
        back = spark.read.options(header=True, inferSchema=False).csv(os.path.join(out_root, "r1", name))
        assert back.count() == written[name] == df.count()
        assert back.columns == df.columns
        text = df.select(*[F.col(c).cast("string") for c in df.columns if c not in ("flagged_at", "is_fraud")])
        assert rows_of(back.select(*text.columns).collect()) == rows_of(text.collect())
    wl = spark.read.options(header=True).csv(os.path.join(out_root, "r1", "fraud_watchlist"))
    assert wl.where(F.col("fraud_score").isNull()).count() == frames["fraud_watchlist"].where(
        F.col("fraud_score").isNull()).count()


def test_feed_upsert_resumes_after_a_stop(spark):
    rows = _feed_rows()
    src = _feed_source(rows)
    raw = RawSource(spark, src)
    whole = TableStore(spark, scratch())
    jobs.feed_upsert_load(spark, raw, whole)
    stopped = TableStore(spark, scratch())
    jobs.feed_upsert_load(spark, raw, stopped, files=["f_2023_01.csv"])       # the run stopped after one file
    jobs.feed_upsert_load(spark, raw, stopped)                                 # rerun applies the rest only
    cols = [c for c in FEED_COLUMNS if c != "etl_loaded_at"]
    assert rows_of(stopped.read("trx_sample").select(*cols).collect()) == rows_of(
        whole.read("trx_sample").select(*cols).collect())


def test_read_published_skips_unpublished_attempts(spark):
    store = TableStore(spark, scratch())
    first = store.stage("log", spark.createDataFrame([(1,)], "k bigint"), version="b000000000001")
    store.publish([first])
    store.stage("log", spark.createDataFrame([(99,)], "k bigint"), version="b000000000002")   # never published
    second = store.stage("log", spark.createDataFrame([(2,)], "k bigint"), version="b000000000003")
    store.publish([second])
    assert sorted(r[0] for r in store.read_published("log").collect()) == [1, 2]
    assert store.has_version("log", "b000000000003") and not store.has_version("log", "b000000000002")


def test_late_files_and_files_after_a_replace_are_merged(spark):
    rows = _feed_rows()
    late, all_files = _feed_source([r for r in rows if r["source_file"] != "f_2023_01.csv"]), _feed_source(rows)
    store, whole = TableStore(spark, scratch()), TableStore(spark, scratch())
    amounts = lambda s: {r["transaction_id"]: r["transaction_amount"] for r in s.read("trx_sample").collect()}
    jobs.feed_upsert_load(spark, RawSource(spark, all_files), whole)
    jobs.feed_upsert_load(spark, RawSource(spark, late), store)
    jobs.feed_upsert_load(spark, RawSource(spark, all_files), store)      # the first file comes last
    assert amounts(store) == amounts(whole)
    jobs.feed_replace_load(spark, RawSource(spark, all_files), store)
    jobs.feed_upsert_load(spark, RawSource(spark, all_files), store)
    assert amounts(store) == amounts(whole)


def test_changes_are_small_and_compaction_keeps_the_rows(spark):
    store = TableStore(spark, scratch())
    rows = lambda *r: spark.createDataFrame(r, "k bigint, file string, v int")
    store.write("t", rows((1, "a", 1), (2, "a", 1), (3, "a", 1)))
    for _ in range(2):      # the second time the same changes are equal in every way
        store.publish(store.stage_changes("t", rows((2, "b", 2), (4, "b", 2), (2, "c+ d", 3)), ["k"], ["file"], "file", "f-"))
    want = [(1, "a", 1), (2, "c+ d", 3), (3, "a", 1), (4, "b", 2)]
    assert sorted(map(tuple, store.read("t").collect())) == want and store.rows("t") == 4
    assert store.merged_since_replaced("t", "f-") == {"b", "c+ d"}
    store.publish(store.stage_changes("t", rows((2, "b", 9)), ["k"], ["file"], "file", "g-"))        # an older file changes nothing
    assert spark.read.parquet(store.current("t")["path"]).count() == 1                               # only its own rows were written
    store.compact("t")
    assert sorted(map(tuple, store.read("t").collect())) == want and store.merged_since_replaced("t", "f-") == {"b", "c+ d"}
    assert spark.read.parquet(store.current("t")["path"]).count() == 4
    store.write("t", rows((7, "a", 1)))
    assert store.rows("t") == 1 and store.merged_since_replaced("t", "f-") == set()


def test_feed_counts_of_every_file(spark, sf0001):
    raw = RawSource(spark, sf0001)
    feed = [(r.source_file, r.source_line, r.TransactionID) for r in raw.table("raw_feed").select("source_file", "source_line", "TransactionID").collect()]
    want, target = [], set()
    for file in sorted({f for f, _, _ in feed}):
        ids = [i for f, _, i in sorted(feed) if f == file]
        own = {i for i in ids if i is not None}
        want.append((file, len(ids), ids.count(None), len(ids) - ids.count(None) - len(own), len(own - target), len(own & target), len(target | own)))
        target |= own
    store, files = TableStore(spark, scratch()), [w[0] for w in want]
    jobs.feed_upsert_load(spark, raw, store, files=files[:9])          # in two runs, the second over what is left
    jobs.feed_upsert_load(spark, raw, store)
    assert sorted(map(tuple, jobs.feed_upsert_counts(store).collect())) == want and store.rows("trx_sample") == len(target)
