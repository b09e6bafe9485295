"""Streaming jobs: results equal the batch queries, across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tellerlake import queries
from tellerlake.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tellerlake.sources.store import TableStore
from tellerlake.streaming import jobs as sj
from tests.compare import rows_of


def land_chunks(spark, sf_dir: str, landing: str, chunks: list[tuple[int, int]]) -> None:
    raw = spark.read.parquet(f"{sf_dir}/raw_transactions.parquet")
    for i, (lo, hi) in enumerate(chunks):
        raw.where((F.col("transaction_id") >= lo) & (F.col("transaction_id") < hi)).coalesce(1).write.parquet(
            f"{landing}/c{i:03d}")


def txn_stream(spark, landing):
    return (spark.readStream.schema(sj.RAW_TRANSACTIONS_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(landing))


def test_daily_totals_survive_a_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    os.makedirs(landing)
    n = spark.read.parquet(f"{sf0001}/raw_transactions.parquet").agg(F.max("transaction_id")).first()[0]
    land_chunks(spark, sf0001, landing, [(0, n // 3), (n // 3, 2 * n // 3)])
    wh = Warehouse(spark, sf0001, as_of=DEFAULT_AS_OF)
    store = TableStore(spark, f"{root}/store")
    sj.start_daily_totals(txn_stream(spark, landing), wh.calendar, store, ckpt)
    # Stopped; more files arrive (including rows dated before earlier ones); restarted on the same checkpoint.
    land_chunks(spark, sf0001, f"{landing}/later", [(2 * n // 3, n + 1)])
    sj.start_daily_totals(txn_stream(spark, landing), wh.calendar, store, ckpt)
    sj.start_daily_totals(txn_stream(spark, landing), wh.calendar, store, ckpt)   # nothing new
    assert rows_of(store.read("daily_totals").collect()) == rows_of(queries.daily_transactions(spark, sf0001).collect())


def test_watchlist_stream_emits_each_row_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    landing, ckpt, sink = f"{root}/landing", f"{root}/ckpt", f"{root}/sink"
    n = spark.read.parquet(f"{sf0001}/raw_transactions.parquet").agg(F.max("transaction_id")).first()[0]
    land_chunks(spark, sf0001, landing, [(0, n // 2)])
    wh = Warehouse(spark, sf0001, as_of=DEFAULT_AS_OF)
    args = (wh.raw.table("raw_fraud_labels"), wh.customers, wh.channels, sink, ckpt)
    sj.start_fraud_watchlist(txn_stream(spark, landing), *args)
    land_chunks(spark, sf0001, f"{landing}/later", [(n // 2, n + 1)])
    sj.start_fraud_watchlist(txn_stream(spark, landing), *args)
    got = spark.read.parquet(sink)
    assert got.count() == got.select("transaction_id").distinct().count()
    assert rows_of(got.collect()) == rows_of(queries.fraud_watchlist(spark, sf0001).collect())


def test_feed_stream_upsert_equals_batch_upsert_and_ignores_redelivery(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    raw = spark.read.parquet(f"{sf0001}/raw_feed.parquet")
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    for i, name in enumerate(names):
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing}/d{i:03d}")
    store = TableStore(spark, f"{root}/store")

    def stream():
        return (spark.readStream.schema(sj.RAW_FEED_SCHEMA).option("maxFilesPerTrigger", 4)
                .option("recursiveFileLookup", "true").parquet(landing))

    sj.start_feed_upsert(stream(), store, ckpt)
    shutil.copytree(f"{landing}/d000", f"{landing}/redelivered")   # the first file delivered again
    sj.start_feed_upsert(stream(), store, ckpt)
    batch = queries.feed_upsert_load(spark, sf0001).drop("etl_loaded_at")
    got = store.read("trx_sample").select(*batch.columns)
    assert rows_of(got.collect()) == rows_of(batch.collect())


def test_late_row_audit_equals_plain_recomputation(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    raw = spark.read.parquet(f"{sf0001}/raw_deliveries.parquet")
    names = [r[0] for r in raw.select("delivery_file").distinct().orderBy("delivery_file").collect()]
    store = TableStore(spark, f"{root}/store")
    for part in (names[:20], names[20:]):          # the stream stops and goes on
        for name in part:
            raw.where(F.col("delivery_file") == name).coalesce(1).write.parquet(f"{root}/landing/{name}")
        stream = (spark.readStream.schema(sj.RAW_DELIVERIES_SCHEMA).option("maxFilesPerTrigger", 7)
                  .option("recursiveFileLookup", "true").parquet(f"{root}/landing"))
        sj.start_late_row_audit(stream, store, f"{root}/ckpt")
    want, seen = set(), None
    rows = sorted((r.delivery_file, r.delivery_line, dt.datetime.fromisoformat(r.transaction_at)) for r in raw.where("change_type = 'NEW'").collect())
    for name in names:
        own = [(line, at) for file, line, at in rows if file == name]
        if seen:
            want |= {(line, int((seen - dt.timedelta(days=7) - at).total_seconds())) for line, at in own if at < seen - dt.timedelta(days=7)}
        seen = max([at for _, at in own if at.year < 2026] + ([seen] if seen else []), default=None)
    got = [(r.delivery_line, r.seconds_late) for r in sj.late_rows(store).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
