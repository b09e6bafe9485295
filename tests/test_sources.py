"""CSV staging, generic upsert, owner joins, seed tables and event timestamps on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerlake.functions.calendar import event_timestamp, timestamp_text
from tellerlake.operators.joins import attach_account_owner, keep_active_accounts, left_join_filtered
from tellerlake.operators.merge import upsert
from tellerlake.plans.star import seed_dimension
from tellerlake.sources.csv import stage_text, stage_typed
from tellerlake.sources.store import TableStore


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_stage_text_binds_by_name_and_keeps_zeros(spark):
    # made-up extract for the test: reordered headers, a quoted field with doubled quotes, NA tokens
    path = write_csv('phone,name,note\n081200000001,Ana,"x ""y"", z"\nNA,Budi,\n')
    df = stage_text(spark, path, ["name", "phone", "note", "city"])
    rows = [r.asDict() for r in df.collect()]
    assert rows == [{"name": "Ana", "phone": "081200000001", "note": 'x "y", z', "city": None},
                    {"name": "Budi", "phone": None, "note": None, "city": None}]
    with pytest.raises(ValueError):
        stage_text(spark, path, ["name", "phone"])


def test_stage_typed_casts_strictly(spark):
    path = write_csv("id,amount,day\n1,1.005,2023-01-05\n2,-1.005,\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("amount", T.DecimalType(18, 2)),
                           T.StructField("day", T.DateType())])
    rows = [tuple(r) for r in stage_typed(spark, path, schema).collect()]
    from decimal import Decimal
    assert rows == [(1, Decimal("1.01"), dt.date(2023, 1, 5)), (2, Decimal("-1.01"), None)]
    bad = write_csv("id,amount,day\nabc,1,2023-01-05\n")
    with pytest.raises(Exception, match="unreadable"):
        stage_typed(spark, bad, schema).collect()


def test_upsert_incoming_row_wins_and_repeats_cleanly(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    once = upsert(target, updates, ["k"])
    twice = upsert(once, updates, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_owner_and_active_account_joins(spark):
    txn = spark.createDataFrame([(1, 10, 99, 9), (2, 11, 98, 8), (3, 12, 97, 7)],
                                "transaction_id bigint, account_id bigint, customer_id bigint, branch_id bigint")
    acc = spark.createDataFrame([(10, 1, 5, "ACTIVE"), (11, 2, 6, "DORMANT")],
                                "account_id bigint, customer_id bigint, branch_id bigint, status string")
    owned = {r.transaction_id: (r.customer_id, r.branch_id) for r in attach_account_owner(txn, acc).collect()}
    assert owned == {1: (1, 5), 2: (2, 6)}
    assert [r.transaction_id for r in keep_active_accounts(txn, acc).collect()] == [1]
    dims = spark.createDataFrame([(10,), (13,)], "account_id bigint")
    joined = left_join_filtered(dims, txn, "account_id", F.col("transaction_id") > 5)
    assert sorted(r.account_id for r in joined.collect()) == [10, 13]


def test_seed_dimension_event_timestamp_and_store_creation(spark):
    # made-up channel rows for the test
    seeded = seed_dimension(spark, [(1, "ATM"), (2, "MB")], "channel_id int, channel_code string", source="seed")
    assert [tuple(r) for r in seeded.collect()] == [(1, "ATM", "seed"), (2, "MB", "seed")]
    df = spark.createDataFrame([(dt.date(2024, 2, 29), 23, 59, 58)], "d date, h int, m int, s int")
    row = df.select(event_timestamp("d", "h", "m", "s").alias("t")).select("t", timestamp_text("t")).first()
    assert row[0] == dt.datetime(2024, 2, 29, 23, 59, 58) and row[1] == "2024-02-29 23:59:58"
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
    schema = T.StructType([T.StructField("k", T.LongType())])
    assert store.create_if_absent("t", schema) is True
    store.write("t", spark.createDataFrame([(1,)], schema))
    assert store.create_if_absent("t", schema) is False and store.read("t").count() == 1
