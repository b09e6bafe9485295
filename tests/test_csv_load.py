"""Loads from CSV: columns bind by each file's header, and every value survives."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from tellerlake.plans import jobs
from tellerlake.sources.csv import NULL_TOKENS, CsvSource, stage_text
from tellerlake.sources.raw import RAW_TABLES, RawSource
from tellerlake.sources.store import TableStore
from tests.compare import rows_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def write(path: str, rows: list[dict], names: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        out = csv.DictWriter(file, names, lineterminator="\n")
        out.writeheader()
        out.writerows(rows)


def test_files_with_other_column_orders_and_odd_text(spark):
    texts = ["0012", " a ", "é,\"x\"", "two\nlines", "cr\r\nlf", "NA", "null", "", None, "n/a ", "'", '"', "\\", '\\"', "Ünï"]
    rows = [{"k": str(k), "note": t, "city": "Oslo"} for k, t in enumerate(texts)]
    folder = scratch()
    write(f"{folder}/a.csv", rows[:7], ["k", "note", "city"])
    write(f"{folder}/b/c.csv", rows[7:], ["city", "k", "note"])
    write(f"{folder}/d.csv", [{"note": "no city", "k": "99"}], ["note", "k"])
    write(f"{folder}/e.csv", [], ["k"])
    open(f"{folder}/f.csv", "w").close()
    got = {r.k: (r.note, r.city) for r in stage_text(spark, folder, ["k", "city", "note"], multi_line=True).collect()}
    assert got == {str(k): (None if t in [*NULL_TOKENS, None] else t, "Oslo") for k, t in enumerate(texts)} | {"99": ("no city", None)}
    write(f"{folder}/g.csv", [], ["k", "surprise"])
    with pytest.raises(ValueError, match="surprise"):
        stage_text(spark, folder, ["k", "city", "note"])


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    """All extracts as one file each, and the store and totals of a load from them."""
    root = scratch()
    for name in RAW_TABLES:
        df = RawSource(spark, sf0001).table(name)
        write(f"{root}/{name}/all.csv", [r.asDict() for r in df.collect()], df.columns)
    store = TableStore(spark, scratch())
    return root, store, rows_of(jobs.csv_extract_load(spark, CsvSource(spark, root), store, dt.date(2026, 1, 1)).collect())


def test_control_totals_equal_the_stored_tables(spark, sf0001, loaded):
    _, store, totals = loaded
    want, reference = [], TableStore(spark, scratch())
    jobs.nightly_refresh(spark, RawSource(spark, sf0001), reference, dt.date(2026, 1, 1))
    for name in ("dim_channels", "dim_branches", "dim_accounts", "dim_date", "fact_transaction", "dim_customers", "churn_clean", "trx_sample"):
        table = store.read(name).drop("etl_loaded_at", "source_file", "source_line")
        rows = table.collect()
        text = [c for c, t in table.dtypes if t == "string"]
        want.append((name, len(rows), sum(v is None for r in rows for v in r), sum(len(r[c] or "") for r in rows for c in text)))
        blank = lambda df: rows_of(tuple(None if v in NULL_TOKENS else v for v in r) for r in df.select(*table.columns).collect())
        assert blank(table) == blank(reference.read(name)), name
    assert totals == rows_of(want)


def test_splitting_and_reordering_changes_nothing(spark, loaded):
    root, _, totals = loaded
    cut = scratch()
    for name in RAW_TABLES:
        with open(f"{root}/{name}/all.csv", encoding="utf-8", newline="") as file:
            rows = list(csv.DictReader(file))
        for k in range(3):
            names = list(rows[0])
            write(f"{cut}/{name}/{k}.csv", rows[k::3], names[k:] + names[:k])
    assert rows_of(jobs.csv_extract_load(spark, CsvSource(spark, cut), TableStore(spark, scratch()), dt.date(2026, 1, 1)).collect()) == totals


def test_a_value_that_cannot_be_read_keeps_the_old_tables(spark, loaded):
    root, store, _ = loaded
    before = store.current("dim_branches")
    bad = scratch()
    for name in RAW_TABLES:
        os.makedirs(f"{bad}/{name}")
        with open(f"{root}/{name}/all.csv", encoding="utf-8", newline="") as file:
            rows = list(csv.DictReader(file))
        if name == "raw_churn":
            rows[0]["Balance"] = "12.x"
        write(f"{bad}/{name}/all.csv", rows, list(rows[0]))
    with pytest.raises(Exception, match="unreadable Balance"):
        jobs.csv_extract_load(spark, CsvSource(spark, bad), store, dt.date(2026, 1, 1))
    assert store.current("dim_branches") == before
