"""End-to-end loads: raw extracts to checked, published warehouse tables.

Every load stages its tables in new version folders, runs the checks a typed
database would apply (keys, text limits; strict parsing already fails the
write itself), and only then publishes through the store's manifest.  A
failed check leaves the previously published versions current and readable.
Reruns on the same input publish the same content with a new load time, and a
run stopped part-way can simply be started again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerlake.operators.quality import check_observed_lengths, check_primary_key, control_totals, length_metrics
from tellerlake.plans import customers as cust
from tellerlake.plans import feed as feedplan
from tellerlake.plans import reports, restatements, star
from tellerlake.schemas import TABLE_COLUMN_LIMITS, TABLE_KEYS
from tellerlake.sources.csv import CsvSource
from tellerlake.sources.raw import RawSource
from tellerlake.sources.store import StagedTable, TableStore

WAREHOUSE_TABLES = ["dim_channels", "dim_branches", "dim_accounts", "dim_date", "fact_transaction"]

#: Column that divides a fact stored by month.
BOOKING_MONTH = "booking_month"

LOAD_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), False),
])


def _checks(name: str):
    """Checks that read the written table back: only the key column is read."""
    return [check_primary_key(TABLE_KEYS[name])]


def _metrics(name: str) -> dict:
    """Metrics observed while the table is written: text over each column's limit."""
    return length_metrics(TABLE_COLUMN_LIMITS[name]) if name in TABLE_COLUMN_LIMITS else {}


def _result(spark: SparkSession, staged: Sequence[StagedTable]) -> DataFrame:
    return spark.createDataFrame([(s.name, s.rows) for s in staged], LOAD_RESULT_SCHEMA)


def stage_checked(store: TableStore, name: str, df: DataFrame, totals: bool = False, partition_by: Sequence[str] = ()) -> StagedTable:
    """Write a table aside and check its texts and keys; control totals, if asked for, are counted in the same pass."""
    # How the feed was delivered is kept with trx_sample, but is no part of it.
    counted = control_totals(df, ("etl_loaded_at", "source_file", "source_line")) if totals else {}
    staged = store.stage(name, df, partition_by, metrics=_metrics(name) | counted)
    check_observed_lengths(staged.metrics or {})
    store.check(staged, _checks(name))
    return staged


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def build_warehouse_tables(spark: SparkSession, raw: RawSource,
                           loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The five star tables of the warehouse load, as DataFrames."""
    loaded_at = loaded_at or _now()
    return {
        "dim_channels": star.dim_channels(raw.table("raw_channels"), loaded_at),
        "dim_branches": star.dim_branches(raw.table("raw_branches"), loaded_at),
        "dim_accounts": star.dim_accounts(raw.table("raw_accounts"), loaded_at),
        "dim_date": star.dim_date(spark, raw.table("raw_holidays")),
        "fact_transaction": star.fact_transaction(raw.table("raw_transactions"),
                                                  raw.table("raw_fraud_labels"), loaded_at),
    }


def stage_warehouse(spark: SparkSession, raw: RawSource, store: TableStore, loaded_at: dt.datetime | None = None,
                    totals: bool = False, by_month: bool = False) -> list[StagedTable]:
    """Stage the five star tables; ``by_month`` divides the fact by booking month (a column of its own, as yyyymm)."""
    tables = build_warehouse_tables(spark, raw, loaded_at)
    if by_month:
        month = F.floor(F.col("date_id") / 100).cast("int")
        # Rebalancing writes each month as files of a fair size instead of one per task.
        tables["fact_transaction"] = tables["fact_transaction"].withColumn(BOOKING_MONTH, month).hint("rebalance", BOOKING_MONTH)
    return [stage_checked(store, name, df, totals, [c for c in (BOOKING_MONTH,) if c in df.columns]) for name, df in tables.items()]


def warehouse_load(spark: SparkSession, raw: RawSource, store: TableStore,
                   loaded_at: dt.datetime | None = None, by_month: bool = False) -> DataFrame:
    """Build, check and publish the five star tables together; returns rows loaded per table."""
    staged = stage_warehouse(spark, raw, store, loaded_at, by_month=by_month)
    store.publish(staged)
    return _result(spark, staged)


def customer_dimension_load(spark: SparkSession, raw: RawSource, store: TableStore,
                            as_of: dt.date | None = None, loaded_at: dt.datetime | None = None) -> StagedTable:
    """Build, check and publish dim_customers."""
    df = cust.dim_customers(raw.table("raw_customers"), as_of, loaded_at or _now())
    staged = stage_checked(store, "dim_customers", df)
    store.publish([staged])
    return staged


def churn_load(spark: SparkSession, raw: RawSource, store: TableStore,
               loaded_at: dt.datetime | None = None) -> StagedTable:
    """Build, check and publish churn_clean."""
    staged = stage_checked(store, "churn_clean", cust.churn_clean(raw.table("raw_churn"), loaded_at or _now()))
    store.publish([staged])
    return staged


def _feed_with_lineage(raw_feed: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The replace load's rows, keeping source_file/source_line so later upserts can order deliveries."""
    parsed = feedplan.drop_null_keys(feedplan.parse_feed(raw_feed), ["transaction_id"])
    first = feedplan.first_per_key(parsed, ["transaction_id"], "source_line")
    return first.withColumn("etl_loaded_at", star.load_time(loaded_at))


def feed_replace_load(spark: SparkSession, raw: RawSource, store: TableStore,
                      loaded_at: dt.datetime | None = None) -> dict:
    """Replace trx_sample with the whole feed; returns rows read and rows loaded."""
    # Rows read are counted by an observation inside the load's own plan, so no second scan runs.
    read_obs = Observation(f"feed_read_{uuid.uuid4().hex[:6]}")
    raw_feed = raw.table("raw_feed").observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    staged = stage_checked(store, "trx_sample", _feed_with_lineage(raw_feed, loaded_at or _now()))
    store.publish([staged])
    return {"source": raw.path("raw_feed"), "rows_read": int(read_obs.get["rows_read"]),
            "rows_loaded": staged.rows, "target_table": "trx_sample"}


#: Changes of trx_sample that readers resolve before they are folded into a whole version.
MOST_CHANGES = 100


def feed_upsert_load(spark: SparkSession, raw: RawSource, store: TableStore, files: Sequence[str] | None = None) -> int:
    """Merge delivered feed files into trx_sample, later names over earlier ones; returns how many were merged.

    Each file is published as a change of its own, which holds its rows only:
    what a merge writes follows the size of the files, not that of the table.
    Without ``files``, exactly those are merged that were not since the table
    was last replaced, also one that arrives after files with later names.
    A file merged again leaves every row as it is.  What every file did is
    recorded with it (see ``feed_upsert_counts``); a stop publishes nothing.
    """
    raw_feed = raw.table("raw_feed")
    done = store.merged_since_replaced("trx_sample", "f-")
    pending = raw_feed.where(F.col("source_file").isin(list(files)) if files is not None else ~F.col("source_file").isin(sorted(done)))
    before = store.read("trx_sample") if store.exists("trx_sample") else None
    staged = stage_feed(store, pending)
    if staged:
        new = pending.where(~F.col("source_file").isin(sorted(done))) if files is not None else pending
        counts = feedplan.feed_file_counts(new, before)
        store.publish([*staged, store.stage("trx_sample_counts", counts)])
        if len(done) % MOST_CHANGES + len(staged) >= MOST_CHANGES:
            store.compact("trx_sample")
    return len(staged)


def stage_feed(store: TableStore, raw_feed: DataFrame, marker: str = "f-") -> list[StagedTable]:
    """Stage what feed files bring to trx_sample, one change per file, after checking its texts."""
    staged = store.stage_changes("trx_sample", feedplan.feed_updates(raw_feed, _now()), TABLE_KEYS["trx_sample"], ["source_file"],
                                 "source_file", marker, _metrics("trx_sample"))
    check_observed_lengths((staged[0].metrics or {}) if staged else {})
    return staged


def feed_upsert_counts(store: TableStore) -> DataFrame:
    """Per merged feed file: rows read, skipped, inserted and replaced, and the table's rows afterwards."""
    counts = store.read_published("trx_sample_counts")
    if counts is None:
        raise LookupError("no feed file has been merged yet")
    return counts


def nightly_refresh(spark: SparkSession, raw: RawSource, store: TableStore,
                    as_of: dt.date | None = None) -> DataFrame:
    """Rebuild the star, dim_customers, churn_clean and trx_sample; returns rows loaded per table."""
    return _result(spark, refresh_all(spark, raw, store, as_of))


def csv_extract_load(spark: SparkSession, extracts: CsvSource, store: TableStore, as_of: dt.date | None = None) -> DataFrame:
    """Load all eight tables from CSV extracts; returns rows, NULLs and characters of text per table.

    The totals leave out the load time.  They depend on the values alone, not on
    how an extract is cut into files or orders its columns.
    """
    staged = refresh_all(spark, extracts, store, as_of, totals=True)
    rows = [(s.name, s.rows, s.metrics["null_values"], s.metrics["text_characters"]) for s in staged]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, null_values bigint, text_characters bigint")


def refresh_all(spark: SparkSession, raw: RawSource, store: TableStore, as_of: dt.date | None = None,
                totals: bool = False) -> list[StagedTable]:
    """Stage, check and publish all eight tables.

    All eight tables are staged and checked first and then published in one
    manifest commit: a failed check publishes nothing, and a rerun after a
    stop starts over from the same inputs and yields the same tables.
    """
    loaded_at = _now()
    staged = stage_warehouse(spark, raw, store, loaded_at, totals)
    staged.append(stage_checked(store, "dim_customers", cust.dim_customers(raw.table("raw_customers"), as_of, loaded_at), totals))
    staged.append(stage_checked(store, "churn_clean", cust.churn_clean(raw.table("raw_churn"), loaded_at), totals))
    staged.append(stage_checked(store, "trx_sample", _feed_with_lineage(raw.table("raw_feed"), loaded_at), totals))
    store.publish(staged)
    return staged


# -- reports from stored tables ---------------------------------------------

#: Standing reports of a year, with the columns that hold each one's transactions and value (None: its rows).
YEARLY_REPORTS = {
    "daily_transactions": ("total_volume", "total_value"),
    "top_customers": ("transaction_frequency", "total_transaction_value"),
    "segment_distribution": ("total_transactions", "total_transaction_value"),
    "branch_performance": ("total_transactions", "total_transaction_value"),
    "channel_usage": ("total_volume", "total_value"),
    "digital_trend": ("total_transactions", "total_value"),
    "product_performance": ("total_transactions", "total_transaction_value"),
    "fraud_watchlist": (None, "amount"),
}


def yearly_reports(store: TableStore, year: int) -> dict[str, DataFrame]:
    """The standing reports over the stored fact rows booked in ``year``; only that year's months are read."""
    month = F.col(BOOKING_MONTH)
    facts = store.read("fact_transaction").where((month >= year * 100 + 1) & (month <= year * 100 + 12))
    customers, channels, calendar = store.read("dim_customers"), store.read("dim_channels"), store.read("dim_date")
    return {
        "daily_transactions": reports.daily_transactions(facts, calendar),
        "top_customers": reports.top_customers(facts, customers),
        "segment_distribution": reports.segment_distribution(facts, customers),
        "branch_performance": reports.branch_performance(facts, store.read("dim_branches")),
        "channel_usage": reports.channel_usage(facts, channels),
        "digital_trend": reports.digital_trend(facts, channels, calendar),
        "product_performance": reports.product_performance(facts, store.read("dim_accounts")),
        "fraud_watchlist": reports.fraud_watchlist_of_facts(facts, customers, channels),
    }


def archive_reports(store: TableStore, years: Sequence[int]) -> DataFrame:
    """Store each year's reports as tables ``<report>_<year>``; returns their rows, transactions and value.

    The warehouse has to be stored with its fact by month.  All reports are
    published together, and their totals are counted while they are written.
    """
    staged, totals = [], []
    for year in years:
        for name, df in yearly_reports(store, year).items():
            count, value = YEARLY_REPORTS[name]
            metrics = {"transactions": F.coalesce(F.sum(count) if count else F.count(F.lit(1)), F.lit(0)).cast("bigint"),
                       "total_value": F.sum(value).cast("decimal(38,2)")}
            staged.append(store.stage(f"{name}_{year}", df, metrics=metrics))
            totals.append((year, name, staged[-1].rows, staged[-1].metrics["transactions"], staged[-1].metrics["total_value"]))
    store.publish(staged)
    return store.spark.createDataFrame(totals, "year int, report_name string, rows_written bigint, transactions bigint, total_value decimal(38,2)")


# -- transaction deliveries -------------------------------------------------

def apply_deliveries(store: TableStore, deliveries: DataFrame) -> int:
    """Apply delivery files that are new to the stored transactions, and record the months that each restates.

    Every file becomes a change of its own, so the table can be read as it
    stood after any of them, and a run over many files writes what many runs
    over one would.  Rows and restated months are published together: after a
    stop nothing is half applied, and a rerun goes on with the files left.
    Returns how many files were applied.
    """
    done = store.merged_since_replaced("transactions", "d-")
    before = store.read("transactions") if done else None
    updates = restatements.delivered_versions(deliveries.where(~F.col("delivery_file").isin(sorted(done))))
    staged = store.stage_changes("transactions", updates, ["transaction_id"], ["delivery_file"], "delivery_file", "d-")
    if staged:
        applied = store.spark.read.option("recursiveFileLookup", "true").parquet(*[s.path for s in staged])
        restated = restatements.restated_months(applied, before, restated_months(store) if done else None)
        store.publish([*staged, store.stage("restated_months", restated)])
    return len(staged)


def restated_months(store: TableStore) -> DataFrame:
    """Every month that a delivery file restated, with its totals after the file and their change."""
    found = store.read_published("restated_months")
    if found is None:
        raise LookupError("no delivery has been applied yet")
    return found


# -- exports ---------------------------------------------------------------

def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                batch_size: int = 5000) -> dict[str, int]:
    """Empty each database table of the same name and insert every row; returns rows written per table.

    ``truncate`` keeps the table definition and only removes its rows; each
    partition inserts in batches inside its own transaction.
    """
    props = dict(properties or {})
    written = {}
    for name, df in tables.items():
        obs = Observation(f"jdbc_{name}_{uuid.uuid4().hex[:6]}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write
         .option("truncate", "true").option("batchsize", batch_size)
         .jdbc(url, name, mode="overwrite", properties=props))
        written[name] = int(obs.get["rows"])
    return written


CSV_OPTIONS = {
    "header": "true", "sep": ",", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(reports: dict[str, DataFrame], out_root: str, run_id: str | None = None) -> dict[str, int]:
    """Write each report as a CSV folder under ``out_root/<run_id>/<report>``; returns rows written.

    Every run writes to a new run folder, so an export never deletes earlier
    output; readers take the newest run.
    """
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S%f")
    written = {}
    for name, df in reports.items():
        obs = Observation(f"csv_{name}_{uuid.uuid4().hex[:6]}")
        out = df.select(*[F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType)
                          else F.col(f.name) for f in df.schema.fields])
        out.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**CSV_OPTIONS).csv(
            f"{out_root.rstrip('/')}/{run_id}/{name}")
        written[name] = int(obs.get["rows"])
    return written
