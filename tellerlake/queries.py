"""Ready-to-run queries: each takes a SparkSession and the root folder of the raw extracts.

These are the entry points a scheduler or a notebook calls.  Each builds a
``Warehouse`` over the raw root and returns the lazy result DataFrame;
nothing runs until the caller acts on it.  Default parameters are the
business rules' values (as-of date 2026-01-01 for ages and recency).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.graph import components_of
from tellerlake.plans import account_history, activity, analytics, history, jobs, reports, star, synthetic
from tellerlake.plans import feed as feedplan
from tellerlake.plans.feed import FEED_COLUMNS
from tellerlake.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tellerlake.sources.raw import RawSource
from tellerlake.sources.store import TableStore


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir, as_of=DEFAULT_AS_OF)


def daily_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and value of successful transactions per calendar day, in date order."""
    wh = _wh(spark, source_dir)
    return reports.daily_transactions(wh.transactions, wh.calendar)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k customers with the largest successful value (then count desc, id asc)."""
    wh = _wh(spark, source_dir)
    return reports.top_customers(wh.transactions, wh.customers)


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: all its customers, idle ones included, with their successful count and value."""
    wh = _wh(spark, source_dir)
    return reports.segment_distribution(wh.transactions, wh.customers)


def branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful count and value per region and branch name (names compared as exact text)."""
    wh = _wh(spark, source_dir)
    return reports.branch_performance(wh.transactions, wh.branches)


def channel_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful count and value per channel, busiest first."""
    wh = _wh(spark, source_dir)
    return reports.channel_usage(wh.transactions, wh.channels)


def digital_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful count and value per month, digital versus physical."""
    wh = _wh(spark, source_dir)
    return reports.digital_trend(wh.transactions, wh.channels, wh.calendar)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account product: successful count and value, and the per-transaction mean closing balance."""
    wh = _wh(spark, source_dir)
    return reports.product_performance(wh.transactions, wh.accounts)


def fraud_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud-labelled rows and failed rows above ``threshold``, with customer name and channel."""
    wh = _wh(spark, source_dir)
    return reports.fraud_watchlist(wh.transactions, wh.labels, wh.customers, wh.channels)


def period_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful count and value per day, per ISO week (starting Monday) and per month, in one result."""
    wh = _wh(spark, source_dir)
    return reports.period_transactions(wh.transactions, wh.calendar)


# -- analyses ----------------------------------------------------------------


def customer_360_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer: accounts held, successful activity and its date range, fraud-labelled rows."""
    wh = _wh(spark, source_dir)
    return analytics.customer_360_profile(wh.transactions, wh.fraud_facts, wh.customers, wh.raw.table("raw_accounts"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-to-5 scores by position among customers."""
    wh = _wh(spark, source_dir)
    return analytics.customer_rfm(wh.transactions, wh.customers, DEFAULT_AS_OF)


def branch_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per branch: home customers, accounts, successful count and value, fraud-labelled rows."""
    wh = _wh(spark, source_dir)
    return analytics.branch_scorecard(wh.transactions, wh.fraud_facts, wh.branches, wh.customers,
                                      wh.raw.table("raw_accounts"))


def monthly_branch_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly successful value per branch, rolled up to region, to all branches, and a grand total."""
    wh = _wh(spark, source_dir)
    return analytics.monthly_branch_rollup(wh.transactions, wh.branches, wh.calendar)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly successful value with the preceding calendar month's value and the change in percent."""
    wh = _wh(spark, source_dir)
    return analytics.month_over_month_growth(wh.transactions, wh.calendar)


def cumulative_daily_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily successful value with the running year-to-date total (window per year over daily rows)."""
    wh = _wh(spark, source_dir)
    return analytics.cumulative_daily_value(wh.transactions, wh.calendar)


def net_flow_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inflow, outflow and net flow of successful transactions per account currency."""
    wh = _wh(spark, source_dir)
    return analytics.net_flow_by_month(wh.transactions, wh.accounts, wh.calendar)


def hourly_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful count and value per ISO weekday and hour of the event time."""
    return analytics.hourly_weekday_profile(_wh(spark, source_dir).transactions)


def holiday_weekend_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful activity per calendar day on weekdays, weekends and holidays."""
    wh = _wh(spark, source_dir)
    return analytics.holiday_weekend_effect(wh.transactions, wh.calendar)


def top_customers_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k customers with the largest successful value at each branch (as recorded on the row)."""
    return analytics.top_customers_per_branch(_wh(spark, source_dir).transactions)


def digital_adoption_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly share of successful transactions through digital channels, per customer segment."""
    wh = _wh(spark, source_dir)
    return analytics.digital_adoption_by_segment(wh.transactions, wh.customers, wh.channels)


def value_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful value per account currency and type; currencies are never converted."""
    wh = _wh(spark, source_dir)
    return analytics.value_by_currency(wh.transactions, wh.accounts)


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per day from mergeable HLL sketches."""
    wh = _wh(spark, source_dir)
    return analytics.approx_daily_distinct_customers(wh.transactions, wh.calendar)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of successful amounts per type (rank error <= n/accuracy)."""
    return analytics.approx_amount_quantiles(_wh(spark, source_dir).transactions)


def approx_feed_distinct_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct devices per monthly feed file, over every raw row."""
    return analytics.approx_feed_distinct_devices(_wh(spark, source_dir).raw.table("raw_feed"))


def latest_account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's closing balance after its latest successful transaction."""
    wh = _wh(spark, source_dir)
    return analytics.latest_account_balance(wh.transactions, wh.accounts)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with a successful transaction per calendar month."""
    wh = _wh(spark, source_dir)
    return analytics.monthly_active_customers(wh.transactions, wh.calendar)


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days without any successful transaction booked."""
    wh = _wh(spark, source_dir)
    return analytics.calendar_gaps(wh.transactions, wh.calendar)


def fraud_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fraud type: fraud-labelled rows, their value, mean and highest score."""
    return analytics.fraud_type_summary(_wh(spark, source_dir).fraud_facts)


def fraud_rate_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of successful transactions labelled as fraud, per channel."""
    wh = _wh(spark, source_dir)
    return analytics.fraud_rate_by_channel_month(wh.transactions, wh.fraud_facts, wh.channels, wh.calendar)


def velocity_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with at least ``threshold`` successful transactions in one fixed ten-minute window."""
    return analytics.velocity_bursts(_wh(spark, source_dir).transactions)


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful rows more than ``sigmas`` population standard deviations above their account's mean."""
    return analytics.amount_outliers(_wh(spark, source_dir).transactions)


def pending_transaction_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """PENDING transactions with their age in days and an age band."""
    return analytics.pending_transaction_aging(_wh(spark, source_dir).transactions, DEFAULT_AS_OF)


def dormant_account_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """ACTIVE accounts whose last successful transaction is over ``idle_days`` before ``as_of``, or absent."""
    wh = _wh(spark, source_dir)
    return analytics.dormant_account_detection(wh.transactions, wh.raw.table("raw_accounts"), DEFAULT_AS_OF)


def failed_rate_by_channel_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily failed and pending rates per channel over all statuses, unknown channels included."""
    return analytics.failed_rate_by_channel_day(_wh(spark, source_dir).transactions)


def inactive_account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts not ACTIVE that still carry transactions, and how many fall after the close date."""
    wh = _wh(spark, source_dir)
    return analytics.inactive_account_activity(wh.transactions, wh.accounts)


def median_balance_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median closing balance of successful transactions per product, computed without one-task groups."""
    wh = _wh(spark, source_dir)
    return analytics.median_balance_by_product(wh.transactions, wh.accounts)


def interest_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interest-rate range and mean per product and currency, over all accounts."""
    return analytics.interest_rate_by_product(_wh(spark, source_dir).accounts)


def account_opening_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts opened and closed per month and account type."""
    return analytics.account_opening_trend(_wh(spark, source_dir).accounts)


def customers_without_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the dimension that own no account."""
    wh = _wh(spark, source_dir)
    return analytics.customers_without_accounts(wh.customers, wh.raw.table("raw_accounts"))


def customer_profile_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counts, active customers and mean credit score over all subsets of three bands."""
    return analytics.customer_profile_cube(_wh(spark, source_dir).customers)


def product_mix_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, distinct owners and active accounts per customer segment and product."""
    wh = _wh(spark, source_dir)
    return analytics.product_mix_by_segment(wh.raw.table("raw_accounts"), wh.customers)


def churn_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate along five dimensions, in one long result (dimension, value)."""
    return analytics.churn_rate_by_segment(_wh(spark, source_dir).churn)


def feed_channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded feed rows per channel and transaction type: count, amount total and mean, mean duration."""
    return analytics.feed_channel_summary(_wh(spark, source_dir).feed)


def feed_merchant_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k merchants with the largest loaded amount (ties by merchant id), ranked from 1."""
    return analytics.feed_merchant_top(_wh(spark, source_dir).feed)


def feed_occupation_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded feed activity per customer occupation and age group."""
    return analytics.feed_occupation_age_profile(_wh(spark, source_dir).feed)


def feed_suspicious_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded feed transactions preceded by more than ``threshold`` login attempts."""
    return analytics.feed_suspicious_logins(_wh(spark, source_dir).feed)


def feed_shared_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices used by several feed accounts, with their accounts and transactions."""
    return analytics.feed_shared_devices(_wh(spark, source_dir).feed)


def feed_parse_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lenient column: raw values present (not NULL, not empty) and those that parsed to NULL."""
    return feedplan.feed_parse_quality(RawSource(spark, source_dir).table("raw_feed"))


def feed_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the replace load drops: NULL ids ('null_key') and later repeats of an id ('duplicate')."""
    return feedplan.feed_rejected_rows(RawSource(spark, source_dir).table("raw_feed"))


def feed_load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the replace load: read, duplicates removed, NULL-id rows removed, loaded."""
    return feedplan.feed_load_metrics(RawSource(spark, source_dir).table("raw_feed"))


# -- audits ------------------------------------------------------------------


# -- models ------------------------------------------------------------------


def fraud_training_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction's fraud label with its account's behaviour as known just before it."""
    return account_history.fraud_training_features(_wh(spark, source_dir).facts)


# -- graphs ------------------------------------------------------------------

def customer_household_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households: customers linked directly or through chains by a shared phone or e-mail (two or more)."""
    comp = components_of(_wh(spark, source_dir).customers, "customer_id", ["phone", "email"], 2)
    return comp.select(F.col("node").alias("customer_id"), F.col("component").alias("household_id"),
                       F.col("size").alias("household_size"))


def feed_device_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rings: feed accounts linked directly or through chains by a shared device or IP address (three or more)."""
    raw_feed = _wh(spark, source_dir).raw.table("raw_feed")
    comp = components_of(raw_feed, "AccountID", ["DeviceID", "IPAddress"], 3)
    return comp.select(F.col("node").alias("account_id"), F.col("component").alias("ring_id"),
                       F.col("size").alias("ring_size"))


# -- table builds and loads ----------------------------------------------------

def fresh_store(spark: SparkSession, label: str) -> TableStore:
    """A new, empty table store for one run, under the session's warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return TableStore(spark, f"{root}/tellerlake/{label}-{uuid.uuid4().hex[:12]}")


def _build_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stage one warehouse table in a fresh store, check it, publish it and read it back."""
    raw = RawSource(spark, source_dir)
    store = fresh_store(spark, name)
    df = jobs.build_warehouse_tables(spark, raw)[name]
    store.publish([jobs.stage_checked(store, name, df)])
    return store.read(name)


def dim_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish dim_channels; returns the published table."""
    return _build_one(spark, source_dir, "dim_channels")


def dim_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish dim_branches; returns the published table."""
    return _build_one(spark, source_dir, "dim_branches")


def dim_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish dim_accounts; returns the published table."""
    return _build_one(spark, source_dir, "dim_accounts")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish the 2023-2025 calendar dimension; returns the published table."""
    return _build_one(spark, source_dir, "dim_date")


def fact_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check (key after the label join, text limits) and publish the fact; returns it."""
    return _build_one(spark, source_dir, "fact_transaction")


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish the five star tables together; returns rows loaded per table."""
    return jobs.warehouse_load(spark, RawSource(spark, source_dir), fresh_store(spark, "warehouse"))


def customer_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish dim_customers."""
    store = fresh_store(spark, "customers")
    jobs.customer_dimension_load(spark, RawSource(spark, source_dir), store, as_of=DEFAULT_AS_OF)
    return store.read("dim_customers")


def churn_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish churn_clean."""
    store = fresh_store(spark, "churn")
    jobs.churn_load(spark, RawSource(spark, source_dir), store)
    return store.read("churn_clean")


def feed_replace_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace trx_sample with the whole feed; returns rows read and rows loaded."""
    store = fresh_store(spark, "feed")
    jobs.feed_replace_load(spark, RawSource(spark, source_dir), store)
    return store.read("trx_sample").select(*FEED_COLUMNS)


def feed_upsert_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into trx_sample file by file, in delivery order; later deliveries win."""
    store = fresh_store(spark, "feed-upsert")
    jobs.feed_upsert_load(spark, RawSource(spark, source_dir), store)
    return store.read("trx_sample").select(*FEED_COLUMNS)


def feed_upsert_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each feed file did to trx_sample in the upsert load: rows read, skipped, inserted and replaced."""
    store = fresh_store(spark, "feed-counts")
    jobs.feed_upsert_load(spark, RawSource(spark, source_dir), store)
    return jobs.feed_upsert_counts(store)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star, dim_customers, churn_clean and trx_sample; returns rows loaded per table."""
    return jobs.nightly_refresh(spark, RawSource(spark, source_dir), fresh_store(spark, "nightly"),
                                as_of=DEFAULT_AS_OF)


def month_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all transaction deliveries to a stored table; returns every month that a delivery restated."""
    store = fresh_store(spark, "deliveries")
    jobs.apply_deliveries(store, spark.read.parquet(RawSource(spark, source_dir).path("raw_deliveries")))
    return jobs.restated_months(store)


def yearly_report_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star, then archive the standing reports of each business year from the stored tables."""
    raw, store = RawSource(spark, source_dir), fresh_store(spark, "archive")
    jobs.warehouse_load(spark, raw, store, by_month=True)
    jobs.customer_dimension_load(spark, raw, store, as_of=DEFAULT_AS_OF)
    return jobs.archive_reports(store, [2023, 2024, 2025])


def monthly_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's monthly statement: opening and closing balance, money in and out."""
    wh = _wh(spark, source_dir)
    return analytics.monthly_account_statements(wh.transactions, wh.accounts)


def active_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each day's active customers, then count them for weeks, months, years and every 30-day span."""
    store = fresh_store(spark, "active-days")
    activity.store_days(store, _wh(spark, source_dir).transactions)
    return activity.active_customers_by_period(spark, store)


def monthly_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily balance of each account and the interest it earns, month by month."""
    wh = _wh(spark, source_dir)
    return analytics.monthly_interest(wh.transactions, wh.accounts)


def channel_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How customers move between physical and digital channels from one quarter to the next."""
    wh = _wh(spark, source_dir)
    return analytics.channel_migration(wh.transactions, wh.customers, wh.channels)


def customer_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of each customer's master data; returns the history."""
    store = fresh_store(spark, "history")
    history.load_history(store, RawSource(spark, source_dir).table("raw_customers"))
    return history.customer_history(store)


def synthetic_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Made-up transactions for the active accounts, 20 for each on average."""
    return synthetic.synthetic_transactions(RawSource(spark, source_dir).table("raw_accounts"))


def fraud_label_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reproducible share of successful transactions sent to fraud review, with code and event time."""
    return star.fraud_label_sample(RawSource(spark, source_dir).table("raw_transactions"))


REPORTS = ["daily_transactions", "top_customers", "segment_distribution", "branch_performance", "channel_usage",
           "digital_trend", "product_performance", "fraud_watchlist", "period_transactions"]


def report_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every standing report written as a CSV folder; returns rows written per report."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    frames = {name: globals()[name](spark, source_dir) for name in REPORTS}
    written = jobs.export_csv(frames, f"{root}/tellerlake/exports")
    return spark.createDataFrame(list(written.items()), "report_name string, rows_written bigint")


def warehouse_jdbc_export(spark: SparkSession, source_dir: str,
                          url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Copy the six star tables into a JDBC database; returns the rows each database table holds afterwards.

    Without a URL the copy goes to an in-process Derby database held in
    memory, which opens no port.
    """
    if url is None:
        url = f"jdbc:derby:memory:tellerlake_{uuid.uuid4().hex[:8]};create=true"
    wh = _wh(spark, source_dir)
    tables = {
        "dim_channels": wh.channels, "dim_branches": wh.branches, "dim_accounts": wh.accounts,
        "dim_date": wh.calendar, "dim_customers": wh.customers, "fact_transaction": wh.fact_table,
    }
    written = jobs.export_jdbc(tables, url, properties)
    counts = [(name, spark.read.jdbc(url, name, properties=properties or {}).count()) for name in written]
    for name, n in counts:
        if n != written[name]:
            raise RuntimeError(f"{name}: wrote {written[name]} rows but the database holds {n}")
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")
