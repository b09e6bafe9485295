"""Analyses of the warehouse beyond the standing reports.

The same rules as the reports apply: aggregate the fact on the join key
first, broadcast only the calendar (bounded by its span) and size-checked
reference tables, keep every window partitioned by a bounded key or applied to
an already aggregated result, and never send a whole group to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions import INFLOW_TYPES, OUTFLOW_TYPES, age_group, iso_day_of_week, pending_age_band
from tellerlake.operators.joins import salted_join
from tellerlake.operators.ranking import exact_median, value_positions
from tellerlake.plans.star import CALENDAR_END, CALENDAR_START, small_dimension, sorted_bounded, successful

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _days_to(as_of: dt.date, c: str):
    return F.datediff(F.lit(as_of), F.col(c)).cast("int")


# -- customers -------------------------------------------------------------

def customer_360_profile(transactions: DataFrame, fraud_facts: DataFrame, customers: DataFrame,
                         accounts: DataFrame) -> DataFrame:
    """One row per customer: accounts held, successful activity and its date range, fraud-labelled rows."""
    per_customer = successful(transactions).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("success_transactions"),
        F.sum("amount").alias("success_value"),
        F.min("transaction_date").alias("first_success_date"),
        F.max("transaction_date").alias("last_success_date"))
    per_fraud = fraud_facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("fraud_transactions"))
    per_owner = accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_accounts"))
    joined = (customers.select("customer_id", "full_name", "segment")
              .join(per_owner, "customer_id", "left")
              .join(per_customer, "customer_id", "left")
              .join(per_fraud, "customer_id", "left"))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "customer_id", "full_name", "segment",
        F.coalesce("accounts", zero).cast("bigint").alias("accounts"),
        F.coalesce("active_accounts", zero).cast("bigint").alias("active_accounts"),
        F.coalesce("success_transactions", zero).cast("bigint").alias("success_transactions"),
        F.col("success_value").cast("decimal(28,2)").alias("success_value"),
        "first_success_date", "last_success_date",
        F.coalesce("fraud_transactions", zero).cast("bigint").alias("fraud_transactions"))


def customer_rfm(facts: DataFrame, customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-to-5 scores by position among customers.

    Score = 1 + floor(5 * c / n), capped at 5, where c counts customers
    strictly better placed.  Positions come from ``value_positions``, which
    range-partitions the values instead of ordering all customers in one task.
    """
    rfm = successful(facts).groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("decimal(28,2)").alias("monetary"),
    ).join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", _days_to(as_of, "_last").alias("recency_days"), "frequency", "monetary")

    # One long table (customer, metric, value) ranked in a single range-partitioned pass.
    metrics = [("recency_days", True), ("frequency", False), ("monetary", False)]
    long = rfm.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,2)").alias("value")) for m, _ in metrics
    ])).alias("p")).select("customer_id", "p.metric", "p.value")
    pos = value_positions(long, ["metric"], "value")
    # c: customers strictly smaller (frequency, monetary) or strictly larger (recency).
    larger = F.col("group_rows") - F.col("less") - F.col("mult")
    c = F.when(F.col("metric") == "recency_days", larger).otherwise(F.col("less"))
    scored = long.join(pos.select("metric", "value", c.alias("_c"), "group_rows"), ["metric", "value"])
    score = F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * F.col("_c") / F.col("group_rows"))).cast("int")
    wide = scored.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("metric") == m, score)).alias(f"_{m}") for m, _ in metrics])
    return rfm.join(wide, "customer_id").select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("_recency_days").alias("r_score"), F.col("_frequency").alias("f_score"),
        F.col("_monetary").alias("m_score"))


def customers_without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers of the dimension that own no account."""
    return (customers.join(accounts.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "full_name", "segment", "registration_date"))


def customer_profile_cube(customers: DataFrame) -> DataFrame:
    """Customer counts, active customers and mean credit score over all subsets of three bands.

    Customers are first reduced to one row per band combination, so the cube
    expands a few dozen rows rather than every customer.
    """
    keys = ["segment", "salary_segment", "credit_score_segment"]
    base = customers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_active")).alias("active"),
        F.sum("credit_score").alias("score_sum"), F.count("credit_score").alias("score_n"))
    cube = base.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").cast("bigint").alias("customers"),
        F.sum("active").cast("bigint").alias("active_customers"),
        (F.sum("score_sum").cast("double") / F.sum("score_n")).alias("avg_credit_score"))
    return cube.select("grouping_id", *keys, "customers", "active_customers", "avg_credit_score")


def product_mix_by_segment(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts, distinct owners and active accounts per customer segment and product."""
    joined = accounts.select("customer_id", "account_type", "product_name", "status").join(
        customers.select("customer_id", "segment"), "customer_id")
    return joined.groupBy("segment", "account_type", "product_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_accounts"))


def digital_adoption_by_segment(facts: DataFrame, customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Yearly share of successful transactions through digital channels, per customer segment."""
    per_key = (successful(facts)
               .groupBy("customer_id", "channel_id", F.year("transaction_date").alias("year"))
               .agg(F.count(F.lit(1)).alias("n")))
    joined = (per_key.join(small_dimension(channels.select("channel_id", "is_digital")), "channel_id")
              .join(customers.select("customer_id", "segment"), "customer_id"))
    out = joined.groupBy("segment", "year").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum(F.when(F.col("is_digital"), F.col("n")).otherwise(0)).cast("bigint").alias("digital_transactions"))
    return out.withColumn("digital_share", F.col("digital_transactions") / F.col("transactions"))


# -- time ------------------------------------------------------------------

def _daily(facts: DataFrame, calendar: DataFrame, *cal_cols: str) -> DataFrame:
    per_day = successful(facts).groupBy("date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    return per_day.join(F.broadcast(calendar.select("date_id", *cal_cols)), "date_id")


def month_over_month_growth(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly successful value with the preceding calendar month's value and the change in percent."""
    monthly = (_daily(facts, calendar, "year", "month").groupBy("year", "month")
               .agg(F.sum("v").cast("decimal(28,2)").alias("total_value"))
               .withColumn("_m", F.col("year") * 12 + F.col("month") - 1))
    prev = monthly.select((F.col("_m") + 1).alias("_m"), F.col("total_value").alias("previous_value"))
    out = monthly.join(prev, "_m", "left")
    pct = F.when(F.col("previous_value") != 0,
                 (F.col("total_value") - F.col("previous_value")).cast("double")
                 / F.col("previous_value").cast("double") * 100)
    return sorted_bounded(out.select("year", "month", "total_value", "previous_value", pct.alias("change_pct")),
                          "year", "month")


def cumulative_daily_value(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily successful value with the running year-to-date total (window per year over daily rows)."""
    daily = _daily(facts, calendar, "full_date", "year").select(
        "full_date", "year", F.col("v").cast("decimal(28,2)").alias("day_value"))
    ytd = Window.partitionBy("year").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return sorted_bounded(daily.select("full_date", "day_value", F.sum("day_value").over(ytd).alias("year_to_date_value")),
                          "full_date")


def net_flow_by_month(facts: DataFrame, accounts: DataFrame, calendar: DataFrame,
                      inflows: list[str] = INFLOW_TYPES) -> DataFrame:
    """Monthly inflow, outflow and net flow of successful transactions per account currency."""
    inflow = F.col("transaction_type").isin(inflows)
    per_key = successful(facts).groupBy("account_id", "date_id").agg(
        F.sum(F.when(inflow, F.col("amount"))).alias("i"),
        F.sum(F.when(~inflow, F.col("amount"))).alias("o"))
    joined = (per_key.join(F.broadcast(calendar.select("date_id", "year", "month")), "date_id")
              .join(accounts.select("account_id", "currency"), "account_id"))
    zero = F.lit(0).cast("decimal(28,2)")
    out = joined.groupBy("year", "month", "currency").agg(
        F.coalesce(F.sum("i").cast("decimal(28,2)"), zero).alias("inflow"),
        F.coalesce(F.sum("o").cast("decimal(28,2)"), zero).alias("outflow"))
    return sorted_bounded(out.withColumn("net_flow", F.col("inflow") - F.col("outflow")), "year", "month", "currency")


def hourly_weekday_profile(facts: DataFrame) -> DataFrame:
    """Successful count and value per ISO weekday and hour of the event time."""
    ts = F.col("transaction_at")
    return (successful(facts)
            .groupBy(iso_day_of_week(ts).alias("day_of_week"), F.hour(ts).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_value")))


def holiday_weekend_effect(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Successful activity per calendar day on weekdays, weekends and holidays."""
    per_day = successful(facts).groupBy("date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    cal = calendar.select("date_id", "is_weekend", "is_holiday")
    joined = F.broadcast(cal).join(per_day, "date_id", "left")
    out = joined.groupBy("is_weekend", "is_holiday").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("v").cast("decimal(28,2)").alias("total_value"))
    return out.withColumn("avg_transactions_per_day", F.col("transactions") / F.col("days"))


def calendar_gaps(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days without any successful transaction booked."""
    busy = successful(facts).select("date_id").distinct()
    return sorted_bounded(calendar.join(busy, "date_id", "left_anti")
                          .select("full_date", "day_name", "is_weekend", "is_holiday"), "full_date")


def monthly_branch_rollup(facts: DataFrame, branches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly successful value per branch, rolled up to region, to all branches, and a grand total."""
    per_key = successful(facts).groupBy("branch_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    joined = (per_key.join(small_dimension(branches.select("branch_id", "region", "branch_name")), "branch_id")
              .join(F.broadcast(calendar.select("date_id", "full_date")), "date_id")
              .withColumn("month_start", F.trunc("full_date", "month")))
    base = joined.groupBy("region", "branch_name", "month_start").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    r, b, m = F.col("region"), F.col("branch_name"), F.col("month_start")
    levels = F.explode(F.array(
        F.struct(F.lit(0).alias("level"), r.alias("region"), b.alias("branch_name"), m.alias("month_start")),
        F.struct(F.lit(1).alias("level"), r.alias("region"), null_s.alias("branch_name"), m.alias("month_start")),
        F.struct(F.lit(2).alias("level"), null_s.alias("region"), null_s.alias("branch_name"), m.alias("month_start")),
        F.struct(F.lit(3).alias("level"), null_s.alias("region"), null_s.alias("branch_name"), null_d.alias("month_start")),
    ))
    return (base.select(levels.alias("k"), "n", "v")
            .groupBy("k.level", "k.region", "k.branch_name", "k.month_start")
            .agg(F.sum("n").cast("bigint").alias("total_transactions"),
                 F.sum("v").cast("decimal(28,2)").alias("total_value"))
            .select(F.col("level").cast("int"), "region", "branch_name", "month_start",
                    "total_transactions", "total_value"))


def distinct_estimate(col: str, lg_k: int = 14):
    """Estimated distinct non-NULL values: a DataSketches HLL sketch, merged map-side, then estimated.

    Small sets stay in the sketch's exact list mode; large ones have a
    relative standard error of about 0.8% at lg_k 14 with an 8 KB sketch.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_daily_distinct_customers(facts: DataFrame, calendar: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per day from mergeable HLL sketches."""
    per_day = successful(facts).groupBy("date_id").agg(distinct_estimate("customer_id", lg_k).alias("n"))
    return (per_day.join(F.broadcast(calendar.select("date_id", "full_date")), "date_id")
            .select("full_date", F.col("n").cast("double").alias("distinct_customers")))


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of successful amounts per type (rank error <= n/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (successful(facts).groupBy("transaction_type").agg(q.alias("q"))
            .select("transaction_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# -- accounts and products -------------------------------------------------

def value_by_currency(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Successful value per account currency and type; currencies are never converted."""
    per_account = successful(facts).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    joined = per_account.join(accounts.select("account_id", "currency", "account_type"), "account_id")
    return joined.groupBy("currency", "account_type").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("v").cast("decimal(28,2)").alias("total_value"),
        F.count(F.lit(1)).alias("accounts"))


def median_balance_by_product(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Exact median closing balance of successful transactions per product, computed without one-task groups."""
    rows = successful(facts).select("account_id", "balance_after").join(
        accounts.select("account_id", "account_type", "product_name"), "account_id")
    counts = rows.groupBy("account_type", "product_name").agg(F.count(F.lit(1)).alias("transactions"))
    med = exact_median(rows, ["account_type", "product_name"], "balance_after")
    return (counts.join(med, ["account_type", "product_name"], "left")
            .select("account_type", "product_name", "transactions",
                    F.col("median").alias("median_balance")))


def interest_rate_by_product(accounts: DataFrame) -> DataFrame:
    """Interest-rate range and mean per product and currency, over all accounts."""
    return accounts.groupBy("account_type", "product_name", "currency").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("interest_rate").alias("rated_accounts"),
        F.min("interest_rate").alias("min_rate"),
        F.max("interest_rate").alias("max_rate"),
        F.avg("interest_rate").cast("decimal(22,6)").alias("avg_rate"))


def account_opening_trend(accounts: DataFrame) -> DataFrame:
    """Accounts opened and closed per month and account type."""
    events = accounts.select("account_type", F.explode(F.array(
        F.struct(F.col("open_date").alias("d"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("close_date").alias("d"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("e")).where(F.col("e.d").isNotNull())
    return (events.groupBy(F.year("e.d").alias("year"), F.month("e.d").alias("month"), "account_type")
            .agg(F.sum("e.opened").cast("bigint").alias("opened"), F.sum("e.closed").cast("bigint").alias("closed")))


def dormant_account_detection(facts: DataFrame, accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                              idle_days: int = 180) -> DataFrame:
    """ACTIVE accounts whose last successful transaction is over ``idle_days`` before ``as_of``, or absent."""
    last = successful(facts).groupBy("account_id").agg(F.max("transaction_date").alias("last_success_date"))
    active = accounts.where(F.col("status") == "ACTIVE").select("account_id", "customer_id")
    joined = active.join(last, "account_id", "left").withColumn("days_idle", _days_to(as_of, "last_success_date"))
    return joined.where(F.col("last_success_date").isNull() | (F.col("days_idle") > idle_days)).select(
        "account_id", "customer_id", "last_success_date", "days_idle")


def inactive_account_activity(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts not ACTIVE that still carry transactions, and how many fall after the close date."""
    inactive = accounts.where(F.col("status") != "ACTIVE").select("account_id", "status", "close_date")
    per_day = transactions.groupBy("account_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    joined = per_day.join(inactive, "account_id")
    after = F.when(F.col("transaction_date") > F.col("close_date"), F.col("n")).otherwise(0)
    return joined.groupBy("account_id", "status", "close_date").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum(after).cast("bigint").alias("transactions_after_close"))


# -- risk ------------------------------------------------------------------

def fraud_type_summary(fraud_facts: DataFrame) -> DataFrame:
    """Per fraud type: fraud-labelled rows, their value, mean and highest score."""
    return fraud_facts.groupBy("fraud_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.avg("fraud_score").cast("decimal(22,8)").alias("avg_score"),
        F.max("fraud_score").alias("max_score"))


def fraud_rate_by_channel_month(transactions: DataFrame, fraud_facts: DataFrame, channels: DataFrame,
                                calendar: DataFrame) -> DataFrame:
    """Monthly share of successful transactions labelled as fraud, per channel."""
    keys = ["channel_id", "date_id"]
    per_key = successful(transactions).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    per_fraud = successful(fraud_facts).groupBy(*keys).agg(F.count(F.lit(1)).alias("f"))
    per_key = per_key.join(per_fraud, keys, "left").fillna(0, ["f"])
    joined = (per_key.join(small_dimension(channels.select("channel_id", "channel_name")), "channel_id")
              .join(F.broadcast(calendar.select("date_id", "year", "month")), "date_id"))
    out = joined.groupBy("channel_name", "year", "month").agg(
        F.sum("n").cast("bigint").alias("transactions"), F.sum("f").cast("bigint").alias("fraud_transactions"))
    return out.withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions"))


def velocity_bursts(facts: DataFrame, threshold: int = 5, minutes: int = 10) -> DataFrame:
    """Accounts with at least ``threshold`` successful transactions in one fixed ten-minute window."""
    ts = F.col("transaction_at")
    start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                 F.minute(ts) - F.minute(ts) % minutes, F.lit(0))
    return (successful(facts).groupBy("account_id", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_value"))
            .where(F.col("transactions") >= threshold))


def amount_outliers(facts: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Successful rows more than ``sigmas`` population standard deviations above their account's mean."""
    ok = successful(facts).select("transaction_id", "account_id", "amount")
    stats = ok.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("amount").cast("double")).alias("account_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("account_stddev")).where(F.col("_n") >= min_rows)
    joined = salted_join(ok, stats, "account_id", "transaction_id")
    return joined.where(F.col("amount").cast("double") > F.col("account_mean") + sigmas * F.col("account_stddev")
                        ).select("transaction_id", "account_id", "amount", "account_mean", "account_stddev")


def pending_transaction_aging(facts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """PENDING transactions with their age in days and an age band."""
    age = _days_to(as_of, "transaction_date")
    return facts.where(F.col("status") == "PENDING").select(
        "transaction_id", "account_id", "transaction_date", age.alias("age_days"),
        pending_age_band(age).alias("age_band"))


def failed_rate_by_channel_day(facts: DataFrame) -> DataFrame:
    """Daily failed and pending rates per channel over all statuses, unknown channels included."""
    out = facts.groupBy("transaction_date", "channel_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "PENDING").alias("pending"))
    return out.withColumn("failed_rate", F.col("failed") / F.col("transactions"))


def top_customers_per_branch(facts: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the largest successful value at each branch (as recorded on the row).

    The row-number filter lets Spark insert a partial top-k per map task
    before the shuffle, so a busy branch ships only k candidates per task.
    """
    per_pair = successful(facts).groupBy("branch_id", "customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_value"))
    w = Window.partitionBy("branch_id").orderBy(
        F.col("total_value").desc_nulls_last(), F.col("transactions").desc(), F.col("customer_id").asc())
    return (per_pair.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("branch_id", F.col("rank").cast("int"), "customer_id", "transactions", "total_value"))


# -- churn -----------------------------------------------------------------

def churn_rate_by_segment(churn: DataFrame) -> DataFrame:
    """Churn rate along five dimensions, in one long result (dimension, value)."""
    dims = ["geography", "age_group", "balance_segment", "credit_score_segment", "num_of_products"]
    per_combo = churn.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("exited")).alias("e"), F.count("exited").alias("k"))
    stacked = per_combo.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("d"),
        "n", "e", "k")
    out = stacked.groupBy("d.dimension", "d.value").agg(
        F.sum("n").cast("bigint").alias("customers"), F.sum("e").cast("bigint").alias("exited_customers"),
        F.sum("k").alias("_known"))
    rate = F.when(F.col("_known") > 0, F.col("exited_customers") / F.col("_known"))
    return out.select("dimension", "value", "customers", "exited_customers", rate.alias("churn_rate"))


# -- feed ------------------------------------------------------------------

def feed_channel_summary(feed: DataFrame) -> DataFrame:
    """Loaded feed rows per channel and transaction type: count, amount total and mean, mean duration."""
    return feed.groupBy("channel", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").cast("decimal(28,2)").alias("total_amount"),
        F.avg("transaction_amount").cast("decimal(22,6)").alias("avg_amount"),
        F.avg(F.col("transaction_duration").cast("double")).alias("avg_duration"))


def feed_merchant_top(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k merchants with the largest loaded amount (ties by merchant id), ranked from 1."""
    per_merchant = feed.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
    top = per_merchant.orderBy(F.col("total_amount").desc(), F.col("merchant_id").asc()).limit(k)
    # The window runs over at most k rows left by the limit.
    w = Window.orderBy(F.col("total_amount").desc(), F.col("merchant_id").asc())
    return top.select("merchant_id", F.row_number().over(w).cast("int").alias("rank"),
                      "transactions", "total_amount")


def feed_occupation_age_profile(feed: DataFrame) -> DataFrame:
    """Loaded feed activity per customer occupation and age group."""
    return feed.groupBy("customer_occupation", age_group("customer_age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("transaction_amount").cast("decimal(22,6)").alias("avg_amount"),
        F.avg(F.col("login_attempts").cast("double")).alias("avg_login_attempts"))


def feed_suspicious_logins(feed: DataFrame, threshold: int = 3) -> DataFrame:
    """Loaded feed transactions preceded by more than ``threshold`` login attempts."""
    return feed.where(F.col("login_attempts") > threshold).select(
        "transaction_id", "account_id", "login_attempts", "transaction_amount", "transaction_date", "device_id")


def feed_shared_devices(feed: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Devices used by several feed accounts, with their accounts and transactions."""
    rows = feed.where(F.col("account_id").isNotNull() & F.col("device_id").isNotNull())
    per_pair = rows.groupBy("device_id", "account_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy("device_id").agg(F.count(F.lit(1)).alias("accounts"),
                                            F.sum("n").cast("bigint").alias("transactions"))
    return out.where(F.col("accounts") >= min_accounts)


def approx_feed_distinct_devices(raw_feed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices per monthly feed file, over every raw row."""
    return raw_feed.groupBy("source_file").agg(
        distinct_estimate("DeviceID", lg_k).cast("double").alias("distinct_devices"))


def branch_scorecard(transactions: DataFrame, fraud_facts: DataFrame, branches: DataFrame, customers: DataFrame,
                     accounts: DataFrame) -> DataFrame:
    """One row per branch: home customers, accounts, successful count and value, fraud-labelled rows."""
    per_branch = successful(transactions).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("success_transactions"),
        F.sum("amount").cast("decimal(28,2)").alias("success_value"))
    per_fraud = fraud_facts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("fraud_transactions"))
    homes = customers.groupBy("branch_id").agg(F.count(F.lit(1)).alias("home_customers"))
    held = accounts.groupBy("branch_id").agg(F.count(F.lit(1)).alias("accounts"))
    joined = (branches.select("branch_id", "branch_name", "region")
              .join(homes, "branch_id", "left").join(held, "branch_id", "left").join(per_branch, "branch_id", "left")
              .join(per_fraud, "branch_id", "left"))
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "branch_id", "branch_name", "region",
        F.coalesce("home_customers", zero).cast("bigint").alias("home_customers"),
        F.coalesce("accounts", zero).cast("bigint").alias("accounts"),
        F.coalesce("success_transactions", zero).cast("bigint").alias("success_transactions"),
        "success_value",
        F.coalesce("fraud_transactions", zero).cast("bigint").alias("fraud_transactions"))


def latest_account_balance(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's closing balance after its latest successful transaction (ties by higher id).

    A ``max_by`` per account is combined map-side, so an account holding a
    large share of all rows still reaches the shuffle as one row per task.
    """
    order = F.struct(F.col("transaction_at"), F.col("transaction_id"))
    last = successful(facts).groupBy("account_id").agg(
        F.max_by(F.struct("transaction_id", "transaction_at", "balance_after"), order).alias("_last"))
    return last.join(accounts.select("account_id", "currency"), "account_id").select(
        "account_id", "currency", F.col("_last.transaction_id").alias("last_transaction_id"),
        F.col("_last.transaction_at").alias("last_transaction_at"),
        F.col("_last.balance_after").alias("balance_after"))


def monthly_active_customers(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct customers with a successful transaction per calendar month, with the month's transactions.

    Customers are first reduced to one row per (day, customer), combined
    map-side, so the exact distinct count shuffles pairs, not transactions.
    """
    per_pair = successful(facts).groupBy("date_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_pair.join(F.broadcast(calendar.select("date_id", "year", "month")), "date_id")
    out = joined.groupBy("year", "month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("n").cast("bigint").alias("transactions"))
    return sorted_bounded(out, "year", "month")



def monthly_account_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and month of booking: successful rows, money in and out, and the balance before the first and after the last row.

    First and last go by event time, then id.  They are found while rows are
    added up, so an account with a tenth of all rows is never sorted in one task.
    """
    order = F.struct("transaction_at", "transaction_id")
    out = F.col("transaction_type").isin(OUTFLOW_TYPES)
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    months = successful(transactions).groupBy("account_id", F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("transactions"), total(~out).alias("money_in"), total(out).alias("money_out"),
        F.min_by("balance_before", order).alias("opening_balance"), F.max_by("balance_after", order).alias("closing_balance"))
    return months.join(accounts.select("account_id", "account_no", "currency"), "account_id").select(
        "account_id", "month_start", "account_no", "currency", "transactions", "money_in", "money_out", "opening_balance", "closing_balance")


def _rounded_cents(total: Column, parts: Column) -> Column:
    """``total`` / ``parts`` (whole numbers, ``parts`` above 0), rounded once with ties away from zero, as an amount with 2 places."""
    whole = F.call_function("div", 2 * F.abs(total) + parts, 2 * parts)
    return (F.signum(total.cast("double")).cast("int") * whole).cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")


#: Accounts whose months one task adds up, on average.  Each may have a row for every month of the span.
ACCOUNTS_A_TASK = 10_000


def monthly_interest(transactions: DataFrame, accounts: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Per account and month: days with a balance, its mean over them, and the interest earned.

    A balance holds from the day of its transaction until the next day with
    one, or until the account is closed.  Each such stretch is cut at month
    ends and counts with its days, so no row per day is made.  Negative
    balances earn nothing.  Sums are whole numbers and rounded once.

    A few balances become a row for each month, so accounts are dealt to tasks
    by their number: the size of what is shuffled says too little about the
    memory that a task needs for its months.
    """
    last = F.max_by("balance_after", F.struct("transaction_at", "transaction_id"))
    per_day = successful(transactions).groupBy("account_id", F.col("transaction_date").alias("day")).agg(last.alias("balance"))
    per_day = per_day.repartition(accounts.count() // ACCOUNTS_A_TASK + 1, "account_id")
    until = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))         # at most one row per day
    held = per_day.withColumn("until", until).join(accounts.select("account_id", "currency", "close_date", "interest_rate"), "account_id")
    held = held.withColumns({"from": F.greatest("day", F.lit(start)), "to": F.least(F.coalesce("until", F.lit(end + dt.timedelta(days=1))), F.lit(end + dt.timedelta(days=1)), "close_date")})
    months = F.explode(F.sequence(F.trunc("from", "month"), F.trunc(F.date_sub("to", 1), "month"), F.expr("INTERVAL 1 MONTH")))
    cut = held.where(F.col("from") < F.col("to")).withColumn("month_start", months)
    days = F.datediff(F.least("to", F.add_months("month_start", 1)), F.greatest("from", "month_start"))
    cents = (F.col("balance") * 100).cast("decimal(20,0)")
    sums = cut.groupBy("account_id", "month_start", "currency", "interest_rate").agg(
        F.sum(days).alias("days"), F.sum(cents * days).alias("total"), F.sum(F.greatest(cents, F.lit(0).cast("decimal(20,0)")) * days).alias("earning"))
    rate = (F.col("interest_rate") * 100).cast("decimal(18,0)")         # in hundredths of a percent
    return sums.select(
        "account_id", "month_start", "currency", F.col("days").cast("int").alias("balance_days"),
        _rounded_cents(F.col("total"), F.col("days")).cast("decimal(18,2)").alias("average_balance"),
        _rounded_cents((F.col("earning").cast("decimal(28,0)") * rate.cast("decimal(9,0)")), F.lit(100 * 100 * 365)).cast("decimal(28,2)").alias("interest"))


def channel_migration(transactions: DataFrame, customers: DataFrame, channels: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """How many customers go from each channel habit to each other one, quarter by quarter.

    A habit is DIGITAL or PHYSICAL if more than half of a quarter's successful
    transactions are, MIXED at exactly half and IDLE without any.  Every
    customer counts in every quarter.
    """
    quarters = [dt.date(y, m, 1) for y in range(start.year, end.year + 1) for m in (1, 4, 7, 10)]
    used = successful(transactions).groupBy("customer_id", F.trunc("transaction_date", "quarter").alias("quarter"), "channel_id").agg(F.count(F.lit(1)).alias("n"))
    used = used.join(small_dimension(channels.select("channel_id", "is_digital")), "channel_id")
    signed = F.when(F.col("is_digital"), F.col("n")).otherwise(-F.col("n"))
    own = used.groupBy("customer_id").agg(*[F.sum(F.when(F.col("quarter") == F.lit(q), signed)).alias(f"q{k}") for k, q in enumerate(quarters)])
    habit = lambda c: F.when(c > 0, "DIGITAL").when(c < 0, "PHYSICAL").when(c == 0, "MIXED").otherwise("IDLE")
    each = customers.select("customer_id").join(own, "customer_id", "left")
    steps = F.explode(F.array(*[F.struct(F.lit(q).alias("quarter_start"), habit(F.col(f"q{k}")).alias("from_habit"), habit(F.col(f"q{k + 1}")).alias("to_habit"))
                                for k, q in enumerate(quarters[1:])]))
    return each.select(steps.alias("s")).groupBy("s.quarter_start", "s.from_habit", "s.to_habit").agg(F.count(F.lit(1)).alias("customers"))
