"""The warehouse's standing reports over successful transactions.

Each report aggregates the fact on its join key before joining the
dimension ("aggregate below the join"): the shuffle carries one partial row
per key and map task instead of every transaction, and a hot key (one account
holds a tenth of all rows) is combined map-side.  The calendar is bounded by
its span and the channel and branch tables are size-checked, so those joins
are broadcasts; customer and account joins grow with the data and are left to
adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.plans.star import fraud_transactions, small_dimension, sorted_bounded, successful

FRAUD_THRESHOLD = 50_000_000


def _volume_value(amount: str = "amount"):
    return [F.count(F.lit(1)).alias("n"), F.sum(amount).alias("v")]


def daily_transactions(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count and value of successful transactions per calendar day, in date order."""
    per_day = successful(facts).groupBy("date_id").agg(*_volume_value())
    joined = per_day.join(F.broadcast(calendar), "date_id")
    return sorted_bounded(joined.select(
        "year", "month", "week_of_year", "full_date",
        F.col("n").alias("total_volume"), F.col("v").alias("total_value"),
    ), "full_date")


def top_customers(facts: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest successful value (then count desc, id asc)."""
    per_customer = successful(facts).groupBy("customer_id").agg(*_volume_value())
    joined = per_customer.join(customers.select("customer_id", "full_name", "segment"), "customer_id")
    return joined.select(
        "customer_id", "full_name", "segment",
        F.col("n").alias("transaction_frequency"), F.col("v").alias("total_transaction_value"),
    ).orderBy(F.col("total_transaction_value").desc_nulls_first(),
              F.col("transaction_frequency").desc(), F.col("customer_id").asc()).limit(k)


def segment_distribution(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment: all its customers, idle ones included, with their successful count and value."""
    per_customer = successful(facts).groupBy("customer_id").agg(*_volume_value())
    joined = customers.select("customer_id", "segment").join(per_customer, "customer_id", "left")
    # Customers are one row per id and per_customer one row per id, so rows count customers.
    out = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.sum("v").cast("decimal(28,2)").alias("total_transaction_value"),
    )
    return sorted_bounded(out, F.col("total_transaction_value").desc_nulls_first(), "segment")


def branch_performance(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Successful count and value per region and branch name (names compared as exact text)."""
    per_branch = successful(facts).groupBy("branch_id").agg(*_volume_value())
    joined = per_branch.join(small_dimension(branches.select("branch_id", "region", "branch_name")), "branch_id")
    out = joined.groupBy("region", "branch_name").agg(
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.sum("v").cast("decimal(28,2)").alias("total_transaction_value"),
    )
    return sorted_bounded(out, "region", F.col("total_transaction_value").desc_nulls_first(),
                          F.col("branch_name"))


def channel_usage(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Successful count and value per channel, busiest first."""
    per_channel = successful(facts).groupBy("channel_id").agg(*_volume_value())
    dims = small_dimension(channels.select("channel_id", "channel_category", "channel_name", "is_digital"))
    joined = per_channel.join(dims, "channel_id")
    out = joined.groupBy("channel_category", "channel_name", "is_digital").agg(
        F.sum("n").cast("bigint").alias("total_volume"),
        F.sum("v").cast("decimal(28,2)").alias("total_value"),
    )
    return sorted_bounded(out, F.col("total_volume").desc(), "channel_category", "channel_name", "is_digital")


def digital_trend(facts: DataFrame, channels: DataFrame, calendar: DataFrame) -> DataFrame:
    """Successful count and value per month, digital versus physical."""
    per_key = successful(facts).groupBy("date_id", "channel_id").agg(*_volume_value())
    dims = small_dimension(channels.select("channel_id", "is_digital"))
    joined = (per_key.join(dims, "channel_id")
              .join(F.broadcast(calendar.select("date_id", "year", "month")), "date_id"))
    out = joined.groupBy("year", "month", "is_digital").agg(
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.sum("v").cast("decimal(28,2)").alias("total_value"),
    )
    return sorted_bounded(out, "year", "month", "is_digital")


def product_performance(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account product: successful count and value, and the per-transaction mean closing balance."""
    per_account = successful(facts).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"),
        F.sum("balance_after").alias("bal_sum"), F.count("balance_after").alias("bal_n"))
    joined = per_account.join(accounts.select("account_id", "account_type", "product_name"), "account_id")
    out = joined.groupBy("account_type", "product_name").agg(
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.sum("v").cast("decimal(28,2)").alias("total_transaction_value"),
        F.sum("bal_sum").alias("_bal_sum"), F.sum("bal_n").alias("_bal_n"))
    avg = (F.col("_bal_sum") / F.col("_bal_n").cast("decimal(20,0)")).cast("decimal(22,6)")
    return sorted_bounded(
        out.select("account_type", "product_name", "total_transactions", "total_transaction_value",
                   avg.alias("avg_balance")),
        F.col("total_transaction_value").desc_nulls_first(), "account_type", "product_name")


def fraud_watchlist(transactions: DataFrame, labels: DataFrame, customers: DataFrame, channels: DataFrame,
                    threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Fraud-labelled rows and failed rows above ``threshold``, with customer name and channel.

    The two arms are found separately: fraud rows by an inner join of the
    transactions with true labels, failed rows by a selective filter followed
    by a left join to the labels (a failed row keeps its label details even
    when the label is not a true one).  A row in both arms is kept once.
    """
    fraud = fraud_transactions(transactions, labels)
    failed = (transactions.where((F.col("status") == "FAILED") & (F.col("amount") > F.lit(threshold)))
              .join(labels, "transaction_id", "left")
              .where(~F.coalesce(F.col("_label_is_fraud"), F.lit(False)))
              .withColumn("is_fraud", F.lit(False)).drop("_label_is_fraud"))
    return _watchlist(fraud.unionByName(failed.select(*fraud.columns)), customers, channels)


def fraud_watchlist_of_facts(facts: DataFrame, customers: DataFrame, channels: DataFrame, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """The same watchlist from facts that carry their fraud label already."""
    return _watchlist(facts.where(F.col("is_fraud") | ((F.col("status") == "FAILED") & (F.col("amount") > F.lit(threshold)))), customers, channels)


def _watchlist(risky: DataFrame, customers: DataFrame, channels: DataFrame) -> DataFrame:
    joined = (risky
              .join(customers.select("customer_id", "full_name"), "customer_id")
              .join(small_dimension(channels.select("channel_id", "channel_name")), "channel_id"))
    return joined.select(
        "transaction_id", "transaction_code", "full_name", "channel_name", "amount", "status",
        "is_fraud", "fraud_type", "fraud_score", "flagged_at",
    ).orderBy(F.col("fraud_score").desc_nulls_last(), F.col("amount").desc_nulls_first(), "transaction_id")


def period_transactions(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Successful count and value per day, per ISO week (starting Monday) and per month, in one result."""
    per_day = (successful(facts).groupBy("date_id").agg(*_volume_value())
               .join(F.broadcast(calendar.select("date_id", "full_date")), "date_id"))
    d = F.col("full_date")
    grains = F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), d.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.date_trunc("week", d).cast("date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("period_start")),
    ))
    out = (per_day.select(grains.alias("g"), "n", "v")
           .groupBy(F.col("g.grain").alias("grain"), F.col("g.period_start").alias("period_start"))
           .agg(F.sum("n").cast("bigint").alias("total_volume"),
                F.sum("v").cast("decimal(28,2)").alias("total_value")))
    return sorted_bounded(out, "grain", "period_start")
