"""Builders of the star schema: four dimensions, the calendar and the transaction fact.

Every builder is a pure function from raw DataFrames to a DataFrame; writing
and checking are done by the jobs.  Strict parsing makes a bad value fail the
query that reads it, as a typed insert would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions import (
    blank_to_null, date_key, day_name, iso_day_of_week, month_name, strict_date,
    strict_decimal, strict_timestamp, text_to_bool,
)
from tellerlake.operators.joins import bounded_broadcast
from tellerlake.operators.sampling import hash_sample

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

SUCCESS = "SUCCESS"


def load_time(loaded_at: dt.datetime | None = None) -> Column:
    """One load time for every row of a table: the given value, or the query's current local time."""
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at).cast("timestamp_ntz")


def dim_channels(raw_channels: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed channel dimension; ``is_digital`` is true only for 'true' in any letter case."""
    return raw_channels.select(
        F.col("channel_id").cast("bigint").alias("channel_id"),
        "channel_code", "channel_name", "channel_category",
        text_to_bool("is_digital").alias("is_digital"),
        "description",
        load_time(loaded_at).alias("etl_loaded_at"),
    )


def dim_branches(raw_branches: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed branch dimension; blank opening dates become NULL, text is kept as landed."""
    return raw_branches.select(
        F.col("branch_id").cast("bigint").alias("branch_id"),
        "branch_code", "branch_name", "city", "province", "region", "branch_type",
        strict_date("open_date", "open_date").alias("open_date"),
        text_to_bool("is_active").alias("is_active"),
        load_time(loaded_at).alias("etl_loaded_at"),
    )


def dim_accounts(raw_accounts: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed account dimension; every account stays, closed and dormant ones included."""
    return raw_accounts.select(
        F.col("account_id").cast("bigint").alias("account_id"),
        "account_no", "account_type", "product_name", "currency",
        strict_date("open_date", "open_date").alias("open_date"),
        strict_date("close_date", "close_date").alias("close_date"),
        "status",
        strict_decimal("interest_rate", 18, 2, "interest_rate").alias("interest_rate"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("branch_id").cast("bigint").alias("branch_id"),
        load_time(loaded_at).alias("etl_loaded_at"),
    )


def dim_date(spark: SparkSession, raw_holidays: DataFrame,
             start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with ISO week and weekday and holiday flag.

    The calendar's size is fixed by its span, so it is small and safe to
    broadcast into any fact join.  Holidays are cut to the span before they
    are matched, which bounds that side too.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    holidays = (raw_holidays
                .where(F.col("holiday_date").between(F.lit(start), F.lit(end)))
                .select(F.col("holiday_date").alias("full_date")))
    # Semi and anti joins flag each day once, however many holidays share it,
    # and both are broadcast joins against a list already cut to the span.
    cal = (days.join(F.broadcast(holidays), "full_date", "left_semi").withColumn("_holiday", F.lit(True))
           .unionByName(days.join(F.broadcast(holidays), "full_date", "left_anti")
                        .withColumn("_holiday", F.lit(False))))
    d = F.col("full_date")
    return cal.select(
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        (iso_day_of_week(d) >= 6).alias("is_weekend"),
        F.col("_holiday").alias("is_holiday"),
    )


def typed_transactions(raw_transactions: DataFrame) -> DataFrame:
    """The transaction columns of the fact, typed, plus the booking date itself.

    Columns are typed lazily: a plan that reads only ``amount`` parses only
    ``amount``.  The booking date is parsed once in an inner projection and
    the calendar key is derived from it, so the parse is not repeated for
    the year, month and day parts.
    """
    parsed = raw_transactions.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        "transaction_code",
        F.col("account_id").cast("bigint").alias("account_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("branch_id").cast("bigint").alias("branch_id"),
        F.col("channel_id").cast("bigint").alias("channel_id"),
        strict_date("transaction_date", "transaction_date").alias("transaction_date"),
        strict_timestamp("transaction_at", "transaction_at").alias("transaction_at"),
        "transaction_type",
        strict_decimal("amount", 18, 2, "amount").alias("amount"),
        strict_decimal("balance_before", 18, 2, "balance_before").alias("balance_before"),
        strict_decimal("balance_after", 18, 2, "balance_after").alias("balance_after"),
        "status",
        "reference_no",
    )
    return parsed.select(
        "transaction_id", "transaction_code", "account_id", "customer_id", "branch_id", "channel_id",
        date_key("transaction_date").cast("int").alias("date_id"),
        "transaction_date", "transaction_at", "transaction_type", "amount", "balance_before",
        "balance_after", "status", "reference_no",
    )


def typed_labels(raw_fraud_labels: DataFrame) -> DataFrame:
    """Fraud labels keyed on transaction_id, with the label's own parse rules."""
    return raw_fraud_labels.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        text_to_bool("is_fraud").alias("_label_is_fraud"),
        blank_to_null("fraud_type").alias("fraud_type"),
        strict_decimal("fraud_score", 18, 4, "fraud_score").alias("fraud_score"),
        strict_timestamp("flagged_at", "flagged_at").alias("flagged_at"),
    )


def labelled_transactions(raw_transactions: DataFrame, raw_fraud_labels: DataFrame) -> DataFrame:
    """Typed transactions with their fraud label folded in (left join: unlabelled rows stay).

    Labels are a small share of transactions but grow with them, so no
    broadcast is forced; adaptive execution turns the join into a broadcast
    when the label side is small at run time.
    """
    joined = typed_transactions(raw_transactions).join(
        typed_labels(raw_fraud_labels), "transaction_id", "left")
    return joined.withColumn("is_fraud", F.coalesce(F.col("_label_is_fraud"), F.lit(False))).drop("_label_is_fraud")


def fraud_transactions(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """The fact rows whose is_fraud is true: typed transactions inner-joined to true labels.

    Only labelled rows can be fraud, so plans that need fraud rows (and not
    the unlabelled rest) join to the small true-label side with an inner
    join.  Spark can then prune the transaction side with a runtime Bloom
    filter before the shuffle instead of moving every transaction through a
    left outer join.  ``labels`` is ``typed_labels`` output.
    """
    true_labels = labels.where(F.col("_label_is_fraud")).drop("_label_is_fraud")
    return transactions.join(true_labels, "transaction_id").withColumn("is_fraud", F.lit(True))


FACT_COLUMNS = [
    "transaction_id", "transaction_code", "account_id", "customer_id", "branch_id", "channel_id",
    "date_id", "transaction_at", "transaction_type", "amount", "balance_before", "balance_after",
    "status", "reference_no", "is_fraud", "fraud_type", "fraud_score", "flagged_at",
]


def fact_transaction(raw_transactions: DataFrame, raw_fraud_labels: DataFrame,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every raw transaction, typed, keyed to the calendar by booking date, label folded in."""
    return labelled_transactions(raw_transactions, raw_fraud_labels).select(
        *FACT_COLUMNS, load_time(loaded_at).alias("etl_loaded_at"))


def successful(facts: DataFrame, status: str = SUCCESS) -> DataFrame:
    """Rows whose status is exactly ``status`` (case and spaces matter); pushed into the scan."""
    return facts.where(F.col("status") == F.lit(status))


def small_dimension(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a reference dimension (channels, branches) only after checking its size."""
    return bounded_broadcast(df, max_rows)


def fraud_label_sample(raw_transactions: DataFrame, rate: float = 0.012, seed: int = 42) -> DataFrame:
    """The reproducible share of successful transactions sent to fraud review, with code and event time."""
    ok = raw_transactions.where(F.col("status") == F.lit(SUCCESS)).select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"), "transaction_code", "transaction_at")
    return hash_sample(ok, "transaction_id", rate, seed).select(
        "transaction_id", "transaction_code",
        strict_timestamp("transaction_at", "transaction_at").alias("flagged_at"))


def sorted_bounded(df: DataFrame, *order) -> DataFrame:
    """Order a result whose size is bounded by a dimension (days, months, branches, products).

    Such a result is a few thousand rows at any data size, so it is sorted in
    one task; a global ``orderBy`` would add a sampling job and a range
    shuffle for nothing.  Only finished rows reach that task.  Columns given by
    name ascend with NULL last.  Results that grow with the data use ``orderBy``.
    """
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    return df.repartition(1).sortWithinPartitions(*keys)


def seed_dimension(spark: SparkSession, rows: list[tuple], schema: str, **constants) -> DataFrame:
    """Turn a literal list (a reference table kept in code) into a joinable table, with constant columns."""
    df = spark.createDataFrame(rows, schema)
    for name, value in constants.items():
        df = df.withColumn(name, F.lit(value))
    return df
