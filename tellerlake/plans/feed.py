"""The third-party transaction feed: lenient cleaning, first-row de-duplication, upsert and audits.

The feed arrives as monthly files whose rows carry ``source_file`` (names
sort in delivery order) and ``source_line`` (unique, delivery order across
files).  Cleaning never rejects a row: unreadable values become NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions import lenient_decimal, lenient_timestamp, lenient_whole_number
from tellerlake.operators.dedupe import drop_null_keys, first_per_key
from tellerlake.plans.star import load_time

# Feed header -> snake_case column, in file order.
FEED_HEADER = {
    "TransactionID": "transaction_id", "AccountID": "account_id",
    "TransactionAmount": "transaction_amount", "TransactionDate": "transaction_date",
    "TransactionType": "transaction_type", "Location": "location", "DeviceID": "device_id",
    "IPAddress": "ip_address", "MerchantID": "merchant_id", "Channel": "channel",
    "CustomerAge": "customer_age", "CustomerOccupation": "customer_occupation",
    "TransactionDuration": "transaction_duration", "LoginAttempts": "login_attempts",
    "AccountBalance": "account_balance", "PreviousTransactionDate": "previous_transaction_date",
}

FEED_COLUMNS = list(FEED_HEADER.values()) + ["etl_loaded_at"]

# Lenient parse rule per raw header: (kind, argument).
LENIENT_RULES = {
    "TransactionAmount": ("decimal", None),
    "AccountBalance": ("decimal", None),
    "TransactionDate": ("timestamp", None),
    "PreviousTransactionDate": ("timestamp", None),
    "CustomerAge": ("whole", "smallint"),
    "LoginAttempts": ("whole", "smallint"),
    "TransactionDuration": ("whole", "int"),
}


def lenient_value(header: str):
    kind, arg = LENIENT_RULES[header]
    if kind == "decimal":
        return lenient_decimal(header)
    if kind == "timestamp":
        return lenient_timestamp(header)
    return lenient_whole_number(header, arg)


def parse_feed(raw_feed: DataFrame) -> DataFrame:
    """Rename headers and parse leniently; ``source_file`` and ``source_line`` are kept for ordering."""
    cols = []
    for header, name in FEED_HEADER.items():
        value = lenient_value(header) if header in LENIENT_RULES else F.col(header)
        cols.append(value.alias(name))
    return raw_feed.select(*cols, "source_file", "source_line")


def feed_clean(raw_feed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """trx_sample as a whole-feed replace: first row per transaction_id by source_line, NULL ids dropped."""
    parsed = drop_null_keys(parse_feed(raw_feed), ["transaction_id"])
    first = first_per_key(parsed, ["transaction_id"], "source_line")
    return first.select(*FEED_COLUMNS[:-1], load_time(loaded_at).alias("etl_loaded_at"))


def feed_updates(raw_feed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """What each delivered file brings to an upsert: its first row per transaction_id.

    Rows keep ``source_file`` and ``source_line``, so that a later delivery can
    be told from an older one.
    """
    parsed = drop_null_keys(parse_feed(raw_feed), ["transaction_id"])
    return first_per_key(parsed, ["source_file", "transaction_id"], "source_line").withColumn("etl_loaded_at", load_time(loaded_at))


def feed_file_counts(raw_feed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What each file does to the stored table when it is merged, one file after another in name order.

    ``stored`` is the table before the first of them.  An id is inserted by the
    first file that carries it and replaced by all later ones; lines are
    counted per file and id first, so no id or file is gathered in one task.
    """
    lines = raw_feed.groupBy("source_file", F.col("TransactionID").alias("transaction_id")).agg(F.count(F.lit(1)).alias("n"))
    known = lines.where("transaction_id is not null")
    if stored is None:
        known = known.withColumn("stored", F.lit(False))
    else:
        known = known.join(stored.select("transaction_id", F.lit(True).alias("found")), "transaction_id", "left").withColumn(
            "stored", F.col("found").isNotNull())
    first = F.min("source_file").over(Window.partitionBy("transaction_id"))     # an id's rows: one per file that has it
    new = ~F.col("stored") & (F.col("source_file") == first)
    known = known.select("source_file", "n", new.alias("new"))
    every = known.unionByName(lines.where("transaction_id is null").select("source_file", "n", F.lit(None).cast("boolean").alias("new")))
    per_file = every.groupBy("source_file").agg(
        F.sum("n").alias("rows_read"), F.coalesce(F.sum(F.when(F.col("new").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("new").isNotNull(), F.col("n") - 1)), F.lit(0)).alias("repeats_removed"),
        F.count_if("new").alias("rows_inserted"), F.count_if(~F.col("new")).alias("rows_replaced"))
    before = stored.count() if stored is not None else 0
    total = F.sum("rows_inserted").over(Window.orderBy("source_file")) + F.lit(before)      # one row per file
    return per_file.withColumn("rows_in_target", total)


def feed_rejected_rows(raw_feed: DataFrame) -> DataFrame:
    """Lines the replace load drops: NULL ids ('null_key') and later repeats of an id ('duplicate').

    A line is a duplicate when its id already occurs on a smaller source_line;
    the first line of each id is found with a map-side-combined aggregation and
    joined back, so no key is ever sorted in a single task.
    """
    base = raw_feed.select("source_line", "source_file", F.col("TransactionID").alias("transaction_id"))
    nulls = base.where(F.col("transaction_id").isNull()).withColumn("reason", F.lit("null_key"))
    keyed = base.where(F.col("transaction_id").isNotNull())
    first = keyed.groupBy("transaction_id").agg(F.min("source_line").alias("_first_line"))
    dups = (keyed.join(first, "transaction_id")
            .where(F.col("source_line") > F.col("_first_line"))
            .select("source_line", "source_file", "transaction_id", F.lit("duplicate").alias("reason")))
    return nulls.select("source_line", "source_file", "transaction_id", "reason").unionByName(dups)


def feed_load_metrics(raw_feed: DataFrame) -> DataFrame:
    """Counts of the replace load: read, duplicates removed, NULL-id rows removed, loaded."""
    agg = raw_feed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("TransactionID").alias("rows_loaded"),
        F.max(F.col("TransactionID").isNull().cast("int")).alias("null_keys_removed"),
    )
    return agg.select(
        F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("rows_loaded") - F.coalesce(F.col("null_keys_removed"), F.lit(0)))
        .cast("bigint").alias("duplicates_removed"),
        F.coalesce(F.col("null_keys_removed"), F.lit(0)).cast("bigint").alias("null_keys_removed"),
        F.col("rows_loaded").cast("bigint"),
    )


def feed_parse_quality(raw_feed: DataFrame) -> DataFrame:
    """Per lenient column: raw values present (not NULL, not empty) and those that parsed to NULL."""
    aggs = []
    for header in LENIENT_RULES:
        present = F.col(header).isNotNull() & (F.col(header) != F.lit(""))
        aggs.append(F.count_if(present).alias(f"{header}__present"))
        aggs.append(F.count_if(present & lenient_value(header).isNull()).alias(f"{header}__unreadable"))
    wide = raw_feed.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(h).alias("column_name"),
                 F.col(f"{h}__present").cast("bigint").alias("present"),
                 F.col(f"{h}__unreadable").cast("bigint").alias("unreadable"))
        for h in LENIENT_RULES]))
    return wide.select(stacked.alias("r")).select("r.*")
