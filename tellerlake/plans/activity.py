"""Distinct active customers over any period, from stored days.

A distinct count of a month cannot be added up from those of its days.  Bitmaps
can: each day stores one bit per active customer, cut into buckets of 32,768
customers, and the customers of a period are the bits set on any of its days.
A period is then answered from at most one small row per day and bucket,
without reading the transactions again, and a new day adds rows of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.plans.star import CALENDAR_END, CALENDAR_START, successful
from tellerlake.sources.store import TableStore

TABLE = "active_days"
SPAN = 30


def daily_bitmaps(transactions: DataFrame) -> DataFrame:
    """Per day and bucket of customers: a bitmap of those with a successful transaction."""
    seen = successful(transactions).where("customer_id is not null")
    return seen.groupBy(F.col("transaction_date").alias("day"), F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers"))


def store_days(store: TableStore, transactions: DataFrame) -> None:
    """Store the active customers of each day that ``transactions`` cover; other stored days stay as they are.

    ``transactions`` hold all rows of their days.
    """
    days = daily_bitmaps(transactions)
    if not store.exists(TABLE):
        store.write(TABLE, days)
        return
    days = days.withColumn("stored_at", F.lit(dt.datetime.now(dt.timezone.utc).timestamp()))
    if staged := store.stage_changes(TABLE, days, ["day", "bucket"], ["stored_at"], "stored_at", "days-"):
        store.publish(staged)


def active_customers_by_period(spark: SparkSession, store: TableStore, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Active and newly active customers of every week, month, year and 30-day span from ``start`` to ``end``.

    A customer is new in a period if no earlier day from ``start`` on has it.
    Weeks and months that reach beyond the span count the days inside.
    """
    every = F.explode(F.sequence(F.lit(start), F.lit(end)))
    stored = store.read(TABLE).where(F.col("day").between(F.lit(start), F.lit(end))).select("day", "bucket", "customers")
    # A row for each day of each bucket, also without activity, so that windows of days are whole.
    grid = stored.select("bucket").distinct().select("bucket", every.alias("day")).join(stored, ["bucket", "day"], "left")
    order = Window.partitionBy("bucket").orderBy(F.datediff("day", F.lit(start)))
    count = lambda rows: F.coalesce(F.bitmap_count(F.bitmap_or_agg("customers").over(rows)), F.lit(0))
    per_day = grid.select("day", "bucket", "customers", count(order.rowsBetween(1 - SPAN, 0)).alias("span"),
                          count(order.rowsBetween(Window.unboundedPreceding, 0)).alias("ever"))
    # One row per day from here on; days of a store without rows have none and count 0.
    days = spark.range(1).select(every.alias("day"))
    counts = days.join(per_day.groupBy("day").agg(F.sum("span").alias("span"), F.sum("ever").alias("ever")), "day", "left").fillna(0)
    ever = counts.select(F.col("day").alias("period_end"), "ever")
    before = counts.select(F.date_add("day", 1).alias("period_start"), F.col("ever").alias("ever_before"))

    day = F.col("day")
    periods = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), F.trunc(day, grain).alias("period_start")) for grain in ("week", "month", "year")]))
    active = grid.select("bucket", "customers", periods.alias("p")).groupBy("p.grain", "p.period_start", "bucket").agg(
        F.coalesce(F.bitmap_count(F.bitmap_or_agg("customers")), F.lit(0)).alias("n")).groupBy("grain", "period_start").agg(F.sum("n").alias("n"))
    last = F.when(F.col("grain") == "week", F.date_add("period_start", 6)).when(F.col("grain") == "month", F.last_day("period_start")).otherwise(
        F.date_add(F.add_months("period_start", 12), -1))
    wanted = days.select(periods.alias("p")).select("p.*").distinct().join(active, ["grain", "period_start"], "left").withColumn("last", last)
    spans = counts.where(F.datediff("day", F.lit(start)) >= SPAN - 1).select(
        F.lit("last_30_days").alias("grain"), F.date_add("day", 1 - SPAN).alias("period_start"), F.col("span").alias("n"), day.alias("last"))
    found = wanted.unionByName(spans).withColumn("period_end", F.least("last", F.lit(end))).withColumn("from", F.greatest("period_start", F.lit(start)))
    joined = found.join(F.broadcast(ever), "period_end").join(F.broadcast(before.withColumnRenamed("period_start", "from")), "from", "left")
    return joined.select("grain", "period_start", F.col("last").alias("period_end"), F.coalesce("n", F.lit(0)).cast("bigint").alias("active_customers"),
                         (F.col("ever") - F.coalesce("ever_before", F.lit(0))).cast("bigint").alias("new_customers"))
