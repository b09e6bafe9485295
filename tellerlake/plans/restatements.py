"""Months that transaction deliveries restate.

A delivery replaces transactions that are stored already: one that was pending
succeeds, an amount is corrected, a late one arrives.  A month's totals are not
counted anew for that.  Each delivered version adds its own value and takes
back that of the version it replaces, in whatever month that was, so the work
follows the size of the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions import strict_date, strict_decimal, strict_timestamp
from tellerlake.plans.star import SUCCESS


def delivered_versions(deliveries: DataFrame) -> DataFrame:
    """What each file leaves of every transaction it carries: the typed last line."""
    typed = deliveries.select(
        "delivery_file", "transaction_id", "delivery_line", "account_id", "channel_id",
        strict_date("transaction_date", "transaction_date").alias("transaction_date"),
        strict_timestamp("transaction_at", "transaction_at").alias("transaction_at"),
        "transaction_type", strict_decimal("amount", 18, 2, "amount").alias("amount"), "status")
    rest = typed.columns[2:]
    last = typed.groupBy("delivery_file", "transaction_id").agg(F.max_by(F.struct(*rest), "delivery_line").alias("row"))
    return last.select("delivery_file", "transaction_id", "row.*")


def restated_months(new: DataFrame, before: DataFrame | None, recorded: DataFrame | None) -> DataFrame:
    """Per file and month: successful count and value afterwards, and their change; months that stay as they are do not appear.

    ``new`` holds the versions of the files that are applied, ``before`` the
    stored transactions and ``recorded`` all earlier changes.  Files apply in
    name order.  A version from a file older than the stored one has no effect.
    """
    version = F.struct(F.trunc("transaction_date", "month").alias("month"), F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
                       (F.col("status") == SUCCESS).alias("counts"))
    rows = new.select("transaction_id", "delivery_file", version.alias("now"), F.lit(False).alias("stored"))
    if before is not None:
        known = before.join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
        rows = rows.unionByName(known.select("transaction_id", "delivery_file", version.alias("now"), F.lit(True).alias("stored")))
    own = Window.partitionBy("transaction_id")          # one row for each file that has the transaction
    rows = rows.withColumn("kept", F.max(F.when(F.col("stored"), F.col("delivery_file"))).over(own)).where(
        "stored or kept is null or delivery_file > kept")
    rows = rows.withColumn("was", F.lag("now").over(own.orderBy(F.desc("stored"), "delivery_file"))).where("not stored")
    part = lambda v, sign: F.struct(v["month"].alias("booking_month"), F.lit(sign).alias("n"), (v["amount"] * sign).cast("decimal(19,2)").alias("value"),
                                    F.coalesce(v["counts"], F.lit(False)).alias("counts"))
    parts = rows.select("delivery_file", F.explode(F.array(part(F.col("now"), 1), part(F.col("was"), -1))).alias("p")).where("p.counts")
    changes = parts.groupBy("delivery_file", "p.booking_month").agg(
        F.sum("p.n").alias("volume_change"), F.sum("p.value").cast("decimal(29,2)").alias("value_change")).where("volume_change != 0 or value_change != 0")
    # From here on: one row per file and month at most.
    until = Window.partitionBy("booking_month").orderBy("delivery_file")
    totals = changes.withColumns({"volume": F.sum("volume_change").over(until), "value": F.sum("value_change").over(until)})
    if recorded is None:
        totals = totals.withColumns({"v0": F.lit(0), "a0": F.lit(0)})
    else:
        totals = totals.join(recorded.groupBy("booking_month").agg(F.sum("volume_change").alias("v0"), F.sum("value_change").alias("a0")), "booking_month", "left")
    start = lambda c: F.coalesce(c, F.lit(0))
    return totals.select(
        "delivery_file", "booking_month", (F.col("volume") + start("v0")).cast("bigint").alias("total_volume"),
        (F.col("value") + start("a0")).cast("decimal(28,2)").alias("total_value"), "volume_change", "value_change")
