"""What was known about an account just before each of its transactions.

A fraud model may only learn from the past: a feature that looks at later rows,
or at a label given later, promises an accuracy that no live system reaches.
Every feature here comes from rows strictly before the transaction's second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellerlake.functions import seconds_of
from tellerlake.operators.lineage import cut_lineage

DAY = 86_400
#: How far back the short and the long features look, in days.
SHORT, LONG = 1, 30
#: Accounts with more transactions than this are divided among tasks.
BUSY = 10_000
_SUMS = ("n", "failed", "value", "frauds")


def fraud_training_features(facts: DataFrame, busy_from: int = BUSY) -> DataFrame:
    """One row per labelled transaction: its label and its account's behaviour until just before it.

    A transaction without an account or a time has no earlier ones, and one
    without a channel always counts as a new channel.  An account is read in
    order by one task, unless it has more than ``busy_from`` transactions: its
    days are then dealt over many tasks.
    """
    # Read several times below, so labels are joined and texts parsed once.
    rows = cut_lineage(facts.select("transaction_id", "account_id", "channel_id", "is_fraud", "status", "amount",
                                    seconds_of("transaction_at").alias("at"), seconds_of("flagged_at").alias("flagged")))
    # Transactions without an account are no history to read in order, so they go with the busy ones.
    busy = cut_lineage(rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("account_id").isNull() | (F.col("n") > busy_from)).select(F.col("account_id").alias("busy_id")))
    if busy.isEmpty():
        return _by_account(rows)
    # At most one id for every busy_from transactions, so the list is small beside them.
    is_busy = F.col("account_id").eqNullSafe(F.col("busy_id"))
    return _by_account(rows.join(F.broadcast(busy), is_busy, "left_anti")).unionByName(
        _by_day(rows.join(F.broadcast(busy), is_busy, "left_semi")))


def _by_account(rows: DataFrame) -> DataFrame:
    """The features from one pass over each account in time order.

    A sum over the last days is the running total until now minus the one until
    the start of the period, so its cost doesn't depend on the period's length.
    """
    timed = F.col("at").isNotNull()
    transactions = rows.select("transaction_id", "account_id", "channel_id", "is_fraud", "at", F.col("at").alias("moment"),
                               (timed & (F.col("status") == "FAILED")).alias("failed"),
                               F.when(timed & (F.col("status") == "SUCCESS"), F.col("amount")).alias("value"))
    # A fraud is known once it has happened and been flagged.
    known = rows.where("is_fraud AND flagged IS NOT NULL AND at IS NOT NULL").select(
        "account_id", F.greatest("at", "flagged").alias("moment"), F.lit(True).alias("known"))
    in_order = Window.partitionBy("account_id").orderBy("moment")

    def until(days: int) -> WindowSpec:
        return in_order.rangeBetween(Window.unboundedPreceding, -days * DAY - 1)

    def value(days: int) -> Column:
        return F.coalesce(F.sum("value").over(until(days)), F.lit(0))

    # An account has used a handful of channels at any time, so no second sort by channel is needed.
    used = F.collect_set(F.when(timed, F.col("channel_id"))).over(until(0))
    return transactions.unionByName(known, allowMissingColumns=True).select(
        "transaction_id", "is_fraud", "known",
        (F.count("at").over(until(0)) - F.count("at").over(until(SHORT))).alias("transactions_24h"),
        (F.count_if("failed").over(until(0)) - F.count_if("failed").over(until(SHORT))).alias("failed_24h"),
        (value(0) - value(LONG)).cast("decimal(28,2)").alias("success_value_30d"),
        (F.col("at") - F.max("at").over(until(0))).alias("seconds_since_last"),
        (F.col("at").isNull() | F.col("channel_id").isNull() | ~F.array_contains(used, F.col("channel_id"))).alias("new_channel"),
        F.count("known").over(until(0)).alias("known_frauds")).where("known IS NULL").drop("known")


def _by_day(rows: DataFrame) -> DataFrame:
    """The features of accounts too large for one task.

    Running totals are counted within each day of an account and added to the
    totals of its days before, so an account with a large share of all rows is
    worked on by many tasks.
    """
    none = {"n": F.lit(0).cast("bigint"), "failed": F.lit(0).cast("bigint"), "value": F.lit(0).cast("decimal(28,2)"), "frauds": F.lit(0).cast("bigint")}

    # One event per account and second; each asks for the totals at its own time and at the start of both periods.
    happened = rows.where(F.col("account_id").isNotNull() & F.col("at").isNotNull()).groupBy("account_id", "at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("value"))
    asks = happened.withColumn("back", F.explode(F.array(F.lit(0), F.lit(SHORT), F.lit(LONG))))
    now = F.col("back") == 0
    asks = asks.select("account_id", (F.col("at") - F.col("back") * DAY).alias("moment"), F.col("at").alias("asked"), "back",
                       *[F.when(now, F.col(c)).otherwise(none[c]).alias(c) for c in ("n", "failed", "value")],
                       none["frauds"].alias("frauds"), F.when(now, F.col("at")).alias("last"))
    # A fraud is known once it has happened and been flagged.
    known = rows.where("is_fraud AND flagged IS NOT NULL AND at IS NOT NULL").groupBy(
        "account_id", F.greatest("at", "flagged").alias("moment")).agg(F.count(F.lit(1)).alias("frauds"))
    events = asks.unionByName(known.select("account_id", "moment", "frauds", *[none[c].alias(c) for c in ("n", "failed", "value")]),
                              allowMissingColumns=True).withColumn("day", F.floor(F.col("moment") / DAY))

    # One row per account and day with events.
    days = events.groupBy("account_id", "day").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("last").alias("last"))
    earlier_days = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("account_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in _SUMS],
                         F.max("last").over(earlier_days).alias("last_before"))
    earlier_today = Window.partitionBy("account_id", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    totals = events.join(before, ["account_id", "day"]).select(
        "account_id", "asked", "back", *[(F.coalesce(F.sum(c).over(earlier_today), F.lit(0)) + F.col(f"{c}_before")).alias(c) for c in _SUMS],
        F.coalesce(F.max("last").over(earlier_today), "last_before").alias("last")).where("asked IS NOT NULL")

    def at(back: int, c: str) -> Column:
        return F.max(F.when(F.col("back") == back, F.col(c)))

    features = totals.groupBy("account_id", F.col("asked").alias("at")).agg(
        (at(0, "n") - at(SHORT, "n")).alias("transactions_24h"), (at(0, "failed") - at(SHORT, "failed")).alias("failed_24h"),
        (at(0, "value") - at(LONG, "value")).alias("success_value_30d"), (F.col("at") - at(0, "last")).alias("seconds_since_last"),
        at(0, "frauds").alias("known_frauds"))
    # The channels that an account uses for the first time in a second.
    first = rows.groupBy("account_id", "channel_id").agg(F.min("at").alias("at")).groupBy("account_id", "at").agg(
        F.collect_list("channel_id").alias("new_channels"))
    alone = F.col("account_id").isNull() | F.col("at").isNull() | F.col("channel_id").isNull()
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return rows.join(features, ["account_id", "at"], "left").join(first, ["account_id", "at"], "left").select(
        "transaction_id", "is_fraud", count("transactions_24h"), count("failed_24h"),
        F.coalesce("success_value_30d", F.lit(0)).cast("decimal(28,2)").alias("success_value_30d"), "seconds_since_last",
        (alone | F.coalesce(F.array_contains("new_channels", F.col("channel_id")), F.lit(False))).alias("new_channel"), count("known_frauds"))
