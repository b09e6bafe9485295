"""Made-up transactions for existing accounts, to try loads and reports without real customer data.

Every value is drawn by hashing the transaction's number with the seed, so rows
are made independently of each other, in any number and on any number of tasks,
and equal inputs give equal rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions import expected_balance_after, padded_code
from tellerlake.functions.calendar import event_timestamp, timestamp_text
from tellerlake.functions.codes import reference_code
from tellerlake.operators.joins import attach_account_owner
from tellerlake.operators.ranking import value_positions
from tellerlake.plans.star import CALENDAR_END, CALENDAR_START

#: Shares in percent.
TYPES = {"DEBIT": 25, "KREDIT": 25, "TRANSFER_OUT": 15, "TRANSFER_IN": 15, "PEMBAYARAN": 10, "TARIK_TUNAI": 5, "SETOR_TUNAI": 5}
CHANNELS = {1: 20, 2: 35, 3: 15, 4: 20, 5: 5, 6: 5}
STATUS = {"SUCCESS": 5, "FAILED": 1, "PENDING": 1}
#: Smallest and largest amount of a type; of all others, the last.
AMOUNTS = {("TARIK_TUNAI", "SETOR_TUNAI"): (100_000, 2_000_000), ("DEBIT", "KREDIT"): (10_000, 5_000_000), (): (50_000, 10_000_000)}
MOST_BALANCE = 100_000_000


def synthetic_transactions(accounts: DataFrame, n: int | None = None, seed: int = 42, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """``n`` transactions (20 per active account if not given) in the form of the raw extract, evenly over the active accounts."""
    active = accounts.where("status = 'ACTIVE'")
    places = value_positions(active, [], "account_id").select("account_id", F.col("less").alias("place"))
    many = active.count()
    n = 20 * many if n is None else n
    if not many and n:
        raise ValueError("there is no active account to make transactions for")

    def draw(name: str, among: int | Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), "id"), F.lit(among) if isinstance(among, int) else among)

    def pick(name: str, shares: dict) -> Column:
        at, upto, column = draw(name, sum(shares.values())), 0, F
        for value, share in shares.items():
            upto += share
            column = column.when(at < upto, F.lit(value))
        return column

    rows = accounts.sparkSession.range(1, n + 1).withColumns({
        "place": draw("account", max(many, 1)), "transaction_type": pick("type", TYPES), "channel_id": pick("channel", CHANNELS).cast("bigint"),
        "status": pick("status", STATUS), "day": F.date_add(F.lit(start), draw("day", (end - start).days + 1).cast("int")), "second": draw("second", 86_400)})
    amount = F
    for types, (least, most) in AMOUNTS.items():
        value = F.lit(least) + draw("amount", most - least + 1)
        amount = amount.when(F.col("transaction_type").isin(list(types)), value) if types else amount.otherwise(value)
    rows = rows.withColumns({"value": amount, "before": draw("balance", MOST_BALANCE)})
    owners = attach_account_owner(places, active)
    at = event_timestamp("day", F.floor(F.col("second") / 3600).cast("int"), (F.floor(F.col("second") / 60) % 60).cast("int"), (F.col("second") % 60).cast("int"))
    return rows.join(owners, "place").select(
        F.col("id").alias("transaction_id"), padded_code("TRX", "id", 10).alias("transaction_code"), "account_id", "customer_id", "branch_id", "channel_id",
        F.date_format("day", "yyyy-MM-dd").alias("transaction_date"), timestamp_text(at).alias("transaction_at"), "transaction_type", F.col("value").cast("string").alias("amount"),
        F.col("before").cast("string").alias("balance_before"), expected_balance_after("before", "value", "transaction_type").cast("string").alias("balance_after"),
        "status", reference_code("day", "id").alias("reference_no"))
