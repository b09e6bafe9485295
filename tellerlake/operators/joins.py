"""Join helpers.

Only sides with a checked size are broadcast.  A side that grows with the data
is left to the planner and to adaptive query execution, which re-plans the
join at run time from the real shuffle sizes and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is a cheap job over a reference table.  Above the bound the
    DataFrame is returned unchanged and the join shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_join_filtered(dim: DataFrame, fact: DataFrame, key: str, predicate) -> DataFrame:
    """Keep every dimension row; fact rows join only when they pass ``predicate``.

    The predicate is applied to the fact before the join, the equivalent of
    putting it in the ON clause; filtering after the join would drop the
    dimension rows that have no passing fact row.
    """
    return dim.join(fact.where(predicate), key, "left")


def attach_account_owner(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Give each transaction the customer and branch of its account (replacing its own)."""
    owners = accounts.select("account_id", "customer_id", "branch_id")
    return transactions.drop("customer_id", "branch_id").join(owners, "account_id")


def keep_active_accounts(transactions: DataFrame, accounts: DataFrame, status: str = "ACTIVE") -> DataFrame:
    """Transactions whose account has the given status (a semi join: no account columns are added)."""
    active = accounts.where(F.col("status") == status).select("account_id")
    return transactions.join(active, "account_id", "left_semi")


def salted_join(big: DataFrame, per_key: DataFrame, key: str, spread_by: str, how: str = "inner", parts: int = 16) -> DataFrame:
    """Join ``big`` to a table with one row per ``key`` so that no key's rows meet in one task.

    A key's rows are dealt over ``parts`` tasks by a hash of ``spread_by``, and
    its one row in ``per_key`` is repeated for each.  Use it where one key can
    hold a large share of ``big`` and the planner cannot split the partition
    itself, as when ``per_key`` is an aggregation.

    The copies come from a cross join, whose size the planner multiplies.  It
    takes exploded rows to be as small as the table before, and would broadcast
    ``parts`` copies of a large one.
    """
    dealt = big.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = big.sparkSession.range(parts).select(F.col("id").cast("int").alias("_part"))
    repeated = per_key.crossJoin(F.broadcast(copies))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
