"""Running totals over a sort order, without sorting a whole group in one task.

Rows are ordered by a number from 0 to 1 that spreads them about evenly (a
hash, a random key).  Cutting that range into cells splits every group, however
large, over many tasks: each sorts its own cell, and a small table of cell sums
says what comes before it.  Cells depend on the rows alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a cell holds on average when one group has them all.
CELL_ROWS = 10_000


def unit_hash(*columns: Column | str) -> Column:
    """A reproducible number from 0 up to but not including 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def running_total(df: DataFrame, groups: Sequence[str], at: str, ties: Sequence[str], size: Column, rows: int) -> DataFrame:
    """``df`` with ``before``: the sum of ``size`` over the rows of the same group that come earlier.

    ``at`` (0 to 1) is the order, ``ties`` decide between equal values, and
    ``rows`` is the number of rows of ``df``.  Group columns hold no NULL.
    ``df`` is read twice, so it should be a stored table.
    """
    cells = max(1, rows // CELL_ROWS)
    keys = [*groups, "_cell"]
    df = df.withColumns({"_cell": F.least(F.floor(F.col(at) * cells), F.lit(cells - 1)).cast("int"), "_size": size.cast("bigint")})
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys).agg(F.sum("_size").alias("_sum")).select(*keys, F.coalesce(
        F.sum("_sum").over(earlier(Window.partitionBy(*groups).orderBy("_cell"))), F.lit(0)).alias("_offset"))
    inside = F.coalesce(F.sum("_size").over(earlier(Window.partitionBy(*keys).orderBy(at, *ties))), F.lit(0))
    return df.withColumn("_inside", inside).join(offsets, keys).withColumn(
        "before", F.col("_offset") + F.col("_inside")).drop("_cell", "_size", "_inside", "_offset")
