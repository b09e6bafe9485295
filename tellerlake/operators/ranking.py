"""Distributed positions in a sort order, and the exact median built on them.

A global window (``Window.orderBy`` without a partition) or a window per group
sorts everything of a group in one task, and ``percentile`` keeps a group's
values in one buffer.  Both break when one group holds a third of the data.
Here the distinct values are range-partitioned across all tasks on
(group, value); each task counts what precedes a value locally, and a tiny
table of per-partition totals gives every partition its offset.  No task ever
holds more than its range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.operators.lineage import cut_lineage


def value_positions(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    num_partitions: int | None = None) -> DataFrame:
    """For each group and distinct non-NULL value: ``mult`` (rows with it) and ``less`` (rows below it).

    Output columns: the group columns, ``value_col``, ``mult``, ``less`` and
    ``group_rows`` (non-NULL values in the group).
    """
    g = list(group_cols)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = (df.where(F.col(value_col).isNotNull())
                .groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("mult")))
    # Range boundaries are sampled, so the partition of each value is written down once and read by both uses.
    ranged = cut_lineage(distinct.repartitionByRange(n, *g, value_col).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local_less",
        F.coalesce(F.sum("mult").over(
            Window.partitionBy("_pid", *g).orderBy(value_col)
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per (partition, group): at most partitions x groups rows.
    totals = ranged.groupBy("_pid", *g).agg(F.sum("mult").alias("_part_rows"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    offsets = totals.select(
        "_pid", *g,
        F.coalesce(F.sum("_part_rows").over(by_group.orderBy("_pid")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_part_rows").over(by_group).alias("group_rows"))
    joined = local.join(offsets, ["_pid", *g])
    return joined.select(*g, value_col, "mult", (F.col("_offset") + F.col("_local_less")).alias("less"),
                         "group_rows")


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 result_type: str = "decimal(19,3)") -> DataFrame:
    """Exact median of ``value_col`` per group; for an even count, the exact mean of the two middle values."""
    g = list(group_cols)
    pos = value_positions(df, g, value_col)
    n = F.col("group_rows")
    lo_rank = F.floor((n + 1) / 2)    # 1-based ranks of the middle value(s)
    hi_rank = F.floor(n / 2) + 1
    less, mult = F.col("less"), F.col("mult")
    holds_lo = (less < lo_rank) & (lo_rank <= less + mult)
    holds_hi = (less < hi_rank) & (hi_rank <= less + mult)
    picked = pos.where(holds_lo | holds_hi).select(
        *g, F.when(holds_lo, F.col(value_col)).alias("_lo"), F.when(holds_hi, F.col(value_col)).alias("_hi"))
    return picked.groupBy(*g).agg(((F.max("_lo") + F.max("_hi")) / 2).cast(result_type).alias("median"))
