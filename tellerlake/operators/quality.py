"""Load checks and data-quality measures.

Spark's Parquet tables have no primary keys or length-limited columns, so the
checks a typed database would apply on insert are run as aggregations here.
Each is a single pass with map-side combining; only the offending keys (a
handful of rows, taken with a limit) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerlake.sources.store import LoadCheckError


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their number of rows."""
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where((F.col("occurrences") > 1) | null_key)


def check_primary_key(keys: Sequence[str]):
    """A store check that fails on any NULL or repeated key."""

    def _check(df: DataFrame) -> None:
        bad = key_violations(df, keys).limit(5).collect()
        if bad:
            raise LoadCheckError(f"primary key {list(keys)} violated, e.g. {[r.asDict() for r in bad]}")

    return _check


def length_measures(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per limited column: longest value in characters and values over the limit."""
    aggs = []
    for c, n in limits.items():
        aggs.append(F.max(F.char_length(F.col(c))).alias(f"{c}__max"))
        aggs.append(F.count_if(F.char_length(F.col(c)) > n).alias(f"{c}__over"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__max").cast("int").alias("max_length"),
                 F.lit(n).cast("int").alias("char_limit"), F.col(f"{c}__over").cast("bigint").alias("over_limit"))
        for c, n in limits.items()]))
    return wide.select(rows.alias("r")).select("r.*")


def length_metrics(limits: Mapping[str, int]) -> dict[str, Column]:
    """Aggregate columns counting values over each column's limit, to observe while a table is written."""
    return {f"over_limit__{c}": F.count_if(F.char_length(F.col(c)) > n) for c, n in limits.items()}


def control_totals(df: DataFrame, leave_out: Sequence[str] = ("etl_loaded_at",)) -> dict[str, Column]:
    """Aggregate columns that prove a copy is complete: NULLs in all columns, and characters in all text columns."""
    fields = [f for f in df.schema.fields if f.name not in leave_out]
    total = lambda each: F.coalesce(F.sum(reduce(Column.__add__, each)), F.lit(0)).cast("bigint") if each else F.lit(0).cast("bigint")
    return {"null_values": total([F.col(f.name).isNull().cast("bigint") for f in fields]),
            "text_characters": total([F.coalesce(F.char_length(F.col(f.name)), F.lit(0)).cast("bigint")
                                      for f in fields if isinstance(f.dataType, T.StringType)])}


def check_observed_lengths(metrics: Mapping[str, int]) -> None:
    """Fail when the observed over-limit counts of a written table are not all zero."""
    over = {k.split("__", 1)[1]: v for k, v in metrics.items() if k.startswith("over_limit__") and v}
    if over:
        raise LoadCheckError(f"text over its column limit: {over}")


def check_lengths(limits: Mapping[str, int]):
    """A store check that fails when any text is longer than its column's limit."""

    def _check(df: DataFrame) -> None:
        over = [r.asDict() for r in length_measures(df, limits).where(F.col("over_limit") > 0).collect()]
        if over:
            raise LoadCheckError(f"text over its column limit: {over}")

    return _check


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, empty strings, exact distinct values and longest text.

    Columns are stacked into (column, value-as-text) pairs so the whole table
    is profiled by one aggregation with a single distinct count: Spark
    combines (column, value) pairs map-side, shuffles them once and counts
    them per column.  Casting to text keeps distinct values distinct for the
    integer, decimal, date and text columns of the sources.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                 F.lit(c in text_cols).alias("is_text"))
        for c in df.columns])).alias("p")).select("p.*")
    v = F.col("v")
    out = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(v.isNull()).cast("bigint").alias("nulls"),
        F.count_if(F.col("is_text") & (v == F.lit(""))).cast("bigint").alias("blanks"),
        F.count_distinct(v).cast("bigint").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length(v))).cast("int").alias("max_length"))
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                      "distinct_values", "max_length")
