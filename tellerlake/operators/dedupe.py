"""One row per key.

``first_per_key`` keeps, for every key, the whole row with the smallest order
value.  It is an aggregation with ``min_by`` over a struct of the row, so
Spark combines map-side before the shuffle: a key that holds a third of all
rows is reduced to one row per map task instead of being sorted in one task,
as a window with ``row_number`` would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the smallest ``order_by`` for each key; NULL keys form one group."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_by)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows that have a NULL in any key column."""
    return df.dropna(subset=list(keys))
