"""Upsert by key for Parquet tables.

Spark cannot MERGE INTO plain Parquet, so an upsert builds the new table
version: the stored rows whose key is not updated, plus every incoming row.
Applying the same updates again gives the same table.  Publish the result
through the table store so readers switch versions atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The incoming row wins for every key it carries; all other stored rows stay."""
    keys = list(keys)
    kept = target.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
