"""Access to the landed raw extracts.

Each extract is one Parquet dataset named ``<name>.parquet`` (a file or a
folder of part files) under a source root.  Reads are lazy: the plans that use
them decide which columns and rows reach the scan, so Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_branches", "raw_channels", "raw_holidays", "raw_customers", "raw_accounts",
    "raw_transactions", "raw_fraud_labels", "raw_churn", "raw_feed",
)


class RawSource:
    """Lazy reader of the raw extracts under one root folder or URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("raw_"):
            return self.table(name)
        raise AttributeError(name)


def source(spark: SparkSession, root: str) -> RawSource:
    return RawSource(spark, os.fspath(root))
