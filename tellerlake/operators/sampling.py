"""Reproducible hash sampling.

A row is kept when a hash of (seed, key) falls under rate * 2^32.  The
decision depends only on the key, so the sample is the same whatever the
partitioning, order or number of runs, and it can be recomputed anywhere
(the hash is MD5 of the text '<seed>:<key>', first 8 hex digits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(key: str | Column, seed: int) -> Column:
    """The unsigned 32-bit number in the first 8 hex digits of md5('<seed>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_sample(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Rows whose key hashes below ``rate`` * 2^32."""
    return df.where(hash_fraction(key, seed).cast("double") < F.lit(rate * 2.0 ** 32))
