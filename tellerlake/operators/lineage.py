"""Cutting lineage in iterative jobs.

Iterative plans grow with every round; a reliable checkpoint writes the
current result to the cluster's shared checkpoint folder and restarts the
lineage from there, so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    Where neither is set, only a session whose tasks run inside the calling
    process gets a new temporary folder; a cluster has to name a shared one.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir (a shared, durable location) on the session")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="checkpoints-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a fresh lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
