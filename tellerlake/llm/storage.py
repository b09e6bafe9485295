"""Intermediate tables in the cluster's shared checkpoint folder.

A table that several later steps read is written once as Parquet, so a lost
executor re-reads files instead of recomputing the steps before them, and the
rows (and anything numbered in them) stay the same however often they are read.
An operator marked ``tidy`` stores its result and removes the tables that it
wrote on the way there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tellerlake.operators.lineage import shared_folder

#: Whether Spark removes the shuffle files of a query as soon as it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used before."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    Later steps read the stored rows, so the shuffle files behind them are freed
    at once; otherwise they would fill the disks until the driver collects garbage.
    """
    path, conf = new_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the operator's result, then remove the tables that ``saved`` wrote for it."""
    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        own: list[str] = []
        outside = _written.set(own)
        try:
            made = operator(*args, **kwargs)
        finally:
            _written.reset(outside)
        result = saved(made, operator.__name__)
        jvm, conf = made.sparkSession._jvm, made.sparkSession._jsparkSession.sessionState().newHadoopConf()
        for path in own:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        return result
    return run
