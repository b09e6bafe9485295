"""The corpus pipeline: documents in, a clean, mixed and sharded corpus out.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
every stage's result as Parquet in the session's shared folder and hands the
table read back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.llm import stages
from tellerlake.llm.storage import saved

STAGES = [
    ("language", stages.keep_identified_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.mix_sources),
    ("sharding", stages.assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, in order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
