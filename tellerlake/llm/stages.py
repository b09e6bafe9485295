"""Stages of the corpus pipeline: each applies one operator's decisions to the documents it is given.

A stage takes (spark, docs, sf_dir) and works on all rows of ``docs``; companion
tables come from ``sf_dir``.  All but the last return the columns of ``docs``.
Decisions are made for rows, not ids: rows without a doc_id, and different texts
that share one, are documents of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm import decontamination, language, minhash, mixing, sharding
from tellerlake.llm.storage import saved


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, the same whenever it is read.

    A stored table is always read in the same pieces, so its rows can be counted
    as they are read; anything else is stored first.
    """
    try:
        docs.select("_metadata.file_path")
    except AnalysisException:
        docs = saved(docs, "documents")
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _by_row(rows: DataFrame) -> DataFrame:
    """The same documents with the row's number as doc_id."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None) -> DataFrame:
    """Drop documents without a letter, and those whose language is doubtful or not one of ``languages``.

    A language is doubtful if all others together are more likely.  Without any
    labelled document no language is known, and only those without a letter go.
    """
    found = language.identify_language(docs, whole=True)
    wanted = F.col("score") > 0.5
    if languages is not None:
        wanted &= F.col("lang_pred").isin(list(languages))
    told = found.where(F.col("whole.text").rlike(r"\p{L}") & ((F.col("lang_pred") == "und") | wanted))
    return told.select(*[F.col("whole")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies; documents without words all stay."""
    rows = _numbered(docs)
    groups = minhash.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    rows = _numbered(docs)
    leaks = decontamination.find_leaks(_by_row(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    # Stored, the list of leaks has a known size; while it is small, Spark need not move the documents to drop them.
    leaks = saved(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources wants it: not at all, or up to three times.

    The last document of a source's budget is taken whole.
    """
    rows = _numbered(docs)
    taken = mixing.mix_sources(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), keep=["_row"])
    times = taken.where("taken > 0").select("_row", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    repeated = rows.join(times, "_row").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document of the mix: its shard and slot."""
    return sharding.shard_documents(docs)
