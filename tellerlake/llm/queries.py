"""The corpus operators applied to the tables of one folder, each with its production settings.

Every function takes the session and the folder that holds ``documents.parquet``
and its companions, and returns the operator's whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm import (
    decontamination, language, lines, lm_scoring, minhash, mixing, repeats, search, secrets, sharding, token_shards, vectors, whitening,
)
from tellerlake.llm.storage import new_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep of each."""
    return minhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4)


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 24 and its place there; equal texts lie together, counts differ by at most one."""
    return sharding.shard_documents(_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    return language.identify_language(_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the rest of the corpus."""
    return lm_scoring.cross_entropy_difference(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shuffled fixed-length token sequences and return the place of each sequence."""
    return token_shards.write_shards(_table(spark, sf_dir, "documents"), new_folder(spark, "token-shards"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, good documents first in line."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly, with the line that is kept instead."""
    return lines.repeated_lines(_table(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the one to keep of each."""
    return vectors.near_vectors(_table(spark, sf_dir, "embeddings"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    left = repeats.remove_repeats(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def credential_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, with a digest of those told by their form alone."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.BASE), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the four components with the largest variance, without correlation and scaled to variance 1."""
    found = whitening.whiten(_table(spark, sf_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
