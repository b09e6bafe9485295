"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source has a budget of words.  A budget of several times the source's size
takes every document that many times (complete epochs); what is left is a
weighted random sample without replacement: each document draws the key
-ln(u) / weight, and documents are taken in key order until the budget is used.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.ranks import running_total, unit_hash
from tellerlake.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Sampling weights of documents labelled good and bad; others weigh 1.
GOOD, BAD = 2.0, 0.5


def source_targets(sources: DataFrame, most_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on again, and
    share the sum of all sizes.  None gets more than ``most_epochs`` times its
    size; what is above goes to the others by weight.  With sources in order of
    limit / weight, those at their limit come first, so one pass finds the
    share per unit of weight of the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(order) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights) + 1))
    sources = sources.withColumn("most", F.col("source_size") * float(most_epochs))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    share = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    sources = sources.withColumn("share", share)
    open_share = F.min(F.when(F.col("share") <= F.col("most") / F.col("weight"), F.struct(F.col("most") / F.col("weight"), "share"))).over(whole)["share"]
    return sources.select("source", "source_size", F.least("most", open_share * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, labels: DataFrame | None = None, seed: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, taken.

    ``size`` is the number of words (0 for NULL), ``taken`` how many words the
    mix takes of the document, repeats counted, at most three times its size.
    Each source's budget is met to the word: of the last document taken, only
    the first words count.  ``labels`` (doc_id, quality) raises or lowers a
    document's chance; the best label counts if there are several.  The result
    has the columns ``keep`` of ``docs`` too.
    """
    rows = docs.select(*keep, "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                       unit_hash(F.lit(seed), "doc_id", "text").alias("u"))
    if labels is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        best = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
        rows = rows.join(best, "doc_id", "left").withColumn(
            "weight", F.when(F.col("quality") >= 1, GOOD).when(F.col("quality") <= 0, BAD).otherwise(1.0)).drop("quality")
    # 1 - exp(-key) keeps the order of the keys and lies between 0 and 1
    rows = saved(rows.withColumn("at", 1 - F.pow("u", 1 / F.col("weight"))).drop("u", "weight"), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = saved(targets.withColumn("source_id", F.xxhash64("source", F.col("source").isNull())), "targets").withColumnRenamed("source", "of")
    ordered = running_total(rows.withColumn("source_id", F.xxhash64("source", F.col("source").isNull())),
                            ["source_id"], "at", ["doc_id", "size"], F.col("size"), rows.count())
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    again = F.greatest(F.lit(0), F.least("size", F.round(left).cast("bigint") - F.col("before")))
    return ordered.join(targets, "source_id").select(
        *keep, "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), (F.col("size") * epochs + again).cast("bigint").alias("taken"))
