"""Stages of the corpus pipeline decide on rows, whatever their ids."""

from __future__ import annotations

import tempfile

from tellerlake.llm import stages


def test_rows_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{word}{k}" for k in "abcdefghijkl") for word in ("sun", "moon", "star", "rain", "snow")]
    leak = "Which river runs through the old town before it meets the wide grey sea beyond the hills?"
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (5, texts[4]), (None, leak), (7, "12")]
    docs = spark.createDataFrame([(*r, "en", "web") for r in rows], "doc_id bigint, text string, lang string, source string")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(7, 1)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    for stage in (stages.keep_identified_languages, stages.drop_near_duplicates, stages.drop_benchmark_leaks, stages.mix_sources):
        docs = stage(spark, docs, folder)
    want = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (5, texts[4])]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(want, key=str)


def test_documents_without_labels_stay(spark):
    rows = [(k, f"some words about number {k}", None, "web") for k in range(9)] + [(9, "12 + 3", None, "web"), (10, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = stages.keep_identified_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(9)) and kept.columns == docs.columns
