"""Preparing text corpora for language-model training: de-duplication, language identification,
scoring, decontamination, mixing, sharding and token output."""
