"""Every version of each customer's master data.

The customer dimension keeps one row per customer; the history keeps a row for
each state the extract has shown, with the line that opened it and the one that
ended it.  An extract can be loaded in pieces: each piece closes open versions
and adds new ones, and writes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.sources.store import TableStore

TABLE, PROGRESS = "customer_history", "customer_history_progress"
KEYS = ["customer_id", "version_no"]


def versions(lines: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Versions that ``lines`` of the customer extract open, and those of ``opened`` (the last of each customer) that they close."""
    values = [c for c in lines.columns if c not in ("customer_id", "source_line")]
    rows = lines.where("customer_id is not null").select("customer_id", "source_line", *values, F.lit(None).cast("bigint").alias("version")).distinct()
    if opened is not None:
        known = opened.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
        rows = rows.unionByName(known.select("customer_id", F.col("valid_from_line").alias("source_line"), *values, F.col("version_no").alias("version")))
    own = Window.partitionBy("customer_id").orderBy("source_line")         # a customer has a few lines
    before = F.lag(F.struct(*values)).over(own)
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(values)])
    rows = rows.withColumns({"_before": before}).withColumn("changed", F.when(F.col("_before").isNotNull(), F.array_compact(changed)))
    rows = rows.where("version is not null or changed is null or size(changed) > 0")
    first = F.coalesce(F.max("version").over(Window.partitionBy("customer_id")), F.lit(1))
    rows = rows.withColumns({"version_no": first + F.row_number().over(own) - 1, "valid_to_line": F.lead("source_line").over(own)})
    return rows.where("version is null or valid_to_line is not null").select(
        "customer_id", F.col("version_no").cast("bigint").alias("version_no"), F.col("source_line").alias("valid_from_line"), "valid_to_line",
        F.array_join("changed", ",").alias("changed_columns"), *values)


def load_history(store: TableStore, raw_customers: DataFrame) -> None:
    """Add the lines of an extract that are new to the stored history; pieces have to come in line order."""
    seen = store.read(PROGRESS).first()["line"] if store.exists(PROGRESS) else None
    new = raw_customers if seen is None else raw_customers.where(F.col("source_line") > seen)
    last = new.agg(F.max("source_line").alias("line"))
    if last.first()["line"] is None:
        return
    if seen is None:
        staged = [store.stage(TABLE, versions(new))]
    else:
        history = customer_history(store)
        # A closed version keeps what changed when it was opened.
        fresh = versions(new, history.where("valid_to_line is null")).alias("v").join(
            history.select(*KEYS, F.col("changed_columns").alias("_was")), KEYS, "left")
        fresh = fresh.withColumn("changed_columns", F.coalesce("_was", "changed_columns")).drop("_was").select(*history.columns)
        staged = store.stage_changes(TABLE, fresh.withColumn("loaded_to", F.lit(seen)), KEYS, ["valid_to_line"], "loaded_to", "lines-")
    store.publish([*staged, store.stage(PROGRESS, last)])


def customer_history(store: TableStore) -> DataFrame:
    """The stored history."""
    return store.read(TABLE).drop("loaded_to")
