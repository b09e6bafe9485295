"""A versioned table store on plain Parquet folders.

Parquet tables cannot be replaced atomically: an overwrite deletes the old
files before the new ones are complete, so a failed write leaves an empty
table.  The store therefore never overwrites.  Each write goes to a new
version folder ``<root>/<table>/<version>``; once the data is written and its
checks pass, one row per table is appended to the manifest
``<root>/_manifest`` in a single small Parquet commit.  Readers take the
newest manifest entry of a table, so they see either the old or the new
version, never a partial one, and a failed or interrupted write leaves the
previous version current.  Publishing several tables in one manifest append
makes them change together.

A table that is updated by key need not be written anew for every update.
``stage_changes`` writes only the rows that an update adds or replaces; readers
get the latest row of each key from the last whole version and all changes
since, and ``compact`` folds them into a new whole version.

Old versions stay on storage; pruning them is left to the operator's
retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    # Only for changes: the table's key columns and the columns whose largest values mark its latest row.
    T.StructField("keys", T.StringType(), True),
    T.StructField("latest_by", T.StringType(), True),
])

#: Column of stored changes that tells which were published first; readers never see it.
APPLIED = "_applied"
#: Version prefix of a whole version that only folds in earlier changes.
COMPACTED = "compacted"

Check = Callable[[DataFrame], None]


class LoadCheckError(RuntimeError):
    """A table failed a load check; it was not published."""


@dataclass
class StagedTable:
    """A table written to its version folder but not yet published."""

    name: str
    version: str
    path: str
    rows: int
    metrics: dict | None = None
    keys: str | None = None
    latest_by: str | None = None


class TableStore:
    """Versioned Parquet tables under one root folder or URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- writing -------------------------------------------------------
    def stage(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              version: str | None = None, metrics: dict[str, Column] | None = None) -> StagedTable:
        """Write ``df`` to a fresh version folder, counting rows and any extra ``metrics`` during the write.

        ``version`` names the folder; streaming sinks pass one derived from the
        micro-batch id and a fresh suffix, so a replayed batch never collides
        with a half-written earlier attempt.  ``metrics`` are aggregate
        columns observed in the same pass (for example values over a length
        limit), so checks on them cost no second read.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%f")
        version = (version or stamp) + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/{version}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        observed = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (metrics or {}).items()]
        writer = df.observe(obs, *observed).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        got = dict(obs.get)
        return StagedTable(name, version, path, int(got.pop("rows")), got)

    def stage_changes(self, name: str, df: DataFrame, keys: Sequence[str], latest_by: Sequence[str], piece: str, marker: str,
                      metrics: dict[str, Column] | None = None) -> list[StagedTable]:
        """Write rows that add to or replace those of ``name`` with the same keys; one staged change per value of ``piece``.

        ``df`` has each key once per piece (a delivered file, say), and every
        piece becomes a version named ``marker`` + its value.  Of several rows
        with one key, readers take the one with the largest ``latest_by``, and
        the one published first if they are equal.
        """
        applied = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1e6)
        # Rebalancing gives each piece files of a fair size, however many tasks hold some of its rows.
        df = df.withColumns({"_piece": F.coalesce(F.col(piece).cast("string"), F.lit("")), APPLIED: F.lit(applied)}).hint("rebalance", "_piece")
        whole = self.stage(name, df, ["_piece"], version=marker, metrics=metrics)
        stored = self.spark.read.parquet(whole.path) if whole.rows else df.limit(0)
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        folder = F.regexp_extract(path, r"(_piece=[^/]*)/[^/]*$", 1)
        pieces = stored.groupBy(folder.alias("folder"), piece).agg(F.count(F.lit(1)).alias("n")).collect() if whole.rows else []     # one row per piece
        return [StagedTable(name, f"{marker}{p[piece]}-{uuid.uuid4().hex[:8]}", f"{whole.path}/{p['folder']}", p["n"], whole.metrics,
                            ",".join(keys), ",".join(latest_by)) for p in sorted(pieces, key=lambda p: str(p[piece]))]

    def compact(self, name: str) -> None:
        """Fold all published changes of ``name`` into one whole version with the same rows."""
        if self._since_whole(name)[1:]:
            self.write(name, self.read(name), version=COMPACTED)

    def check(self, staged: StagedTable, checks: Iterable[Check]) -> None:
        """Run checks against the written data; any failure raises LoadCheckError."""
        written = self.spark.read.parquet(staged.path)
        for chk in checks:
            chk(written)

    def publish(self, staged: Sequence[StagedTable]) -> None:
        """Make staged versions current, all in one manifest commit."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(s.name, s.version, s.path, s.rows, now, s.keys, s.latest_by) for s in staged]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/{MANIFEST}"))

    def write(self, name: str, df: DataFrame, checks: Iterable[Check] = (),
              partition_by: Sequence[str] = (), version: str | None = None) -> int:
        """Stage, check and publish one table; returns the rows written."""
        staged = self.stage(name, df, partition_by, version)
        self.check(staged, checks)
        self.publish([staged])
        return staged.rows

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Publish an empty version of ``name`` unless one exists; existing rows stay. True if created."""
        if self.exists(name):
            return False
        self.write(name, self.spark.createDataFrame([], schema))
        return True

    def recreate(self, name: str, schema: T.StructType) -> None:
        """Publish an empty version of ``name``; earlier versions stay on storage but are no longer current."""
        self.write(name, self.spark.createDataFrame([], schema))

    # -- reading -------------------------------------------------------
    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/{MANIFEST}")
        except Exception as exc:  # no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self, name: str) -> dict | None:
        """The newest published entry of ``name`` (a tiny driver-side read), or None."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = (manifest.where(F.col("table_name") == name)
               .orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect())
        return row[0].asDict() if row else None

    @staticmethod
    def _prefix(version: Column) -> Column:
        # Version folder names are "<prefix>-<8 random hex digits>".
        return F.regexp_extract(version, r"^(.*)-[0-9a-f]{8}$", 1)

    def has_version(self, name: str, prefix: str) -> bool:
        """Whether a version of ``name`` with this prefix was published (one-row lookup)."""
        manifest = self._manifest()
        if manifest is None:
            return False
        hit = manifest.where((F.col("table_name") == name) & F.col("version").startswith(f"{prefix}-"))
        return bool(hit.limit(1).count())

    def merged_since_replaced(self, name: str, marker: str) -> set[str]:
        """What the changes named ``marker`` + something were made from, since the table was last replaced as a whole.

        One short name per merge reaches the driver.
        """
        manifest = self._manifest()
        if manifest is None:
            return set()
        own = manifest.where(F.col("table_name") == name).select(self._prefix(F.col("version")).alias("prefix"), "committed_at", "keys")
        replaced = own.where(F.col("keys").isNull() & (F.col("prefix") != COMPACTED)).agg(F.max("committed_at")).first()[0]
        merges = own.where(F.col("prefix").startswith(marker))
        if replaced is not None:
            merges = merges.where(F.col("committed_at") > F.lit(replaced))
        return {r[0][len(marker):] for r in merges.select("prefix").distinct().collect()}

    def read_published(self, name: str) -> DataFrame | None:
        """Rows of every published version of ``name`` together (for append-style tables).

        Files are matched to published versions by a semi join on their
        folder name, so unpublished attempts are skipped and no list of
        versions is gathered on the driver.
        """
        manifest = self._manifest()
        if manifest is None or not self.exists(name):
            return None
        files = (self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/{name}")
                 .withColumn("_version", F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)))
        published = manifest.where(F.col("table_name") == name).select(F.col("version").alias("_version"))
        return files.join(published, "_version", "left_semi").drop("_version")

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def _since_whole(self, name: str) -> list[Row]:
        """Manifest rows of the last whole version of ``name``, if any, and of all changes since: one per change until compaction."""
        manifest = self._manifest()
        if manifest is None:
            return []
        own = manifest.where(F.col("table_name") == name)
        whole = own.where("keys is null").orderBy(F.desc("committed_at"), F.desc("version")).limit(1)
        since = own.join(F.broadcast(whole.select(F.col("committed_at").alias("_from"))), F.lit(True), "left").where(
            "keys is not null and (_from is null or committed_at > _from)").drop("_from")
        return sorted(whole.unionByName(since).collect(), key=lambda r: (r["keys"] is not None, r["committed_at"]))

    def read(self, name: str) -> DataFrame:
        entries = self._since_whole(name)
        if not entries:
            raise LookupError(f"table {name!r} has no published version under {self.root}")
        wholes = [self.spark.read.parquet(e["path"]) for e in entries if e["keys"] is None]
        changes = [e for e in entries if e["keys"] is not None]
        if not changes:
            return wholes[0]
        rows = self.spark.read.option("recursiveFileLookup", "true").parquet(*[e["path"] for e in changes])
        columns = [c for c in rows.columns if c != APPLIED]
        keys, latest_by = changes[-1]["keys"].split(","), changes[-1]["latest_by"].split(",")
        for whole in wholes:        # its rows came first; a column it lacks is NULL and counts as the oldest
            rows = rows.unionByName(whole.withColumn(APPLIED, F.lit(0).cast("bigint")), allowMissingColumns=True)
        rest = [c for c in columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*latest_by, -F.col(APPLIED))).alias("_row"))
        return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*columns)

    def rows(self, name: str) -> int:
        entries = self._since_whole(name)
        return self.read(name).count() if entries[1:] or (entries and entries[0]["keys"]) else int(entries[0]["rows"]) if entries else 0
