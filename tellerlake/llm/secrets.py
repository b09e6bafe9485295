"""Finding credentials in texts, also weak ones that only count together.

Three kinds of secrets are told by their form alone: assigned values
(``token = ...``), access-key ids and long hexadecimal strings.  Others look
like ordinary text: a login, a short password, the address of a server, a bare
key.  Such weak candidates are reported only where complementary parts of one
credential stand close together; an interval join finds them.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Every kind of span and its pattern; the order breaks ties between spans with the same start.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "login": r"""(?i)\b(?:user(?:_?name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?i)\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+""",
}
KINDS = [*PATTERNS, "short"]
BASE = ("assign", "access", "hex")
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "key", "short")
#: Characters of an assigned value that make it a secret by itself, and those of one that needs a login beside it.
LONG, SHORT = 8, 4
#: Characters that may lie between the parts of one credential.
SCOPE = 200


def _matches(text: Column, kind: str) -> Column:
    """For each match of a kind in order: characters since the match before, its length, and the kind it counts as (or none)."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))

    def place(pair: Column) -> Column:
        match = pair["found"]
        counts_as = F.lit(kind)
        if kind == "assign":
            value = F.char_length(F.regexp_extract(match, ASSIGN, 2))
            counts_as = F.when(value >= LONG, "assign").when(value >= SHORT, "short")
        return F.struct(F.lit(KINDS.index(kind)).alias("pattern"), F.char_length(pair["gaps"]).alias("gap"),
                        F.char_length(match).alias("length"), counts_as.alias("kind"))

    pairs = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gaps"), found.alias("found"))
    return F.when(text.rlike(PATTERNS[kind]), F.transform(F.filter(pairs, lambda p: p["found"].isNotNull()), place))


def _near(spans: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The spans with one of ``others`` at most ``scope`` characters away, in the same text."""
    stripes = lambda first, last: F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))
    left = spans.withColumn("stripe", stripes(F.col("start") - scope, F.col("end") + scope))
    right = others.select("row", F.col("start").alias("from"), F.col("end").alias("to"), stripes(F.col("start"), F.col("end")).alias("stripe"))
    close = (left["row"] == right["row"]) & (left["stripe"] == right["stripe"]) & (
        left["start"] <= right["to"] + scope) & (right["from"] <= left["end"] + scope)
    return left.join(right, close, "left_semi").drop("stripe").distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, kind, end) in order of start.

    Places are code points of the text, ``end`` exclusive.  ``assign``,
    ``access`` and ``hex`` are always reported.  ``login`` needs a secret of any
    kind within ``scope`` characters; ``key`` (a bare 40-character key) and
    ``short`` (an assigned value of 4 to 7 characters) need an access id or a
    login there, ``endpoint`` needs both.  A NULL or empty text has no spans.
    Every row is searched by itself, whatever its doc_id; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    every = F.concat(*[F.coalesce(_matches(text, kind), F.array()) for kind in PATTERNS])
    found = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row"), every.alias("matches")), "matches")
    before = Window.partitionBy("row", "match.pattern").orderBy("place")
    each = found.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("place", "match"))
    each = each.withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(before)).where("match.kind is not null")
    spans = saved(each.select("row", "match.kind", (F.col("end") - F.col("match.length")).alias("start"), "end"), "spans")

    of = lambda *kinds: spans.where(F.col("kind").isin(*kinds))
    base, identifiers, secrets = of(*BASE), of(*IDENTIFIERS), of(*SECRETS)
    # A bare key that is one of the base spans already is not a candidate of its own.
    keys = of("key", "short").join(base.select("row", "start", "end"), ["row", "start", "end"], "left_anti").select(*spans.columns)
    weak = _near(of("login"), secrets, scope).unionByName(_near(keys, identifiers, scope)).unionByName(
        _near(_near(of("endpoint"), identifiers, scope), secrets, scope))
    order = F.element_at(F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)]), F.col("kind"))
    reported = base.unionByName(weak).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("spans"))
    spans = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "row").join(reported, "row", "left").select("doc_id", spans.alias("spans"))
