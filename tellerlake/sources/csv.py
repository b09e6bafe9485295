"""CSV extracts: ad hoc scans and staging by header name.

Staging reads every field as text and binds columns by the header of each
file, not by position, so files that order their columns differently can be
mixed; an expected column missing from a header becomes NULL and an unexpected
one is an error.  Quoted fields with doubled quotes are read as one field, leading zeros
of identifiers are kept, and the usual missing-value tokens become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerlake.functions import lenient_whole_number, strict_date, strict_decimal, strict_timestamp
from tellerlake.schemas import RAW_SCHEMAS
from tellerlake.sources.raw import RAW_TABLES, RawSource

# Text read as missing by default: the empty string and the common NA spellings.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def _reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
            .option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST"))


def csv_scan(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read CSV with a header and inferred types (for exploration; loads use ``stage_text``)."""
    return _reader(spark, multi_line).option("inferSchema", "true").csv(path)


def _missing_to_null(c: Column, tokens: Sequence[str]) -> Column:
    return F.when(~c.isin(list(tokens)), c)


def headers(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> dict[tuple[str, ...], list[str]]:
    """The files of an extract by their header.

    Only names and headers reach the caller: one small read per file, several at a time.
    """
    files = [r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("path").collect()]
    reader = _reader(spark, multi_line).option("inferSchema", "false")
    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(lambda f: tuple(reader.csv(f).columns), files), strict=True):
            by_header.setdefault(names, []).append(file)
    return by_header


def stage_text(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
               multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Land a CSV extract as text columns bound by header name, with missing-value tokens as NULL.

    ``multi_line`` allows line breaks inside quoted fields.  Such a file is read
    by one task, so large extracts should then come in several files.
    """
    parts = []
    for names, files in headers(spark, path, multi_line).items():
        unknown = [c for c in names if c not in columns]
        if unknown:
            raise ValueError(f"unexpected columns in {files[0]}: {unknown}")
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
        df = _reader(spark, multi_line).schema(schema).csv(files)
        parts.append(df.select(*[
            (_missing_to_null(F.col(c), null_tokens) if c in names else F.lit(None).cast("string")).alias(c) for c in columns]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def stage_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                multi_line: bool = False, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Land a CSV into declared types; a value that does not fit its type fails the query."""
    text = stage_text(spark, path, schema.fieldNames(), multi_line, null_tokens)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, T.StringType):
            v = c
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            parsed = lenient_whole_number(c, t.simpleString())
            v = F.coalesce(parsed, F.when(c.isNotNull(), F.raise_error(
                F.concat(F.lit(f"unreadable {f.name}: "), c))).cast(t))
        elif isinstance(t, T.DecimalType):
            v = strict_decimal(c, t.precision, t.scale, f.name)
        elif isinstance(t, T.DateType):
            v = strict_date(c, f.name)
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            v = strict_timestamp(c, f.name).cast(t)
        elif isinstance(t, T.BooleanType):
            v = F.lower(c).eqNullSafe("true")
        else:
            v = c.cast(t)
        cols.append(v.alias(f.name))
    return text.select(*cols)


class CsvSource(RawSource):
    """The raw extracts as CSV: for each table a folder ``<name>`` of files with header lines."""

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return stage_typed(self.spark, self.path(name), T.StructType.fromDDL(RAW_SCHEMAS[name]), multi_line=True)
