"""The streaming jobs."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tellerlake.functions import strict_timestamp
from tellerlake.plans import feed as feedplan
from tellerlake.plans import reports, star
from tellerlake.plans.jobs import stage_feed
from tellerlake.sources.store import TableStore

RAW_TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_code", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("transaction_at", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("balance_before", T.StringType()),
    T.StructField("balance_after", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reference_no", T.StringType()),
])

RAW_DELIVERIES_SCHEMA = T.StructType(
    [T.StructField("delivery_line", T.LongType()), T.StructField("delivery_file", T.StringType()), T.StructField("change_type", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("transaction_id", "account_id", "channel_id")]
    + [T.StructField(c, T.StringType()) for c in ("transaction_date", "transaction_at", "transaction_type", "amount", "status")])

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(h, T.StringType()) for h in feedplan.FEED_HEADER]
    + [T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())])


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _batch_version(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch of one stream: another stream into the same table has another checkpoint."""
    return f"s{zlib.crc32(checkpoint.rstrip('/').encode()):08x}b{batch_id:012d}"


# -- daily totals ------------------------------------------------------------

def start_daily_totals(txn_stream: DataFrame, calendar: DataFrame, store: TableStore, checkpoint: str,
                       table: str = "daily_totals", until_done: bool = True) -> StreamingQuery:
    """Keep the daily successful count and value current as transactions arrive.

    The aggregation's state holds one row per calendar day (bounded by the
    calendar span), so there is no watermark: a row dated long before rows
    already seen still updates its day.  Each micro-batch publishes the
    complete daily table as a version named by its batch id; a batch replayed
    after a restart finds its version published and is skipped.
    """
    typed = star.typed_transactions(txn_stream)
    per_day = (star.successful(typed).join(F.broadcast(calendar), "date_id")
               .groupBy("date_id", "year", "month", "week_of_year", "full_date")
               .agg(F.count(F.lit(1)).alias("total_volume"), F.sum("amount").alias("total_value")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(checkpoint, batch_id)
        if store.has_version(table, version):
            return
        out = batch.select("year", "month", "week_of_year", "full_date", "total_volume",
                           F.col("total_value").cast("decimal(28,2)").alias("total_value"))
        store.write(table, out, version=version)

    query = (per_day.writeStream.outputMode("complete").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, until_done)


# -- fraud watchlist -----------------------------------------------------------

def start_fraud_watchlist(txn_stream: DataFrame, raw_fraud_labels: DataFrame, customers: DataFrame,
                          channels: DataFrame, sink_path: str, checkpoint: str,
                          threshold: int = reports.FRAUD_THRESHOLD, until_done: bool = True) -> StreamingQuery:
    """Append watchlist rows as transactions arrive, through Spark's exactly-once Parquet file sink.

    Labels, customers and channels are static tables joined to each
    micro-batch; the rule and columns are the batch watchlist's.  Pass the
    published dimension tables (for example ``store.read("dim_customers")``)
    so each micro-batch joins stored rows rather than rebuilding the
    dimension from its raw extract.
    """
    labelled = typed_stream_labelled(txn_stream, raw_fraud_labels)
    risky = labelled.where(F.col("is_fraud")
                           | ((F.col("status") == "FAILED") & (F.col("amount") > F.lit(threshold))))
    joined = (risky.join(customers.select("customer_id", "full_name"), "customer_id")
              .join(star.small_dimension(channels.select("channel_id", "channel_name")), "channel_id"))
    out = joined.select("transaction_id", "transaction_code", "full_name", "channel_name", "amount", "status",
                        "is_fraud", "fraud_type", "fraud_score", "flagged_at")
    query = (out.writeStream.outputMode("append").format("parquet").option("path", sink_path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, until_done)


def typed_stream_labelled(txn_stream: DataFrame, raw_fraud_labels: DataFrame) -> DataFrame:
    """A transaction stream typed and labelled as in the fact (stream-static left join on the label key)."""
    joined = star.typed_transactions(txn_stream).join(star.typed_labels(raw_fraud_labels), "transaction_id", "left")
    return joined.withColumn("is_fraud", F.coalesce(F.col("_label_is_fraud"), F.lit(False))).drop("_label_is_fraud")


# -- late-row audit -------------------------------------------------------------

LATE_ROW_SCHEMA = T.StructType([
    T.StructField("delivery_line", T.LongType()),
    T.StructField("delivery_file", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_at", T.TimestampNTZType()),
    T.StructField("watermark", T.TimestampNTZType()),
    T.StructField("seconds_late", T.LongType()),
])

#: Event times from here on lie after the calendar and never move the watermark.
CALENDAR_END = dt.datetime(2026, 1, 1)


def start_late_row_audit(deliveries: DataFrame, store: TableStore, checkpoint: str,
                         delay: dt.timedelta = dt.timedelta(days=7), table: str = "late_rows",
                         until_done: bool = True) -> StreamingQuery:
    """Record new transactions that arrive after the event-time watermark has passed them.

    The stream brings whole delivery files in name order.  A file's watermark
    is the latest event time of all earlier files minus ``delay``; lines with
    an earlier event time are late.  The latest event time is kept in the store
    (table ``<table>_progress``) and published together with the batch's late
    rows, so a batch replayed after a stop is recognised and skipped.
    """
    spark, progress_table = deliveries.sparkSession, f"{table}_progress"

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(checkpoint, batch_id)
        if store.has_version(progress_table, version):
            return
        new = batch.where("change_type = 'NEW'").select(
            "delivery_line", "delivery_file", "transaction_id", strict_timestamp("transaction_at", "transaction_at").alias("transaction_at"))
        seen = store.read(progress_table).first()["latest"] if store.exists(progress_table) else None
        marks = []
        counts = F.max(F.when(F.col("transaction_at") < F.lit(CALENDAR_END).cast("timestamp_ntz"), F.col("transaction_at")))
        for file, latest in new.groupBy("delivery_file").agg(counts).orderBy("delivery_file").collect():     # one row per file
            if seen is not None:
                marks.append((file, seen - delay))
            seen = max((x for x in (seen, latest) if x is not None), default=None)
        watermarks = spark.createDataFrame(marks, "delivery_file string, watermark timestamp_ntz")
        late = new.join(F.broadcast(watermarks), "delivery_file").where("transaction_at < watermark").withColumn(
            "seconds_late", F.timestamp_diff("SECOND", "transaction_at", "watermark")).select(*LATE_ROW_SCHEMA.fieldNames())
        progress = spark.createDataFrame([(seen,)], "latest timestamp_ntz")
        store.publish([store.stage(f"{table}_batches", late, version=version), store.stage(progress_table, progress, version=version)])

    query = (deliveries.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, until_done)


def late_rows(store: TableStore, table: str = "late_rows") -> DataFrame:
    """All late rows recorded so far (one published version per micro-batch)."""
    rows = store.read_published(f"{table}_batches")
    if rows is None:
        return store.spark.createDataFrame([], LATE_ROW_SCHEMA)
    return rows.select(*LATE_ROW_SCHEMA.fieldNames())


# -- feed upsert ----------------------------------------------------------------

#: Micro-batches whose changes are folded into one whole version.
COMPACT_EVERY = 50


def start_feed_upsert(feed_stream: DataFrame, store: TableStore, checkpoint: str,
                      until_done: bool = True) -> StreamingQuery:
    """Keep trx_sample current by upserting each delivered feed file.

    A micro-batch publishes only its own rows; readers take those of the latest
    delivery per transaction id, and the stored row on a tie.  A replayed batch
    is recognised, and a file delivered twice changes nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(checkpoint, batch_id)
        if store.has_version("trx_sample", version):
            return
        if staged := stage_feed(store, batch, f"{version}-"):
            store.publish(staged)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store.compact("trx_sample")

    query = (feed_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, until_done)
