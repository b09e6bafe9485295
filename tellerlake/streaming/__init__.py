"""Structured Streaming jobs: daily totals, the fraud watchlist, the late-row audit and the feed upsert.

Each job reads new files from a landing folder, keeps its progress in a
checkpoint folder (Spark's offset and commit logs, plus state for
aggregations) and writes either through Spark's exactly-once file sink or
through ``foreachBatch`` into the versioned table store, where a replayed
micro-batch is recognised by its batch id.  Stopping a job at any point and
starting it again with the same checkpoint continues where it stopped.
"""
