"""Hourly update counts maintained over the change stream.

Changes may arrive late and may be redelivered. No watermark is set, so a change
counts however late it comes; the state is one id per change and one row per
hour. Every micro-batch emits the windows
it changed (update mode); they are appended to a window log tagged with the
batch id, and the current table is each window's row from its latest batch.
A retried batch recomputes the same rows, so a repeated append is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetdesk.functions import expressions as X
from fleetdesk.operators import changes as C


def hourly_counts_stream(changes: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining per-hour counts; the window log goes to ``out``."""
    events = changes.withColumn("_event_ts", X.utc_instant(F.col("ts")))
    deduped = events.dropDuplicates(["change_id"])
    counts = deduped.groupBy(F.window("_event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.sum(F.size(F.array_distinct("request_ids"))).cast("long").alias("n_touches"),
        F.sum(C.names_trigger().cast("int")).cast("long").alias("n_billing"),
    )
    rows = counts.select(
        X.utc_wall_clock(F.col("w.start")).alias("window_start"), "n_changes", "n_touches", "n_billing"
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName("hourly_changes").start()


def current_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The window table: each window's counts from its latest batch."""
    log = spark.read.parquet(out)
    latest = F.max_by(F.struct("n_changes", "n_touches", "n_billing"), "batch_id")
    return log.groupBy("window_start").agg(latest.alias("c")).select("window_start", "c.*")
