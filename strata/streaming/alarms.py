"""Continuous alarm ingest and live timelines.

The ingest decodes every message as it arrives and appends typed alarms to a
Parquet table partitioned by event date, which batch SQL can query while it
grows; messages that do not decode go to a quarantine table with their reason.
Both sinks are file sinks with their own checkpoints, so a restart resumes from
the last committed offsets and neither loses nor repeats a message. No watermark
is set: late and repeated alarms are kept, as the batch reports count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.alarms import decode_alarms

ALARM_TABLE_COLUMNS = ("record_offset", "event_time", "node", "alarm", "event_date")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def ingest_alarms(feed: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str,
                  available_now: bool = True, interval: str | None = None,
                  max_records_per_file: int = 1_000_000) -> list[StreamingQuery]:
    """Start the alarm and quarantine sinks over the streaming ``feed``."""
    decoded = decode_alarms(feed)
    alarms = (decoded.where(F.col("reason").isNull())
              .select("record_offset", "event_time", "node", "alarm", F.to_date("event_time").alias("event_date")))
    rejected = decoded.where(F.col("reason").isNotNull()).select("record_offset", "value", "reason")
    good = _trigger(alarms.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", f"{checkpoint_root}/alarms")
                    .option("maxRecordsPerFile", max_records_per_file)
                    .partitionBy("event_date"), available_now, interval).start(table_path)
    bad = _trigger(rejected.writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", f"{checkpoint_root}/quarantine"),
                   available_now, interval).start(quarantine_path)
    return [good, bad]


def hourly_counts_watermarked(alarms: DataFrame, sink_path: str, checkpoint: str, delay: str = "1 hour",
                              bucket: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Hourly counts with bounded state: alarms later than ``delay`` behind the newest
    event time seen are dropped, and a bucket's state is freed once the watermark passes
    its end. Every trigger writes the present count of each bucket that changed, so hours still
    open are there too; ``hourly_counts`` reads the newest count of each."""
    counts = (alarms.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", bucket).alias("w"))
              .agg(F.count(F.lit(1)).alias("alarms"))
              .select(F.col("w.start").alias("bucket_start"), "alarms"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(sink_path)))
    return _trigger(writer, available_now, None).start()


def hourly_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The newest count per bucket. Counts only grow, so that is the largest one written,
    also where a restart wrote a batch twice."""
    return spark.read.parquet(sink_path).groupBy("bucket_start").agg(F.max("alarms").alias("alarms"))


def live_counts(alarms: DataFrame, by: list[str], query_name: str, available_now: bool = True) -> StreamingQuery:
    """Running counts per ``by`` columns kept in a queryable in-memory table
    (complete mode: every trigger publishes the full current counts)."""
    counts = alarms.groupBy(*by).agg(F.count(F.lit(1)).alias("alarms"))
    writer = counts.writeStream.format("memory").queryName(query_name).outputMode("complete")
    return _trigger(writer, available_now, None).start()
