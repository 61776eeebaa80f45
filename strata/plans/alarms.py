"""Alarm reports over the ``alarm_feed`` table in ``base``.

The ``*_SQL`` constants state the same results in plain SQL; ``DECODED_ALARMS_SQL``
is the shared decoding step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.alarms import alarm_message, decoded_alarms, quarantined_alarms
from strata.operators import alarms as ops
from strata.sources.tables import Tables
from strata.sources.topics import consume, publish
from strata.sources.versioned import VersionedStore
from strata.sources.workspace import fresh_workspace
from strata.streaming.alarms import ALARM_TABLE_COLUMNS, hourly_counts, hourly_counts_watermarked, ingest_alarms
from strata.streaming.retries import alarms_once, keep_alarms_once
from strata.streaming.sources import table_stream

ALARM_ID_AFTER = 1_000_000
ALERT_MIN_ALARMS = 5


def _decoded(spark, base):
    return decoded_alarms(Tables(spark, base).alarm_feed)


def alarm_follow_ups(spark: SparkSession, base: str) -> DataFrame:
    """Which alarm texts are followed by which within five minutes on the same node, and how much more often than usual."""
    return ops.follow_ups(_decoded(spark, base))


def alarm_decoded(spark: SparkSession, base: str) -> DataFrame:
    """Typed alarms: every feed row that decodes."""
    return _decoded(spark, base).select("record_offset", "event_time", "node", "alarm",
                                        F.to_date("event_time").alias("event_date"))


def alarm_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows that do not decode, each with one reason."""
    return quarantined_alarms(Tables(spark, base).alarm_feed)


def alarm_counts_by_node(spark: SparkSession, base: str) -> DataFrame:
    """Alarms per node over the whole feed."""
    return ops.alarm_counts(_decoded(spark, base), ["node"])


def alarm_counts_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Alarms per alarm text over the whole feed."""
    return ops.alarm_counts(_decoded(spark, base), ["alarm"])


def alarm_counts_by_node_and_type(spark: SparkSession, base: str) -> DataFrame:
    """Alarms per node and alarm text."""
    return ops.alarm_counts(_decoded(spark, base), ["node", "alarm"])


def alarm_timeline_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Alarms per UTC hour of event time."""
    return ops.alarm_timeline(_decoded(spark, base), "1 hour").select("bucket_start", "alarms")


def alarm_timeline_by_node(spark: SparkSession, base: str) -> DataFrame:
    """Alarms per node in five-minute event-time buckets."""
    return ops.alarm_timeline(_decoded(spark, base), "5 minutes", ["node"]).select("node", "bucket_start", "alarms")


def alarm_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per event hour: alarms, alarms more than a minute late, and the worst delay."""
    return ops.late_arrivals(_decoded(spark, base))


def alarm_threshold_alerts(spark: SparkSession, base: str, min_alarms: int = ALERT_MIN_ALARMS) -> DataFrame:
    """Node-hours with more than ``min_alarms`` alarms."""
    return ops.threshold_alerts(_decoded(spark, base), min_alarms)


def alarm_top_types_per_node(spark: SparkSession, base: str) -> DataFrame:
    """The three most frequent alarm texts on each node."""
    return ops.top_types_per_node(_decoded(spark, base), 3)


def alarm_assign_ids(spark: SparkSession, base: str, after: int = ALARM_ID_AFTER) -> DataFrame:
    """Gap-free alarm ids after ``after``, in event-time order."""
    from strata.sources.workspace import shared_root
    shared_root(spark)  # the checkpoint below needs the shared folder
    return (ops.assign_ids(spark, _decoded(spark, base), after)
            .select("alarm_id", "record_offset", "event_time", "node", "alarm"))


def alarm_node_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per node: alarms, first and last event, longest silence between alarms."""
    return ops.node_activity(_decoded(spark, base))


# Largest silence inside one incident of repeated alarms, in seconds.
BURST_GAP_SECONDS = 300


def alarm_repeat_bursts(spark: SparkSession, base: str, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Incidents of the same alarm repeating on a node with gaps of at most five minutes."""
    return ops.repeat_bursts(_decoded(spark, base), gap_seconds)


def alarm_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decoded alarms encoded as one JSON message each (not yet written)."""
    return _decoded(spark, base).select("record_offset", alarm_message().alias("value"))


def alarm_publish_json(spark: SparkSession, base: str) -> DataFrame:
    """Decoded alarms published to a topic folder and read back by a consumer."""
    topic = f"{fresh_workspace(spark, 'alarm-topic')}/alarms"
    publish(alarm_messages(spark, base), topic)
    return consume(spark, topic, "record_offset bigint, value string")


def alarm_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The alarm feed read as a stream from its earliest offset, decoded and appended
    to a table partitioned by event date; returns that table once the feed is consumed."""
    root = fresh_workspace(spark, "alarm-ingest")
    queries = ingest_alarms(table_stream(spark, base, "alarm_feed"), f"{root}/alarms", f"{root}/quarantine",
                            f"{root}/checkpoints")
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/alarms").select(*ALARM_TABLE_COLUMNS)


def alarm_retries_removed(spark: SparkSession, base: str) -> DataFrame:
    """The alarm feed read as a stream, without the copies that producers sent again within a minute."""
    root = fresh_workspace(spark, "alarm-once")
    store = VersionedStore(spark, f"{root}/store")
    keep_alarms_once(table_stream(spark, base, "alarm_feed"), store, f"{root}/checkpoint").awaitTermination()
    return alarms_once(store)


def alarm_timeline_watermarked(spark: SparkSession, base: str, delay: str = "1 hour") -> DataFrame:
    """Hourly counts from a bounded-state stream: alarms arriving later than the
    watermark allows are dropped; hours still open show their present count."""
    root = fresh_workspace(spark, "alarm-watermark")
    alarms = decoded_alarms(table_stream(spark, base, "alarm_feed"))
    hourly_counts_watermarked(alarms, f"{root}/hourly", f"{root}/checkpoint", delay).awaitTermination()
    return hourly_counts(spark, f"{root}/hourly")


# ---------------------------------------------------------------- SQL statements

ALARM_REASON_SQL = """
WITH f AS (
  SELECT record_offset, received_at, value, jv, coalesce(json_type(jv) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM alarm_feed) v),
g AS (
  SELECT *,
    CASE WHEN is_object THEN
      coalesce(json_type(jv, '$.timestamp') = 'VARCHAR', false)
      AND coalesce(json_type(jv, '$.node') = 'VARCHAR', false)
      AND coalesce(json_type(jv, '$.alarm') = 'VARCHAR', false) ELSE false END AS all_strings
  FROM f),
h AS (
  SELECT *,
    CASE WHEN all_strings THEN
      coalesce(try_strptime(json_extract_string(jv, '$.timestamp'), '%Y%m%d %H:%M:%S'),
               try_strptime(json_extract_string(jv, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) END AS ts
  FROM g)
SELECT record_offset, received_at, value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT is_object THEN 'bad_json'
            WHEN NOT all_strings THEN 'missing_field'
            WHEN ts IS NULL THEN 'bad_timestamp' END AS reason,
       timezone('UTC', CAST(ts AS TIMESTAMP)) AS event_time,
       CASE WHEN all_strings THEN json_extract_string(jv, '$.node') END AS node,
       CASE WHEN all_strings THEN json_extract_string(jv, '$.alarm') END AS alarm
FROM h
"""

DECODED_ALARMS_SQL = f"""
SELECT record_offset, received_at, event_time, node, alarm FROM ({ALARM_REASON_SQL}) d WHERE reason IS NULL
"""

ALARM_STREAM_INGEST_SQL = f"""
SELECT record_offset, event_time, node, alarm, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM ({DECODED_ALARMS_SQL}) a
"""

ALARM_QUARANTINE_SQL = f"""
SELECT record_offset, value, reason FROM ({ALARM_REASON_SQL}) d WHERE reason IS NOT NULL
"""

ALARM_RETRIES_REMOVED_SQL = f"""
SELECT record_offset, event_time, node, alarm
FROM (SELECT *, lag(received_at) OVER (PARTITION BY value ORDER BY received_at, record_offset) AS sent_before
      FROM ({ALARM_REASON_SQL}) d WHERE reason IS NULL) a
WHERE sent_before IS NULL OR received_at > sent_before + INTERVAL 60 SECOND
"""

ALARM_COUNTS_BY_NODE_SQL = f"SELECT node, count(*) AS alarms FROM ({DECODED_ALARMS_SQL}) a GROUP BY node"

ALARM_COUNTS_BY_TYPE_SQL = f"SELECT alarm, count(*) AS alarms FROM ({DECODED_ALARMS_SQL}) a GROUP BY alarm"

ALARM_COUNTS_BY_NODE_AND_TYPE_SQL = f"""
SELECT node, alarm, count(*) AS alarms FROM ({DECODED_ALARMS_SQL}) a GROUP BY node, alarm
"""

ALARM_TIMELINE_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS bucket_start, count(*) AS alarms
FROM ({DECODED_ALARMS_SQL}) a GROUP BY 1
"""

ALARM_TIMELINE_BY_NODE_SQL = f"""
SELECT node, to_timestamp(floor(epoch(event_time) / 300) * 300) AS bucket_start, count(*) AS alarms
FROM ({DECODED_ALARMS_SQL}) a GROUP BY 1, 2
"""

ALARM_LATE_ARRIVALS_SQL = f"""
SELECT date_trunc('hour', event_time) AS bucket_start, count(*) AS alarms,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 60) AS late,
       max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay
FROM ({DECODED_ALARMS_SQL}) a GROUP BY 1
"""

ALARM_THRESHOLD_ALERTS_SQL = f"""
SELECT node, date_trunc('hour', event_time) AS bucket_start, count(*) AS alarms,
       count(DISTINCT alarm) AS distinct_alarms
FROM ({DECODED_ALARMS_SQL}) a GROUP BY 1, 2 HAVING count(*) > 5
"""

ALARM_TOP_TYPES_PER_NODE_SQL = f"""
SELECT node, CAST(rank AS INTEGER) AS rank, alarm, alarms FROM (
  SELECT node, alarm, alarms, row_number() OVER (PARTITION BY node ORDER BY alarms DESC, alarm) AS rank
  FROM (SELECT node, alarm, count(*) AS alarms FROM ({DECODED_ALARMS_SQL}) a GROUP BY node, alarm) c) r
WHERE rank <= 3
"""

ALARM_ASSIGN_IDS_SQL = f"""
SELECT 1000000 + row_number() OVER (ORDER BY event_time, record_offset) AS alarm_id,
       record_offset, event_time, node, alarm
FROM ({DECODED_ALARMS_SQL}) a
"""

ALARM_NODE_ACTIVITY_SQL = f"""
SELECT node, count(*) AS alarms, min(event_time) AS first_event, max(event_time) AS last_event,
       max(epoch_us(event_time) - epoch_us(prev)) / 1e6 AS longest_gap
FROM (SELECT node, event_time,
             lag(event_time) OVER (PARTITION BY node ORDER BY event_time, record_offset) AS prev
      FROM ({DECODED_ALARMS_SQL}) a) t
GROUP BY node
"""

ALARM_REPEAT_BURSTS_SQL = f"""
WITH d AS (
  SELECT node, alarm, event_time, record_offset,
         lag(event_time) OVER (PARTITION BY node, alarm ORDER BY event_time, record_offset) AS prev
  FROM ({DECODED_ALARMS_SQL}) a),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END AS st
  FROM d),
r AS (
  SELECT *, sum(st) OVER (PARTITION BY node, alarm ORDER BY event_time, record_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s)
SELECT node, alarm, min(event_time) AS incident_start, max(event_time) AS incident_end, count(*) AS alarms
FROM r GROUP BY node, alarm, run
"""

ALARM_FOLLOW_UPS_SQL = f"""
WITH a AS (SELECT record_offset, node, alarm, epoch_us(event_time) AS at FROM ({DECODED_ALARMS_SQL}) d),
followed AS (
  SELECT DISTINCT a.record_offset, a.node, a.at, a.alarm, b.alarm AS follower
  FROM a JOIN a b ON b.node = a.node AND b.at > a.at AND b.at <= a.at + 300000000),
pairs AS (SELECT alarm, follower, count(*) AS followed FROM followed GROUP BY alarm, follower),
texts AS (SELECT alarm, count(*) AS alarms FROM a GROUP BY alarm),
followers AS (SELECT follower, sum(followed) AS n FROM pairs GROUP BY follower)
SELECT alarm, follower, alarms, followed, followed / alarms AS share,
       followed / alarms / (n / (SELECT count(*) FROM a)) AS lift
FROM pairs JOIN texts USING (alarm) JOIN followers USING (follower)
"""

ALARM_FOLLOW_UPS_SQL = f"""
WITH alarms AS MATERIALIZED ({DECODED_ALARMS_SQL}),
met AS (
  SELECT DISTINCT a.record_offset, a.alarm, b.alarm AS follower
  FROM alarms a JOIN alarms b ON a.node = b.node AND b.event_time > a.event_time
                             AND b.event_time <= a.event_time + INTERVAL 300 SECOND),
pairs AS (SELECT alarm, follower, count(*) AS followed FROM met GROUP BY 1, 2),
texts AS (SELECT alarm, count(*) AS alarms FROM alarms GROUP BY 1),
followers AS (SELECT follower, count(*) / (SELECT count(*) FROM alarms) AS usual FROM met GROUP BY 1)
SELECT alarm, follower, alarms, followed, followed / alarms AS share, followed / alarms / usual AS lift
FROM pairs JOIN texts USING (alarm) JOIN followers USING (follower)
"""
