"""Alarm reports over decoded alarms (``record_offset, received_at, event_time, node, alarm``).

Counts are plain grouped aggregates: partial aggregation runs before the shuffle,
so the two nodes that carry half of all messages cost no more than the rest.
Late and repeated messages count; there is no watermark in the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import hour_bucket
from strata.sources.workspace import cut_lineage


def alarm_counts(alarms: DataFrame, by: list[str]) -> DataFrame:
    """Number of alarms per value of the ``by`` columns (exact text)."""
    return alarms.groupBy(*by).agg(F.count(F.lit(1)).alias("alarms"))


def alarm_timeline(alarms: DataFrame, bucket: str = "1 hour", by: list[str] | None = None) -> DataFrame:
    """Alarms per epoch-aligned event-time bucket (and ``by`` columns)."""
    by = by or []
    return (alarms.groupBy(*by, F.window("event_time", bucket).start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("alarms")))


def late_arrivals(alarms: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per event hour: alarms, alarms received more than ``late_after_seconds`` after
    their event time, and the largest delay in seconds (negative when the producer
    clock ran ahead)."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (alarms.withColumn("delay", delay)
            .groupBy(hour_bucket("event_time").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("alarms"),
                 F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
                 F.max("delay").alias("max_delay")))


def threshold_alerts(alarms: DataFrame, min_alarms: int = 5) -> DataFrame:
    """Node-hours with more than ``min_alarms`` alarms, with their distinct alarm texts.

    Counted in two steps (node, hour, text) then (node, hour), so the distinct
    count needs no per-group set and a busy node-hour is reduced map-side.
    """
    per_text = (alarms.groupBy("node", hour_bucket("event_time").alias("bucket_start"), "alarm")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_text.groupBy("node", "bucket_start")
            .agg(F.sum("n").alias("alarms"), F.count(F.lit(1)).alias("distinct_alarms"))
            .where(F.col("alarms") > F.lit(min_alarms)))


def top_types_per_node(alarms: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent alarm texts per node, ties to the text sorting first.
    The window runs over per-(node, text) counts, never over raw alarms."""
    counts = alarm_counts(alarms, ["node", "alarm"])
    w = Window.partitionBy("node").orderBy(F.col("alarms").desc(), F.col("alarm").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("node", "rank", "alarm", "alarms"))


def assign_ids(spark: SparkSession, alarms: DataFrame, after: int, order_by=("event_time", "record_offset"),
               parts: int | None = None) -> DataFrame:
    """Give every alarm ``alarm_id = after + position`` in ``order_by`` order, gap-free.

    The rows are range-partitioned and sorted on the order columns, and the
    partitioning is fixed by a reliable checkpoint. Each partition's row count
    (one small row per partition) gives its starting offset; rows then number
    themselves within their partition. No window over all rows, no row on the
    driver.
    """
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(order_by)
    ranged = (alarms.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # ``offsets`` holds one row per partition, a bound set by ``parts``.
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn("alarm_id", F.lit(after) + F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1)
            .drop("_part", "_mono", "_offset", "_first"))


def node_activity(alarms: DataFrame) -> DataFrame:
    """Per node: alarms, first and last event time, and the longest silence (seconds)
    between consecutive alarms in event-time order (NULL with a single alarm).

    The previous alarm of each row comes from a two-level scan over (node, event
    day), so a node carrying a quarter of all alarms is spread over its days
    instead of one task; the maximum is then a plain partial aggregate.
    """
    from strata.operators.keyed_scan import scan
    rows = alarms.select("node", "event_time", "record_offset",
                         F.to_date("event_time").alias("day"))
    rows = scan(rows, "node", "day", ["event_time", "record_offset"],
                [("prev_time", F.col("event_time"), "before")])
    gap = F.unix_micros("event_time") - F.unix_micros("prev_time")
    return (rows.groupBy("node")
            .agg(F.count(F.lit(1)).alias("alarms"), F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event"), (F.max(gap) / F.lit(1_000_000.0)).alias("longest_gap")))


def with_previous_sending(alarms: DataFrame, *carried: str) -> DataFrame:
    """Add ``previous``: when the same message text was last received before this row, with the
    ``carried`` columns of that row; NULL for the first. Ties go by ``record_offset``.

    A text sent over and over is spread over its hours by a two-level scan.
    """
    from strata.operators.keyed_scan import last_before
    return last_before(alarms.withColumn("hour", hour_bucket("received_at")), "value", "hour", ["received_at", "record_offset"],
                       F.struct("received_at", *carried), "previous").drop("hour")


def repeat_bursts(alarms: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Incidents: runs of the same alarm text on one node in which each alarm follows
    the previous one within ``gap_seconds``. One row per incident with its first and
    last event time and alarm count.

    Each alarm learns the time of the previous alarm of its (node, text) and then the
    start of its run with two-level scans over (node and text, event day), so a
    node and text repeated all day is spread over its days; incidents are then a
    plain aggregate.
    """
    from strata.operators.keyed_scan import scan
    rows = alarms.select(F.struct("node", "alarm").alias("k"), "event_time", "record_offset",
                         F.to_date("event_time").alias("day"))
    order = ["event_time", "record_offset"]
    rows = scan(rows, "k", "day", order, [("prev_time", F.col("event_time"), "before")])
    starts = (F.col("prev_time").isNull()
              | ((F.unix_micros("event_time") - F.unix_micros("prev_time")) > F.lit(gap_seconds * 1_000_000)))
    rows = scan(rows, "k", "day", order, [("incident_start", F.when(starts, F.col("event_time")), "upto")])
    return (rows.groupBy("k", "incident_start")
            .agg(F.max("event_time").alias("incident_end"), F.count(F.lit(1)).alias("alarms"))
            .select(F.col("k.node").alias("node"), F.col("k.alarm").alias("alarm"), "incident_start",
                    "incident_end", "alarms"))


def follow_ups(alarms: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Which alarm texts announce others on the same node.

    An alarm is followed by a text if its node has an alarm with that text later by more than
    0 and at most ``within_seconds`` seconds. Per pair of texts: ``alarms`` with the first text,
    how many of them are ``followed`` by the second, their ``share``, and the ``lift``: that
    share against the share of all alarms followed by the second text.

    Time is cut into stretches as long as the limit, so what follows an alarm lies in its own
    stretch or the next. There a text's last and first alarm settle the question: alarms meet
    one row per text and stretch, never each other. Alarms of one node, text and time count as one row.
    """
    length = within_seconds * 1_000_000
    at = F.unix_micros("event_time")
    moments = cut_lineage(alarms.groupBy("node", "alarm", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("stretch", F.floor(F.col("at") / length)))
    spans = moments.groupBy("node", "stretch", F.col("alarm").alias("follower")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    # The last alarm of a stretch matters to the stretch itself, the first one to the stretch before.
    sides = F.array(F.struct("stretch", "last", F.lit(None).cast("long").alias("next")),
                    F.struct((F.col("stretch") - 1).alias("stretch"), F.lit(None).cast("long").alias("last"),
                             F.col("first").alias("next")))
    followers = (spans.select("node", "follower", F.inline(sides)).groupBy("node", "stretch", "follower")
                 .agg(F.max("last").alias("last"), F.max("next").alias("next")))
    met = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + length, F.lit(False))
    pairs = (moments.join(followers, ["node", "stretch"]).where(met)
             .groupBy("alarm", "follower").agg(F.sum("n").alias("followed")))
    per_text = moments.groupBy("alarm").agg(F.sum("n").alias("alarms"))
    per_follower = pairs.groupBy("follower").agg(F.sum("followed").alias("all_followed"))
    total = moments.agg(F.sum("n")).scalar()
    share = F.col("followed") / F.col("alarms")
    return (pairs.join(per_text, "alarm").join(per_follower, "follower")
            .select("alarm", "follower", "alarms", "followed", share.alias("share"),
                    (share / (F.col("all_followed") / total)).alias("lift")))
