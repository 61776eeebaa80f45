"""Keeping each alarm once although producers send some of them again.

A message is a retry when the same text was received a short time before it, itself a retry or
not. Which message came before is a matter of the broker's time, not of the order in which files
or micro-batches arrive. So the stream stores every alarm by the day it was received on, and beside them the
retries found so far. A new batch is compared only with stored alarms of its own stretch of time. An alarm
that arrives late can turn a stored one into a retry but never the other way round, so both tables only grow,
and any cut of the feed into batches leads to the same result.

Both tables are published in one commit, and an alarm already stored is not stored again.
A batch that is repeated after a stop, or a feed read anew from its start, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.alarms import decode_alarms
from strata.operators.alarms import with_previous_sending
from strata.sources.versioned import VersionedStore
from strata.sources.workspace import cut_lineage

ALARMS_SCHEMA = ("record_offset bigint, received_at timestamp, event_time timestamp, node string, alarm string, "
                 "value string, day date")
RETRIES_SCHEMA = "record_offset bigint"
RETRY_SECONDS = 60


def _stored(store: VersionedStore, table: str, schema: str) -> DataFrame:
    return store.appended(table, store.spark.createDataFrame([], schema).schema)


def add_alarms(store: VersionedStore, batch: DataFrame, seconds: int = RETRY_SECONDS) -> bool:
    """Store the decoded alarms of one batch of the feed and the retries they reveal; False when nothing is new."""
    columns = store.spark.createDataFrame([], ALARMS_SCHEMA).columns
    rows = (decode_alarms(batch).where(F.col("reason").isNull())
            .withColumn("day", F.to_date("received_at")).select(*columns).dropDuplicates(["record_offset"]))
    rows = cut_lineage(rows, persist=True)
    first, last = rows.agg(F.min("received_at"), F.max("received_at")).first()
    if first is None:
        return False
    reach = F.make_dt_interval(secs=F.lit(seconds))
    since, until = F.lit(first) - reach, F.lit(last) + reach
    near = _stored(store, "alarms", ALARMS_SCHEMA).where(
        F.col("day").between(F.to_date(since), F.to_date(until)) & F.col("received_at").between(since, until))
    new = cut_lineage(rows.join(near.select("record_offset"), "record_offset", "left_anti").select(*columns))
    if not new.take(1):
        return False
    both = near.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    gap = F.unix_micros("received_at") - F.unix_micros("previous.received_at")
    retries = (with_previous_sending(both, "new").where(gap <= seconds * 1_000_000)
               .where(F.col("new") | F.col("previous.new")).select("record_offset"))
    attempt = uuid.uuid4().hex
    store.append("alarms", new.repartitionByRange("received_at"), attempt, partition_by="day")  # few files a day
    store.append("retries", retries, attempt)
    return store.commit({}, batch_id=attempt)


def keep_alarms_once(feed: DataFrame, store: VersionedStore, checkpoint: str, seconds: int = RETRY_SECONDS,
                     available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start the stream that adds ``feed`` to ``store``; ``alarms_once`` reads the result at any time."""
    writer = (feed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: add_alarms(store, batch, seconds) and None))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def alarms_once(store: VersionedStore) -> DataFrame:
    """Every alarm received so far that is no retry: ``record_offset``, ``event_time``, ``node``, ``alarm``."""
    return (_stored(store, "alarms", ALARMS_SCHEMA).select("record_offset", "event_time", "node", "alarm")
            .join(_stored(store, "retries", RETRIES_SCHEMA), "record_offset", "left_anti"))
