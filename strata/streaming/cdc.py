"""Keeping the requests replica current from the change log read as a stream.

Every micro-batch is applied by ``foreachBatch`` as one unit. Beside the replica, the store
keeps every transaction applied so far. A transaction is skipped only when its own log
position is among them, so a redelivered one changes nothing and a late one is never lost,
whatever the batch numbers or the newest position say.

Usually all new transactions follow the stored ones. Then only the replica rows that the
batch names are replayed, and only those that changed are written: as new rows beside the merged
replica, with a mark for rows that are gone. Readers take the newest row of each key. Once the changes add up to a quarter of
the merged replica, they are merged into it, so what is written stays in proportion to what changed.

When a new transaction belongs before a stored one, the replica and the rejected changes are rebuilt
from all stored transactions. Everything a batch writes is published in one commit. A transaction is
one log row, so it is never split across batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from strata.functions.changes import unique_transactions, unnest_changes
from strata.functions.columns import lsn_number
from strata.operators import cdc as ops
from strata.sources.versioned import VersionedStore
from strata.sources.workspace import cut_lineage


LOG_SCHEMA = "lsn string, xid long, data string, lsn_num long"
# Kept with every commit: the one that last rebuilt the replica, the first whose changes are not merged,
# the newest log position, and the rows changed since the last merge and merged then.
REBUILT, MERGED, NEWEST, CHANGED, WHOLE = "rebuilt_at", "merged_at", "newest_position", "rows_changed", "rows_merged"
MERGE_ROWS = 1_000_000  # fewer changed rows are never merged


def _schema(spark: SparkSession, columns) -> StructType:
    return spark.createDataFrame([], columns).schema if isinstance(columns, str) else columns


def _note(store: VersionedStore, name: str) -> int | None:
    latest = store.latest()
    return None if latest is None or name not in latest.versions else int(latest.versions[name])


def current_replica(store: VersionedStore, schema) -> DataFrame:
    """The committed replica (empty before the first batch). The first column of ``schema`` is the key."""
    schema = _schema(store.spark, schema)
    key = schema.names[0]
    stored = StructType([*schema.fields, StructField("alive", BooleanType()), StructField("version", LongType())])
    changes = store.appended("changes", stored, _note(store, MERGED) or 0)
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*schema.names[1:], "alive"), "version").alias("row")).select(key, "row.*")
    merged = store.read("replica", schema).join(newest, key, "left_anti")
    return merged.unionByName(newest.where("alive").drop("alive"))


def merge_changes(store: VersionedStore, schema) -> None:
    """Write the replica anew without separate changes."""
    schema = _schema(store.spark, schema)
    replica = cut_lineage(current_replica(store, schema).repartitionByRange(schema.names[0]))
    store.commit({"replica": replica}, sort_by={"replica": schema.names[:1]},
                 notes={MERGED: str(store.latest().commit_id + 1), CHANGED: "0", WHOLE: str(replica.count())})


def apply_change_batch(spark: SparkSession, store: VersionedStore, batch: DataFrame,
                       decode, columns: dict[str, str], key: str, merge_rows: int = MERGE_ROWS) -> bool:
    """Apply one batch of log rows to the replica in ``store``; False when it holds nothing new."""
    schema = _schema(spark, ", ".join(f"{c} {t}" for c, t in columns.items()))
    rows = unique_transactions(batch).select("lsn", "xid", "data", lsn_number("lsn").alias("lsn_num"))
    stored = store.appended("log", _schema(spark, LOG_SCHEMA))
    low, high = rows.agg(F.min("lsn_num"), F.max("lsn_num")).first()
    near = stored.where(F.col("lsn_num").between(F.lit(low), F.lit(high))).select("lsn_num")
    new = cut_lineage(rows.join(near, "lsn_num", "left_anti").select("lsn", "xid", "data", "lsn_num"))
    first, last = new.agg(F.min("lsn_num"), F.max("lsn_num")).first()
    if first is None:
        return False
    latest, newest, attempt = store.latest(), _note(store, NEWEST), uuid.uuid4().hex
    number = 0 if latest is None else latest.commit_id + 1
    late = newest is not None and first < newest
    notes = {NEWEST: str(max(last, newest or last))}
    decoded = decode(cut_lineage(unnest_changes(stored.unionByName(new) if late else new), persist=True))
    if late:
        result = ops.replay(decoded, columns, key)
        replica = cut_lineage(result.replica.repartitionByRange(key))
        tables = {"replica": replica}
        notes |= {REBUILT: str(number), MERGED: str(number + 1), CHANGED: "0", WHOLE: str(replica.count())}
    else:
        keys = cut_lineage(decoded.select(F.explode(F.array("old_" + key, key)).alias(key)).where(F.col(key).isNotNull()).distinct())
        named = cut_lineage(current_replica(store, schema).join(keys, key, "left_semi"))
        result = ops.replay(decoded, columns, key, named)
        after = cut_lineage(result.replica)
        gone = named.select(key).join(after, key, "left_anti").withColumn("alive", F.lit(False))
        changed = (after.exceptAll(named).withColumn("alive", F.lit(True)).unionByName(gone, allowMissingColumns=True)
                   .withColumn("version", F.lit(number).cast("long")))
        changed = cut_lineage(changed)
        store.append("changes", changed, attempt)
        tables = {}
        notes[CHANGED] = str((_note(store, CHANGED) or 0) + changed.count())
    store.append("log", new, attempt)
    store.append("rejected", result.rejected.unionByName(result.keyless), attempt)
    store.commit(tables, batch_id=attempt, sort_by={"replica": [key]}, notes=notes)
    if int(notes[CHANGED]) > max(merge_rows, (_note(store, WHOLE) or 0) // 4):
        merge_changes(store, schema)
    return True


def replicate(spark: SparkSession, log_stream: DataFrame, store: VersionedStore, checkpoint: str, decode,
              columns: dict[str, str], key: str, available_now: bool = True,
              interval: str | None = None) -> StreamingQuery:
    """Start the stream that keeps the replica in ``store`` current."""
    def each(batch: DataFrame, _: int) -> None:
        apply_change_batch(spark, store, batch, decode, columns, key)

    writer = log_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 second")
    return writer.start()


def rejected_changes(store: VersionedStore, schema) -> DataFrame:
    """Every change rejected so far, as of the last rebuild."""
    return store.appended("rejected", _schema(store.spark, schema), _note(store, REBUILT) or 0)


def change_feed(spark: SparkSession, base: str, consume: bool = True) -> DataFrame:
    """The change log: as a checkpointable stream that takes each transaction once
    (``consume``), or as a batch read that only looks at what is there."""
    from strata.sources.tables import read_table
    from strata.streaming.sources import table_stream
    return table_stream(spark, base, "change_log") if consume else read_table(spark, base, "change_log")
