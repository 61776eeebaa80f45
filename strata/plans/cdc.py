"""Change data capture over the ``change_log`` table in ``base``: the log unnested,
decoded and counted, changes relayed once, and the ``itrequests`` replica replayed.

SQL statements are given for the results that SQL states exactly; the replay
itself is checked against a one-change-at-a-time replay in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.changes import decode_row_changes, unnest_changes, with_change_fields
from strata.functions.columns import lsn_number
from strata.operators import cdc as ops
from strata.operators.keyed_scan import first_after
from strata.sources.tables import Tables
from strata.sources.topics import consume, publish
from strata.sources.workspace import cut_lineage, fresh_workspace, shared_root

# The replicated table: name, columns with their types, and key.
REQUESTS_TABLE = "itrequests"
REQUESTS_COLUMNS = {"requestid": "bigint", "details": "string", "duedate": "date", "fulfilled": "boolean"}
REQUESTS_KEY = "requestid"
NOTES_TABLE = "itnotes"

# Default log position of the as-of replica.
AS_OF_DEFAULT = "0/1400000"


def _changes(spark, base):
    return unnest_changes(Tables(spark, base).change_log)


def decoded_requests(changes: DataFrame) -> DataFrame:
    """Typed changes of the requests table."""
    return decode_row_changes(changes, REQUESTS_TABLE, REQUESTS_COLUMNS, REQUESTS_KEY)


def replay_requests(spark: SparkSession, changes: DataFrame, initial: DataFrame | None = None) -> ops.ReplayResult:
    shared_root(spark)  # the replay cuts lineage with reliable checkpoints
    return ops.replay(decoded_requests(changes), REQUESTS_COLUMNS, REQUESTS_KEY, initial)


def cdc_unnest_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per change, in replay order."""
    return with_change_fields(_changes(spark, base)).select(
        "lsn", "lsn_num", F.col("pos").cast("int").alias("pos"), "xid", "kind", "table_name")


def cdc_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Changes and transactions per (table, kind); counted per transaction first."""
    per_tx = (with_change_fields(_changes(spark, base))
              .groupBy("table_name", "kind", "lsn_num").agg(F.count(F.lit(1)).alias("n")))
    return per_tx.groupBy("table_name", "kind").agg(F.sum("n").alias("changes"),
                                                    F.count(F.lit(1)).alias("transactions"))


def cdc_decode_requests(spark: SparkSession, base: str) -> DataFrame:
    """Typed new row and old key of every requests change."""
    return decoded_requests(_changes(spark, base)).select(
        "lsn_num", "pos", "kind", "old_requestid", "requestid", "details", "duedate", "fulfilled", "listed")


def cdc_key_changes(spark: SparkSession, base: str) -> DataFrame:
    """Updates that move a request to another key."""
    d = decoded_requests(_changes(spark, base))
    return (d.where((F.col("kind") == "update") & F.col("has_requestid")
                    & (F.col("requestid") != F.col("old_requestid")))
            .select("lsn_num", "pos", "old_requestid", F.col("requestid").alias("new_requestid")))


def cdc_replay_batch(spark: SparkSession, base: str) -> DataFrame:
    """The whole log replayed in order onto an empty replica."""
    return replay_requests(spark, _changes(spark, base)).replica


def cdc_rejected_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changes the replay refuses because they would break the key."""
    return replay_requests(spark, _changes(spark, base)).rejected


# Where the consumer of the net changes last synchronised, by default.
SINCE_DEFAULT = "0/1040000"


def cdc_net_changes(spark: SparkSession, base: str, since: str = SINCE_DEFAULT) -> DataFrame:
    """What a consumer that has the replica as of log position ``since`` must change to have the present one."""
    shared_root(spark)
    limit = spark.range(1).select(lsn_number(F.lit(since))).first()[0]
    changes = _changes(spark, base)
    old = cut_lineage(replay_requests(spark, changes.where(F.col("lsn_num") <= limit)).replica)
    new = replay_requests(spark, changes.where(F.col("lsn_num") > limit), old).replica
    return ops.net_changes(old, new, REQUESTS_COLUMNS, REQUESTS_KEY)


def cdc_replica_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Requests in which the replica departs from the source table behind the log, to be repaired."""
    shared_root(spark)
    decoded = cut_lineage(decoded_requests(_changes(spark, base)), persist=True)
    replica = ops.replay(decoded, REQUESTS_COLUMNS, REQUESTS_KEY).replica
    forced, columns = ops.without_obstacles(decoded, REQUESTS_COLUMNS, REQUESTS_KEY)
    return ops.differences(replica, ops.replay(forced, columns, REQUESTS_KEY).replica, REQUESTS_COLUMNS, REQUESTS_KEY)


def cdc_replica_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every request row with the log positions it was current between."""
    result = replay_requests(spark, _changes(spark, base))
    return ops.versions(result, REQUESTS_COLUMNS, REQUESTS_KEY)


def cdc_replica_as_of(spark: SparkSession, base: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The replica after every transaction at or before log position ``as_of``."""
    limit = spark.range(1).select(lsn_number(F.lit(as_of))).first()[0]
    changes = _changes(spark, base).where(F.col("lsn_num") <= F.lit(limit))
    return replay_requests(spark, changes).replica


# ---------------------------------------------------------------- relay

def relay_messages(changes: DataFrame) -> DataFrame:
    """Each change once, with its log position: ``lsn_num, pos, value`` (JSON)."""
    return changes.select("lsn_num", F.col("pos").cast("int").alias("pos"), F.to_json("change").alias("value"))


def cdc_relay_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changes published once to a topic folder and read back by a consumer."""
    topic = f"{fresh_workspace(spark, 'relay')}/changes"
    publish(relay_messages(_changes(spark, base)), topic)
    return consume(spark, topic, "lsn_num bigint, pos int, value string", ["lsn_num", "pos"])


# ---------------------------------------------------------------- SQL statements

TRANSACTIONS_SQL = """
SELECT lsn, xid, data,
       (CAST('0x' || split_part(lsn, '/', 1) AS UBIGINT) * 4294967296
        + CAST('0x' || split_part(lsn, '/', 2) AS UBIGINT))::BIGINT AS lsn_num
FROM (SELECT lsn, any_value(xid) AS xid, any_value(data) AS data FROM change_log GROUP BY lsn) t
"""

CHANGES_SQL = f"""
SELECT lsn, lsn_num, xid, CAST(pos AS INTEGER) AS pos, c,
       json_extract_string(c, '$.kind') AS kind, json_extract_string(c, '$.table') AS table_name
FROM (SELECT lsn, lsn_num, xid,
             unnest(CAST(json_extract(data, '$.change') AS JSON[])) AS c,
             unnest(range(0, CAST(json_array_length(data, '$.change') AS BIGINT))) AS pos
      FROM ({TRANSACTIONS_SQL}) t) e
"""

CDC_UNNEST_CHANGES_SQL = f"SELECT lsn, lsn_num, pos, xid, kind, table_name FROM ({CHANGES_SQL}) c"

CDC_CHANGE_COUNTS_SQL = f"""
SELECT table_name, kind, count(*) AS changes, count(DISTINCT lsn_num) AS transactions
FROM ({CHANGES_SQL}) c GROUP BY table_name, kind
"""

CDC_DECODE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT lsn_num, pos, kind, c,
         CAST(json_extract(c, '$.columnnames') AS VARCHAR[]) AS names,
         CAST(json_extract(c, '$.columnvalues') AS JSON[]) AS vals
  FROM ({CHANGES_SQL}) x
  WHERE table_name = 'itrequests' AND kind IN ('insert', 'update', 'delete'))
SELECT lsn_num, pos, kind,
       CASE WHEN kind <> 'insert' THEN CAST(json_extract(c, '$.oldkeys.keyvalues[0]') AS BIGINT) END
         AS old_requestid,
       CASE WHEN kind <> 'delete' THEN CAST(vals[list_position(names, 'requestid')] AS BIGINT) END AS requestid,
       CASE WHEN kind <> 'delete' THEN json_extract_string(vals[list_position(names, 'details')], '$') END
         AS details,
       CASE WHEN kind <> 'delete' THEN
         CAST(try_strptime(json_extract_string(vals[list_position(names, 'duedate')], '$'), '%Y-%m-%d') AS DATE)
       END AS duedate,
       CASE WHEN kind <> 'delete' THEN CAST(vals[list_position(names, 'fulfilled')] AS BOOLEAN) END AS fulfilled,
       CASE WHEN kind <> 'delete' THEN names END AS listed
FROM r
"""

CDC_KEY_CHANGES_SQL = f"""
SELECT lsn_num, pos, old_requestid, requestid AS new_requestid
FROM ({CDC_DECODE_REQUESTS_SQL}) d
WHERE kind = 'update' AND list_contains(listed, 'requestid') AND requestid <> old_requestid
"""


# ---------------------------------------------------------------- streaming replica

def cdc_replicate(spark: SparkSession, base: str) -> DataFrame:
    """The replica kept by a checkpointed stream over the change log, after the whole
    log has been consumed."""
    from strata.sources.versioned import VersionedStore
    from strata.streaming.cdc import current_replica, replicate
    from strata.streaming.sources import table_stream

    root = fresh_workspace(spark, "replica")
    shared_root(spark)
    store = VersionedStore(spark, f"{root}/store")
    query = replicate(spark, table_stream(spark, base, "change_log"), store, f"{root}/checkpoint",
                      decoded_requests, REQUESTS_COLUMNS, REQUESTS_KEY)
    query.awaitTermination()
    return current_replica(store, REPLICA_SCHEMA)


REPLICA_SCHEMA = "requestid bigint, details string, duedate date, fulfilled boolean"


# ---------------------------------------------------------------- dependent notes

NOTES_COLUMNS = {"noteid": "bigint", "requestid": "bigint", "body": "string"}
NOTES_KEY = "noteid"


def note_references(changes: DataFrame) -> DataFrame:
    """Every request reference that a note was given: ``noteid, key, since, until``.

    ``since`` is the log position that wrote the reference, ``until`` the one that wrote
    the note's next reference or deleted the note (NULL while it holds). ``noteid`` is the
    note's id when the reference was written.
    """
    from strata.functions.changes import decode_row_changes
    result = ops.replay(decode_row_changes(changes, NOTES_TABLE, NOTES_COLUMNS, NOTES_KEY), NOTES_COLUMNS, NOTES_KEY)
    ends = result.tenures.select(F.col("start").alias("tenure"), "end")
    gone = result.events.join(ends, "tenure").groupBy("root").agg(F.max_by(F.struct("end"), "seq").alias("last"))
    written = (result.events.where(F.col("_vals.has_requestid"))
               .select("root", F.col("key").alias("noteid"), F.col("_vals.requestid").alias("requestid"), "seq", "seq.*")
               .withColumn("bucket", F.shiftright("e1", ops.BUCKET_BITS)))
    return (first_after(written, "root", "bucket", ["e1", "e2"], F.col("seq"), "next").join(gone, "root")
            .where("requestid is not null")
            .select("noteid", F.col("requestid").alias("key"), F.col("seq").alias("since"),
                    F.coalesce("next", "last.end").alias("until")))


def next_on_key(references: DataFrame, steps: DataFrame) -> DataFrame:
    """``references`` with ``step``: the first of ``steps`` (``key, at, new_key``) on the same
    key while the reference holds, or NULL."""
    nothing = F.lit(None).cast("struct<at: struct<e1: bigint, e2: bigint>, new_key: bigint>")
    # A reference that starts where a step is comes after it, so no step is taken twice.
    held = references.select("key", "since.*", F.lit(1).alias("turn"),
                             F.struct("noteid", "since", "until").alias("held"), nothing.alias("new"))
    taken = steps.select("key", "at.*", F.lit(0).alias("turn"), F.struct("at", "new_key").alias("new"))
    rows = (held.unionByName(taken, allowMissingColumns=True)
            .withColumn("bucket", F.shiftright("e1", ops.BUCKET_BITS)))
    found = first_after(rows, "key", "bucket", ["e1", "e2", "turn"], F.col("new"), "step").where("held is not null")
    inside = F.col("held.until").isNull() | (F.col("step.at") < F.col("held.until"))
    return found.select("key", "held.*", F.when(inside, F.col("step")).alias("step"))


def cascade_note_keys(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """Request key moves carried to the notes that reference the moved request, and
    request deletes that a note referencing the request would block.

    Every round takes each reference to the first move of its key while it holds, until
    none moves; the stretches on one key that result are then taken from delete to delete
    in the same way. Returns ``event, lsn_num, pos, noteid, requestid, new_requestid``.
    """
    result = replay_requests(spark, changes)
    seq = F.struct(F.col("lsn_num").alias("e1"), F.col("pos").cast("bigint").alias("e2"))
    moves = cut_lineage(result.moves.select(F.col("old_key").alias("key"), seq.alias("at"), "new_key"))
    removals = cut_lineage(result.removals.select(
        F.col("old_key").alias("key"), seq.alias("at"), F.lit(None).cast("bigint").alias("new_key")))

    def events(name: str, stepped: DataFrame) -> DataFrame:
        return stepped.select(F.lit(name).alias("event"), F.col("step.at.e1").alias("lsn_num"),
                              F.col("step.at.e2").cast("int").alias("pos"), "noteid",
                              F.col("key").alias("requestid"), F.col("step.new_key").alias("new_requestid"))

    current, stretches, found = note_references(changes), [], []
    while True:
        after = cut_lineage(next_on_key(current, moves))
        stretches.append(after.select("noteid", "key", "since", F.coalesce("step.at", "until").alias("until")))
        stepped = after.where("step is not null")
        found.append(events("moved", stepped))
        if not stepped.take(1):
            break
        current = stepped.select("noteid", F.col("step.new_key").alias("key"), F.col("step.at").alias("since"), "until")
    current = union_frames(stretches)
    while True:
        stepped = cut_lineage(next_on_key(current, removals).where("step is not null"))
        found.append(events("blocked_delete", stepped))
        if not stepped.take(1):
            return union_frames(found)
        current = stepped.select("noteid", "key", F.col("step.at").alias("since"), "until")


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cdc_cascade_note_keys(spark: SparkSession, base: str) -> DataFrame:
    """Note rows following request key moves, and request deletes notes would block."""
    return cascade_note_keys(spark, _changes(spark, base))
