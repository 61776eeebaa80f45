import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.alarms import decoded_alarms
from strata.plans import alarms as alarm_plans
from strata.plans import cdc as cdc_plans
from strata.sources.versioned import VersionedStore
from strata.streaming.alarms import hourly_counts, hourly_counts_watermarked, ingest_alarms
from strata.streaming.cdc import current_replica, replicate
from strata.streaming.sources import folder_stream
from tests.oracle import assert_same_rows
from tests.sequential_replay import COLUMNS, sequential_replay


def test_stream_ingest_equals_batch_decoding(spark, sf001):
    assert_same_rows(alarm_plans.alarm_stream_ingest(spark, sf001), sf001, alarm_plans.ALARM_STREAM_INGEST_SQL)


def _land_in_parts(spark, df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, as if it arrived over time."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(1, parts + 1)]


def test_ingest_survives_restart_without_loss_or_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="strata-ingest-")
    feed = spark.read.parquet(f"{sf001}/alarm_feed.parquet")
    landing = f"{root}/landing"
    os.makedirs(landing)
    parts = _land_in_parts(spark, feed, f"{root}/staged", "record_offset", 3)
    # First two files arrive, the stream runs, then stops (as after a crash).
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
    qs = ingest_alarms(folder_stream(spark, landing, feed.schema, 1), f"{root}/alarms", f"{root}/q", f"{root}/ck")
    for q in qs:
        q.awaitTermination()
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(landing, f"last-{f}"))
    qs = ingest_alarms(folder_stream(spark, landing, feed.schema, 1), f"{root}/alarms", f"{root}/q", f"{root}/ck")
    for q in qs:
        q.awaitTermination()
    got = spark.read.parquet(f"{root}/alarms").select("record_offset", "event_time", "node", "alarm", "event_date")
    assert got.count() == got.select("record_offset").distinct().count()
    assert_same_rows(got, sf001, alarm_plans.ALARM_STREAM_INGEST_SQL)
    quarantined = spark.read.parquet(f"{root}/q")
    assert quarantined.count() + got.count() == feed.count()


def test_watermark_drops_only_late_alarms(spark):
    # A made-up feed arriving in five files; the fourth brings an alarm hours late.
    root = tempfile.mkdtemp(prefix="strata-wm-")
    times = ["20260301 10:05:00", "20260301 12:05:00", "20260301 13:05:00", "20260301 10:30:00",
             "20260301 14:05:00"]
    schema = "record_offset long, feed_partition int, received_at timestamp, value string"
    for i, ts in enumerate(times):
        value = '{"timestamp": "%s", "node": "node_1", "alarm": "Link Down - Router #1"}' % ts
        row = [(i, 0, None, value)]
        spark.createDataFrame(row, schema).withColumn("received_at", F.current_timestamp()) \
            .coalesce(1).write.parquet(f"{root}/landing/part-{i:03d}")
    feed_schema = spark.createDataFrame([], schema).schema
    stream = decoded_alarms(folder_stream(spark, f"{root}/landing/*", feed_schema, 1))
    hourly_counts_watermarked(stream, f"{root}/out", f"{root}/ck", "10 minutes").awaitTermination()
    got = {r.bucket_start.hour: r.alarms for r in hourly_counts(spark, f"{root}/out").collect()}
    # Hour 10 has only its on-time alarm, the late one was dropped; the open hour 14 is there.
    assert got == {10: 1, 12: 1, 13: 1, 14: 1}


def test_replicate_across_batches_and_restart_equals_sequential_replay(spark, sf001):
    root = tempfile.mkdtemp(prefix="strata-repl-")
    log = spark.read.parquet(f"{sf001}/change_log.parquet")
    parts = _land_in_parts(spark, log.withColumn("_i", F.monotonically_increasing_id()), f"{root}/staged", "_i", 4)
    landing = f"{root}/landing"
    os.makedirs(landing)
    store = VersionedStore(spark, f"{root}/store")
    schema = spark.read.parquet(parts[0]).schema
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i}-{f}"))
        stream = folder_stream(spark, landing, schema, 1).drop("_i")
        replicate(spark, stream, store, f"{root}/ck", cdc_plans.decoded_requests,
                  cdc_plans.REQUESTS_COLUMNS, cdc_plans.REQUESTS_KEY).awaitTermination()
    got = sorted(tuple(r) for r in current_replica(store, cdc_plans.REPLICA_SCHEMA).select(*COLUMNS).collect())
    rows = duckdb.connect().execute(f"SELECT lsn, data FROM '{sf001}/change_log.parquet'").fetchall()
    rep, rejected = sequential_replay(rows)
    assert got == sorted(tuple(v[c] for c in COLUMNS) for v in rep.values())
    from strata.streaming.cdc import rejected_changes
    stored = sorted(tuple(r)[:5] for r in rejected_changes(
        store, "lsn_num bigint, pos int, kind string, requestid bigint, reason string").collect())
    assert stored == sorted(rejected)


def test_replicate_query_over_source_folder(spark, sf001):
    rows = duckdb.connect().execute(f"SELECT lsn, data FROM '{sf001}/change_log.parquet'").fetchall()
    rep, _ = sequential_replay(rows)
    got = sorted(tuple(r) for r in cdc_plans.cdc_replicate(spark, sf001).select(*COLUMNS).collect())
    assert got == sorted(tuple(v[c] for c in COLUMNS) for v in rep.values())


def test_published_alarm_messages(spark, sf001):
    got = alarm_plans.alarm_publish_json(spark, sf001)
    assert got.count() == alarm_plans.alarm_decoded(spark, sf001).count()


def test_live_counts_equal_batch_counts(spark, sf001):
    from strata.streaming.alarms import live_counts
    from strata.streaming.sources import table_stream
    q = live_counts(decoded_alarms(table_stream(spark, sf001, "alarm_feed")), ["node"], "live_node_counts")
    q.awaitTermination()
    live = {r.node: r.alarms for r in spark.sql("SELECT * FROM live_node_counts").collect()}
    batch = {r.node: r.alarms for r in alarm_plans.alarm_counts_by_node(spark, sf001).collect()}
    assert live == batch


def test_change_feed_peek_and_consume(spark, sf001):
    from strata.streaming.cdc import change_feed
    assert not change_feed(spark, sf001, consume=False).isStreaming
    assert change_feed(spark, sf001, consume=True).isStreaming


def test_a_batch_writes_only_what_changed(spark):
    import json
    from strata.streaming.cdc import apply_change_batch

    def change(kind, key, **cols):
        return {"kind": kind, "table": "itrequests", "columnnames": list(cols), "columnvalues": list(cols.values()),
                "oldkeys": {"keynames": ["requestid"], "keyvalues": [key]}}

    store = VersionedStore(spark, f"{tempfile.mkdtemp(prefix='strata-changes-')}/store")
    # A made-up log: many inserts first, then some changes of few keys, one of them without effect.
    batches = [[change("insert", None, requestid=k, details=f"request {k}") for k in range(200)],
               [change("update", 7, fulfilled=True), change("update", 9, details="request 9"), change("delete", 8), change("delete", 900)],
               [change("update", 7, requestid=300), change("insert", None, requestid=8, details="again")],
               [change("delete", 300)]]
    log, written, rows = [], [], spark.read.schema("requestid long, alive boolean, version long")
    for i, changes in enumerate(batches):
        log.append((f"0/{i + 1}", i + 1, json.dumps({"change": changes})))
        apply_change_batch(spark, store, spark.createDataFrame(log[-1:], "lsn string, xid long, data string"),
                           cdc_plans.decoded_requests, cdc_plans.REQUESTS_COLUMNS, cdc_plans.REQUESTS_KEY,
                           merge_rows=202 if i < 3 else 0)
        written.append(rows.parquet(f"{store.root}/changes").count())
        expected = sequential_replay([(r[0], r[2]) for r in log])[0]
        got = current_replica(store, cdc_plans.REPLICA_SCHEMA).select(*COLUMNS).collect()
        assert sorted(map(tuple, got), key=str) == sorted((tuple(v[c] for c in COLUMNS) for v in expected.values()), key=str)
        # The third batch fills the allowance, so the changes are merged then.
        assert ("replica" in store.latest().versions) == (i >= 2)
    assert written == [200, 202, 205, 206]


def test_late_and_repeated_transactions_are_all_applied(spark, odd):
    """Parts of the log in any order, each perhaps twice and under new checkpoints, give the full replay."""
    from strata.streaming.cdc import apply_change_batch, rejected_changes
    log = spark.read.parquet(f"{odd}/change_log.parquet")
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="strata-late-"))
    part = lambda k: log.where(F.pmod(F.xxhash64("lsn"), F.lit(4)) == k)
    done = [apply_change_batch(spark, store, part(k), cdc_plans.decoded_requests, cdc_plans.REQUESTS_COLUMNS,
                               cdc_plans.REQUESTS_KEY) for k in (2, 0, 2, 3, 1)]
    assert done == [True, True, False, True, True]
    expected, refused = sequential_replay([(r.lsn, r.data) for r in log.collect()])
    got = sorted(tuple(r) for r in current_replica(store, cdc_plans.REPLICA_SCHEMA).select(*COLUMNS).collect())
    assert got == sorted(tuple(v[c] for c in COLUMNS) for v in expected.values())
    stored = rejected_changes(store, "lsn_num bigint, pos int, kind string, requestid bigint, reason string")
    assert sorted(map(tuple, stored.collect())) == sorted(refused)


def test_unreadable_transaction_stops_the_batch(spark):
    from strata.streaming.cdc import apply_change_batch
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="strata-broken-"))
    # A made-up log row cut off in transit.
    broken = spark.createDataFrame([("0/1", 1, '{"change": [{"kind": "ins')], "lsn string, xid long, data string")
    with pytest.raises(Exception, match="(?i)malformed"):
        apply_change_batch(spark, store, broken, cdc_plans.decoded_requests, cdc_plans.REQUESTS_COLUMNS, cdc_plans.REQUESTS_KEY)
    assert store.latest() is None
