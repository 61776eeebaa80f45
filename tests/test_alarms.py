import json

import pytest
from pyspark.sql import functions as F

from strata.functions.alarms import decode_alarms
from strata.plans import alarms as plans
from tests.oracle import assert_same_rows

REPORTS = [
    (plans.alarm_decoded, plans.ALARM_STREAM_INGEST_SQL),
    (plans.alarm_quarantine, plans.ALARM_QUARANTINE_SQL),
    (plans.alarm_counts_by_node, plans.ALARM_COUNTS_BY_NODE_SQL),
    (plans.alarm_counts_by_type, plans.ALARM_COUNTS_BY_TYPE_SQL),
    (plans.alarm_counts_by_node_and_type, plans.ALARM_COUNTS_BY_NODE_AND_TYPE_SQL),
    (plans.alarm_timeline_hourly, plans.ALARM_TIMELINE_HOURLY_SQL),
    (plans.alarm_timeline_by_node, plans.ALARM_TIMELINE_BY_NODE_SQL),
    (plans.alarm_late_arrivals, plans.ALARM_LATE_ARRIVALS_SQL),
    (plans.alarm_threshold_alerts, plans.ALARM_THRESHOLD_ALERTS_SQL),
    (plans.alarm_top_types_per_node, plans.ALARM_TOP_TYPES_PER_NODE_SQL),
    (plans.alarm_assign_ids, plans.ALARM_ASSIGN_IDS_SQL),
    (plans.alarm_node_activity, plans.ALARM_NODE_ACTIVITY_SQL),
    (plans.alarm_repeat_bursts, plans.ALARM_REPEAT_BURSTS_SQL),
]
IDS = [r[0].__name__ for r in REPORTS]


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_decoder_cases(spark):
    # Made-up messages covering each decoding rule.
    rows = [
        (1, '{"timestamp": "20240102 03:04:05", "node": "node_1", "alarm": "x"}'),
        (2, '{"alarm": "x", "node": "node_1", "timestamp": "2024-01-02 03:04:05", "severity": "high"}'),
        (3, '{"timestamp": "x", "node": "node_1", "alarm": "x"}'),
        (4, '{"timestamp": "2024-01-02T03:04:05Z", "node": "node_1", "alarm": "x"}'),
        (5, '{"timestamp": "20240230 03:04:05", "node": "node_1", "alarm": "x"}'),
        (6, '{"timestamp": "20240102 03:04:05", "node": null, "alarm": "x"}'),
        (7, '{"timestamp": "20240102 03:04:05", "node": 3, "alarm": "x"}'),
        (8, '{"timestamp": "20240102 03:04:05", "node": "n"'),
        (9, 'keepalive'),
        (10, None),
        (11, '["20240102 03:04:05"]'),
        (12, '{"timestamp": "", "node": " Node_1 ", "alarm": "x"}'),
        *[(13 + k, '{"timestamp": "20240102 03:04:05", "node": "n", "alarm": "x"}' + end)
          for k, end in enumerate((" x", "}", "]", ",", "{}", ', {"a": 1}', ' "y"', ', "b": 2'))],
        (21, ' {"timestamp": "20240102 03:04:05", "node": "n", "alarm": "x"}\n'),
        (22, '{"node": "first", "timestamp": "20240102 03:04:05", "node": "last", "alarm": "x"}'),
        (23, '{"timestamp": "+12025-01-01 00:00:00", "node": "n", "alarm": "x"}'),
    ]
    df = spark.createDataFrame(rows, "record_offset long, value string")
    got = {r.record_offset: (r.reason, r.node, r.event_time) for r in decode_alarms(df).collect()}
    assert got[1][0] is None and got[2][0] is None and got[1][2] == got[2][2]
    assert [got[i][0] for i in range(3, 13)] == [
        "bad_timestamp", "bad_timestamp", "bad_timestamp", "missing_field", "missing_field",
        "bad_json", "bad_json", "null_value", "bad_json", "bad_timestamp"]
    assert [got[i][0] for i in range(13, 22)] == ["bad_json"] * 8 + [None]
    assert got[22][:2] == (None, "last") and got[23][0] == "bad_timestamp"


def test_published_messages_round_trip(spark, sf001):
    msgs = plans.alarm_messages(spark, sf001)
    decoded = plans.alarm_decoded(spark, sf001)
    back = msgs.select("record_offset", F.from_json("value", "timestamp string, node string, alarm string").alias("m"))
    joined = back.join(decoded, "record_offset")
    bad = joined.where((F.to_timestamp("m.timestamp") != F.col("event_time")) | (F.col("m.node") != F.col("node"))
                       | (F.col("m.alarm") != F.col("alarm")))
    assert bad.count() == 0 and joined.count() == decoded.count() == msgs.count()
    sample = json.loads(msgs.first().value)
    assert set(sample) == {"timestamp", "node", "alarm"}


def test_counts_add_up(spark, sf001):
    by_node = {r.node: r.alarms for r in plans.alarm_counts_by_node(spark, sf001).collect()}
    pairs = plans.alarm_counts_by_node_and_type(spark, sf001).groupBy("node").agg(F.sum("alarms").alias("s"))
    assert {r.node: r.s for r in pairs.collect()} == by_node
    total = plans.alarm_decoded(spark, sf001).count() + plans.alarm_quarantine(spark, sf001).count()
    assert total == spark.read.parquet(f"{sf001}/alarm_feed.parquet").count()
