"""The alarm stream without copies that producers sent again."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import alarms as plans
from strata.sources.versioned import VersionedStore
from strata.streaming.retries import add_alarms, alarms_once, keep_alarms_once
from strata.streaming.sources import folder_stream
from tests.oracle import assert_same_rows


def test_retries_removed_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_rows(plans.alarm_retries_removed(spark, base), base, plans.ALARM_RETRIES_REMOVED_SQL)


@pytest.mark.parametrize("cut", ["record_offset", "feed_partition", "value"])
def test_files_in_any_order_and_restarts_give_the_same_alarms(spark, sf001, cut):
    """The feed lands in five files, in no order of time, and the stream stops and starts in between."""
    root = tempfile.mkdtemp(prefix="strata-retries-")
    feed = spark.read.parquet(f"{sf001}/alarm_feed.parquet")
    staged = feed.withColumn("file", F.pmod(F.xxhash64(F.col(cut)), F.lit(5)))
    staged.repartition("file").write.partitionBy("file").parquet(f"{root}/staged")
    os.makedirs(f"{root}/landing")
    store = VersionedStore(spark, f"{root}/store")
    for start in (range(0, 3), range(3, 5), range(0)):
        for i in start:
            for name in os.listdir(f"{root}/staged/file={i}") if os.path.isdir(f"{root}/staged/file={i}") else []:
                if name.endswith(".parquet"):
                    os.link(f"{root}/staged/file={i}/{name}", f"{root}/landing/{i}-{name}")
        stream = folder_stream(spark, f"{root}/landing", feed.schema, 1)
        keep_alarms_once(stream, store, f"{root}/checkpoint").awaitTermination()
    # A lost checkpoint makes the stream read everything again.
    keep_alarms_once(folder_stream(spark, f"{root}/landing", feed.schema), store, f"{root}/other").awaitTermination()
    assert_same_rows(alarms_once(store), sf001, plans.ALARM_RETRIES_REMOVED_SQL)


def test_a_retry_of_a_retry_is_one_too(spark):
    # Made-up messages: the same text every 40 seconds, then after a pause of 60 and of 61 seconds.
    text = '{"timestamp": "20260301 10:05:00", "node": "n", "alarm": "x"}'
    seconds = [3500, 3540, 3580, 3620, 3680, 3741]
    rows = [(i, s, text) for i, s in enumerate(seconds)] + [(10, 3741, text), (11, 3742, text + " "), (12, 3743, "no alarm")]
    feed = spark.createDataFrame(rows, "record_offset long, s long, value string").select(
        "record_offset", F.timestamp_seconds("s").alias("received_at"), "value")
    for order in ([0, 1, 2, 3, 4, 5, 10, 11, 12], [12, 11, 10, 5, 4, 3, 2, 1, 0]):
        store = VersionedStore(spark, tempfile.mkdtemp(prefix="strata-retries-"))
        for i in range(0, 9, 3):
            add_alarms(store, feed.where(F.col("record_offset").isin(order[i:i + 3])))
        assert not add_alarms(store, feed)
        assert sorted(r.record_offset for r in alarms_once(store).collect()) == [0, 5, 11]
