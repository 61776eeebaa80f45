import os
import tempfile

from pyspark.sql import functions as F

from strata.plans import medallion as m
from strata.plans import retail
from strata.sources.tables import Tables
from tests.oracle import assert_same_rows


def _store():
    return m.MedallionStore(os.path.join(tempfile.mkdtemp(prefix="strata-medallion-"), "store"))


def test_bronze_first_load_copies_every_row(spark, sf001):
    assert_same_rows(m.bronze_ingest_orders(spark, sf001), sf001, retail.BRONZE_ORDERS_SQL)
    assert_same_rows(m.bronze_ingest_history(spark, sf001), sf001, retail.BRONZE_HISTORY_SQL)


def test_silver_and_gold_match_sql(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    m.run_daily(spark, t.retail_orders, t.order_history, store)
    silver = spark.read.parquet(store.silver).select(*m.ops.SILVER_COLUMNS)
    assert_same_rows(silver, sf001, retail.SILVER_ALL_ORDERS_SQL)
    assert_same_rows(m.read_gold_avg(spark, store), sf001, retail.DELIVERY_AVG_SQL, ordered=True)
    assert_same_rows(m.read_gold_count(spark, store), sf001, retail.DELIVERY_COUNT_SQL, ordered=True)
    # The CSV files themselves carry a header and the report order.
    import glob
    parts = sorted(glob.glob(os.path.join(store.gold_avg, "*.csv")))
    lines = [ln for p in parts for ln in open(p).read().splitlines()]
    assert lines[0] == "branch,avg_deliverytime"


def test_daily_run_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    first = sorted(map(tuple, m.run_daily(spark, t.retail_orders, t.order_history, store).collect()))
    second = m.run_daily(spark, t.retail_orders, t.order_history, store)
    assert sorted(map(tuple, second.collect())) == first
    assert_same_rows(second, sf001, retail.MEDALLION_DAILY_RUN_SQL)
    bronze = spark.read.parquet(store.bronze("order_history"))
    assert bronze.count() == bronze.select("historyid").distinct().count() == t.order_history.count()


def test_failed_stage_stops_the_run(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    m.ingest_bronze(spark, store, "retail_orders", t.retail_orders)
    # History never reached bronze, so silver must refuse to build and gold never runs.
    import pytest
    with pytest.raises(RuntimeError):
        m.rebuild_silver(spark, store)
    assert m.layer_scan(spark, store.silver) is None


def test_two_increments_equal_one_full_load_and_rerun_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    m.ingest_bronze(spark, store, "order_history", t.order_history, until="2025-03-01 00:00:00")
    mark1 = store.bookmarks(spark).read("order_history")
    m.ingest_bronze(spark, store, "order_history", t.order_history)
    assert m.ingest_bronze(spark, store, "order_history", t.order_history) is None
    bronze = spark.read.parquet(store.bronze("order_history"))
    assert mark1 <= "2025-03-01 00:00:00"
    # Rows committed late (time at or before the first mark, not loaded by run 1) are
    # missed by a strict bookmark; every other row is loaded exactly once.
    source = t.order_history
    # The source did not change between the runs, so every row is loaded exactly once.
    assert bronze.count() == bronze.select("historyid").distinct().count() == source.count()
    assert store.bookmarks(spark).read("order_history") == \
        source.agg(F.max("updatedat").cast("string")).first()[0]


def test_restart_after_append_before_bookmark_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    key, time_col = m.SOURCES["retail_orders"]
    from strata.operators.retail import with_partition_date
    from strata.sources.layers import bronze_append
    # Simulate a crash: the rows were appended but the bookmark was never written.
    bronze_append(spark, with_partition_date(t.retail_orders, time_col), key, store.bronze("retail_orders"))
    m.ingest_bronze(spark, store, "retail_orders", t.retail_orders)
    bronze = spark.read.parquet(store.bronze("retail_orders"))
    assert bronze.count() == t.retail_orders.count() == bronze.select("orderid").distinct().count()


def test_incremental_silver_equals_full_rebuild(spark, sf001):
    assert_same_rows(m.silver_incremental_refresh(spark, sf001), sf001, retail.SILVER_ALL_ORDERS_SQL)


def test_incremental_silver_with_orders_arriving_after_history(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    m.ingest_bronze(spark, store, "order_history", t.order_history)
    first_orders = t.retail_orders.where(F.col("orderid") % 2 == 0)
    m.ingest_bronze(spark, store, "retail_orders", first_orders)
    m.rebuild_silver(spark, store)
    late_orders = t.retail_orders.where(F.col("orderid") % 2 == 1)
    bronze_late = m.ops.with_partition_date(late_orders, "ordertime")
    from strata.sources.layers import bronze_append
    bronze_append(spark, bronze_late, "orderid", store.bronze("retail_orders"))
    m.refresh_silver(spark, store, late_orders, None)
    silver = spark.read.parquet(store.silver).select(*m.ops.SILVER_COLUMNS)
    assert_same_rows(silver, sf001, retail.SILVER_ALL_ORDERS_SQL)


def test_silver_takes_in_loads_left_over_by_a_stopped_run(spark, sf001):
    t = Tables(spark, sf001)
    store = _store()
    m.ingest_bronze(spark, store, "retail_orders", t.retail_orders, until="2025-05-01 00:00:00")
    m.catch_up_silver(spark, store)  # nothing to join yet
    m.ingest_bronze(spark, store, "order_history", t.order_history, until="2025-05-01 00:00:00")
    m.catch_up_silver(spark, store)
    m.ingest_bronze(spark, store, "retail_orders", t.retail_orders)
    m.ingest_bronze(spark, store, "order_history", t.order_history)
    # The run stops here. The next one finds no new source rows, but silver is behind.
    assert m.ingest_bronze(spark, store, "retail_orders", t.retail_orders) is None
    assert m.ingest_bronze(spark, store, "order_history", t.order_history) is None
    m.catch_up_silver(spark, store)
    silver = spark.read.parquet(store.silver)
    assert_same_rows(silver.select(*m.ops.SILVER_COLUMNS), sf001, retail.SILVER_ALL_ORDERS_SQL)
    m.catch_up_silver(spark, store)
    assert sorted(spark.read.parquet(store.silver).inputFiles()) == sorted(silver.inputFiles())


def test_gold_reload_of_missing_folder_is_empty(spark):
    df = m.gold_csv_scan(spark, os.path.join(tempfile.mkdtemp(), "absent"), m.AVG_SCHEMA)
    assert df.count() == 0 and df.columns == ["branch", "avg_deliverytime"]


def test_bookmark_filter_reaches_the_scan(spark, sf001):
    from strata.sources.bookmarks import incremental_window
    from tests.oracle import explain_text
    batch, _ = incremental_window(Tables(spark, sf001).order_history, "updatedat", "2025-06-01 00:00:00")
    plan = explain_text(batch, "simple")
    assert "PushedFilters: [IsNotNull(updatedat), GreaterThan(updatedat" in plan
    assert "ReadSchema: struct<historyid:bigint,orderid:bigint,status:string,updatedat:timestamp_ntz>" in plan


def test_report_text_survives_the_csv_files(spark, tmp_path):
    from strata.sources.layers import gold_csv_scan, gold_csv_write
    names = ["A", " A", "A ", 'say "A"', "A, B", "A\nB", "\\A"]
    report = spark.createDataFrame([(n, float(k)) for k, n in enumerate(names)], "branch string, hours double")
    gold_csv_write(report, str(tmp_path / "report"))
    back = gold_csv_scan(spark, str(tmp_path / "report"), report.schema).orderBy("hours")
    assert [r.branch for r in back.collect()] == names
