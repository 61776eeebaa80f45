"""The layered retail flow: bronze loads, silver rebuild and gold reports.

Bronze copies each source table incrementally, strictly after that table's own
bookmark, into Parquet partitioned by the date ``update``. Silver joins orders to
their history without in-transit rows and is replaced as a whole (or, for the
incremental variant, partition by partition). Gold holds two headed CSV reports:
mean delivery hours and delivery counts per branch.

Every stage is idempotent: bronze skips keys already present in the partitions
a batch touches, silver and gold are replaced. A failing stage raises and stops
the run, so later stages never read a half-built layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.operators import retail as ops
from strata.sources.bookmarks import BookmarkStore, incremental_window
from strata.sources.layers import (bronze_append, gold_csv_scan, gold_csv_write, layer_scan,
                                   overwrite_partitioned, replace_partitions, union_parts)
from strata.sources.tables import Tables
from strata.sources.workspace import fresh_workspace

AVG_SCHEMA = StructType([StructField("branch", StringType()), StructField("avg_deliverytime", DoubleType())])
COUNT_SCHEMA = StructType([StructField("branch", StringType()), StructField("deliveries_count", LongType())])

# Source tables of the flow: name -> (key, time column).
SOURCES = {"retail_orders": ("orderid", "ordertime"), "order_history": ("historyid", "updatedat")}


@dataclass(frozen=True)
class MedallionStore:
    """Locations of every layer under one root folder."""
    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/allorders"

    @property
    def gold_avg(self) -> str:
        return f"{self.root}/gold/deliveriesavg"

    @property
    def gold_count(self) -> str:
        return f"{self.root}/gold/deliveriescount"

    def bookmarks(self, spark: SparkSession) -> BookmarkStore:
        return BookmarkStore(spark, f"{self.root}/_bookmarks")


def ingest_bronze(spark: SparkSession, store: MedallionStore, table: str, source: DataFrame,
                  until: str | None = None, lookback: str | None = None) -> str | None:
    """One incremental load of ``source`` into bronze; returns the new bookmark (or None
    when nothing was new). The bookmark is written after the append."""
    key, time_col = SOURCES[table]
    marks = store.bookmarks(spark)
    batch, upper = incremental_window(source, time_col, marks.read(table), until, lookback)
    if upper is None:
        return None
    bronze_append(spark, ops.with_partition_date(batch, time_col), key, store.bronze(table))
    marks.write(table, upper, source.schema[time_col].dataType.simpleString())
    return upper


def rebuild_silver(spark: SparkSession, store: MedallionStore) -> DataFrame:
    """Replace silver with the join of the bronze tables; returns the new silver."""
    silver_from_bronze(spark, store)
    return layer_scan(spark, store.silver)


def silver_from_bronze(spark: SparkSession, store: MedallionStore) -> None:
    """Replace silver with the join of the bronze tables."""
    orders = layer_scan(spark, store.bronze("retail_orders"))
    history = layer_scan(spark, store.bronze("order_history"))
    if orders is None or history is None:
        raise RuntimeError("bronze is empty: load both source tables before building silver")
    overwrite_partitioned(ops.silver_orders(orders, history), store.silver, key="historyid")


def refresh_silver(spark: SparkSession, store: MedallionStore, new_orders: DataFrame | None,
                   new_history: DataFrame | None) -> None:
    """Rewrite only the silver partitions touched by newly loaded bronze rows.

    A partition is touched when a new history row falls on its date, or when a
    newly loaded order has (earlier loaded) history rows on it. Each touched
    partition is recomputed from bronze and replaced; others keep their files.
    """
    orders = layer_scan(spark, store.bronze("retail_orders"))
    history = layer_scan(spark, store.bronze("order_history"))
    if orders is None or history is None:
        return
    touched = []
    if new_history is not None:
        touched.append(new_history.select(F.to_date("updatedat").alias("update")))
    if new_orders is not None:
        touched.append(history.join(new_orders.select("orderid"), "orderid", "left_semi").select("update"))
    if not touched:
        return
    dates = union_parts(*touched).distinct()
    part = ops.silver_orders(orders, history.join(dates, "update", "left_semi").drop("update"))
    replace_partitions(part, store.silver, key="historyid")


def catch_up_silver(spark: SparkSession, store: MedallionStore, lookback: str | None = None) -> None:
    """Bring silver up to date with every bronze load it has not taken in yet.

    Silver keeps a bookmark of its own for each bronze table and moves it only after its
    partitions are written, so a run that stopped anywhere after a bronze load is made
    good by the next one. ``lookback`` must be at least that of the bronze loads.
    """
    marks = store.bookmarks(spark)
    new, taken = {}, {}
    for table, (_, time_col) in SOURCES.items():
        bronze, loaded = layer_scan(spark, store.bronze(table)), marks.read(table)
        if bronze is None or loaded is None:
            return  # silver needs both tables; it takes in these loads once the other is there
        before = marks.read(f"silver_{table}")
        if loaded == before and not lookback:
            new[table] = None
            continue
        new[table], _ = incremental_window(bronze, time_col, before, loaded, lookback)
        taken[table] = (loaded, bronze.schema[time_col].dataType.simpleString())
    refresh_silver(spark, store, new["retail_orders"], new["order_history"])
    for table, mark in taken.items():
        marks.write(f"silver_{table}", *mark)


def build_gold(spark: SparkSession, store: MedallionStore) -> None:
    """Replace both gold reports from silver."""
    silver = layer_scan(spark, store.silver)
    if silver is None:
        raise RuntimeError("silver is missing: build it before the gold reports")
    orders = silver.select("orderid", "ordertime", "branch").distinct()
    history = silver.select("historyid", "orderid", "status", "updatedat")
    write_gold(store, ops.branch_delivery_stats(ops.delivery_pairs(orders, history)))


def write_gold(store: MedallionStore, stats: DataFrame) -> None:
    """Replace both gold reports; the per-branch aggregate feeding them is computed once."""
    stats = stats.cache()
    try:
        gold_csv_write(ops.deliveries_avg(stats), store.gold_avg)
        gold_csv_write(ops.deliveries_count(stats), store.gold_count)
    finally:
        stats.unpersist()


def read_gold_avg(spark: SparkSession, store: MedallionStore) -> DataFrame:
    return ops.deliveries_avg(gold_csv_scan(spark, store.gold_avg, AVG_SCHEMA))


def read_gold_count(spark: SparkSession, store: MedallionStore) -> DataFrame:
    return gold_csv_scan(spark, store.gold_count, COUNT_SCHEMA).orderBy(
        F.col("deliveries_count").desc(), F.col("branch").asc())


def run_daily(spark: SparkSession, orders: DataFrame, history: DataFrame, store: MedallionStore) -> DataFrame:
    """One scheduled run: both bronze loads, the silver rebuild, both gold reports, in
    that order. Returns the gold results joined per branch."""
    ingest_bronze(spark, store, "retail_orders", orders)
    ingest_bronze(spark, store, "order_history", history)
    silver_from_bronze(spark, store)
    build_gold(spark, store)
    return gold_summary(spark, store)


def gold_summary(spark: SparkSession, store: MedallionStore) -> DataFrame:
    """Both gold reports side by side: ``branch, avg_deliverytime, deliveries_count``."""
    return (gold_csv_scan(spark, store.gold_avg, AVG_SCHEMA)
            .join(gold_csv_scan(spark, store.gold_count, COUNT_SCHEMA), "branch", "inner"))


# ---------------------------------------------------------------- jobs over a source folder

def _new_store(spark: SparkSession) -> MedallionStore:
    return MedallionStore(fresh_workspace(spark, "medallion"))


def bronze_ingest_orders(spark: SparkSession, base: str) -> DataFrame:
    """First load of ``retail_orders`` into an empty bronze; returns bronze."""
    store = _new_store(spark)
    ingest_bronze(spark, store, "retail_orders", Tables(spark, base).retail_orders)
    return layer_scan(spark, store.bronze("retail_orders")).select("orderid", "ordertime", "branch", "update")


def bronze_ingest_history(spark: SparkSession, base: str) -> DataFrame:
    """First load of ``order_history`` into an empty bronze; returns bronze."""
    store = _new_store(spark)
    ingest_bronze(spark, store, "order_history", Tables(spark, base).order_history)
    return layer_scan(spark, store.bronze("order_history")).select(
        "historyid", "orderid", "status", "updatedat", "update")


def silver_all_orders(spark: SparkSession, base: str) -> DataFrame:
    """Both tables loaded into an empty bronze, then silver rebuilt; returns silver."""
    store = _new_store(spark)
    t = Tables(spark, base)
    ingest_bronze(spark, store, "retail_orders", t.retail_orders)
    ingest_bronze(spark, store, "order_history", t.order_history)
    return rebuild_silver(spark, store).select(*ops.SILVER_COLUMNS)


def _gold_from_sources(spark: SparkSession, base: str) -> MedallionStore:
    """Both gold reports written straight from the source tables: the delivery pairs
    need only NEW and DELIVERED rows and their orders, which silver keeps unchanged."""
    store = _new_store(spark)
    t = Tables(spark, base)
    write_gold(store, ops.branch_delivery_stats(ops.delivery_pairs(t.retail_orders, t.order_history)))
    return store


def gold_delivery_avg(spark: SparkSession, base: str) -> DataFrame:
    """The gold average report, written as CSV and read back."""
    return read_gold_avg(spark, _gold_from_sources(spark, base))


def gold_delivery_count(spark: SparkSession, base: str) -> DataFrame:
    """The gold count report, written as CSV and read back."""
    return read_gold_count(spark, _gold_from_sources(spark, base))


def medallion_daily_run(spark: SparkSession, base: str) -> DataFrame:
    """One daily run from empty storage; returns both gold reports per branch. Further
    runs over unchanged sources return the same rows."""
    store = _new_store(spark)
    t = Tables(spark, base)
    return run_daily(spark, t.retail_orders, t.order_history, store)


def gold_report_reload(spark: SparkSession, base: str) -> DataFrame:
    """Both gold reports read back from their CSV folders into one typed table, each in
    the reverse of its report order, as a dashboard shows them."""
    store = _gold_from_sources(spark, base)
    avg = gold_csv_scan(spark, store.gold_avg, AVG_SCHEMA).withColumn("report", F.lit("deliveriesavg"))
    cnt = gold_csv_scan(spark, store.gold_count, COUNT_SCHEMA).withColumn("report", F.lit("deliveriescount"))
    return (union_parts(avg, cnt)
            .select("report", "branch", "avg_deliverytime", "deliveries_count")
            .orderBy("report", F.col("avg_deliverytime").desc_nulls_last(), F.col("deliveries_count").asc_nulls_last(),
                     F.col("branch").desc()))


def silver_incremental_refresh(spark: SparkSession, base: str, split: str | None = None) -> DataFrame:
    """Two bronze loads split at ``split`` (default: the middle of the order time range),
    each followed by a partition-wise silver refresh; returns silver, which equals a
    full rebuild."""
    store = _new_store(spark)
    t = Tables(spark, base)
    if split is None:
        split = t.retail_orders.agg(
            F.timestamp_seconds((F.unix_seconds(F.min("ordertime").cast("timestamp"))
                                 + F.unix_seconds(F.max("ordertime").cast("timestamp"))) / 2)
            .cast("timestamp_ntz").cast("string")).first()[0]
    for until in (split, None):
        ingest_bronze(spark, store, "retail_orders", t.retail_orders, until=until)
        ingest_bronze(spark, store, "order_history", t.order_history, until=until)
        catch_up_silver(spark, store)
    return layer_scan(spark, store.silver).select(*ops.SILVER_COLUMNS)
