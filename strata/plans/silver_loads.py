"""Silver built up load by load, with a record of the loads it has taken in.

Every bronze load has a number. A silver run takes in all loads that no finished run has taken,
joins their history rows to the orders loaded so far, and adds the result to silver. History rows whose order
is not there yet wait in a table of their own, so a later run finds them without reading old history again.

The new silver rows, the rows still waiting and the record of the run are published in one commit. A run
that stops before it leaves everything as it was, and the next one takes in the same loads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.retail import SILVER_COLUMNS, exclude_status, with_partition_date
from strata.sources.versioned import VersionedStore
from strata.sources.workspace import cut_lineage

HISTORY = "historyid bigint, orderid bigint, status string, updatedat timestamp_ntz"
SCHEMAS = {
    "loads": "load int",
    "orders": "orderid bigint, ordertime timestamp_ntz, branch string, load int",
    "history": f"{HISTORY}, load int",
    "waiting": HISTORY,
    "silver": "orderid bigint, ordertime timestamp_ntz, branch string, historyid bigint, status string, "
              "updatedat timestamp_ntz, update date",
    "runs": "run int, loads array<int>, silver_rows bigint, dates bigint",
}


def schema_of(store: VersionedStore, table: str) -> StructType:
    return store.spark.createDataFrame([], SCHEMAS[table]).schema


def stored(store: VersionedStore, table: str) -> DataFrame:
    """One of the growing tables: ``loads``, ``orders``, ``history``, ``silver`` or ``runs``."""
    return store.appended(table, schema_of(store, table))


def add_load(store: VersionedStore, number: int, orders: DataFrame, history: DataFrame) -> bool:
    """Store one bronze load, which may be empty. A load stored before is left alone; the result is then False."""
    if stored(store, "loads").where(F.col("load") == number).take(1):
        return False
    attempt, load = uuid.uuid4().hex, F.lit(number)
    for table, rows in (("orders", orders), ("history", history)):
        columns = schema_of(store, table).names[:-1]
        store.append(table, rows.select(*columns).withColumn("load", load), attempt, partition_by="load")
    store.append("loads", store.spark.range(1).select(load.alias("load")), attempt)
    return store.commit({}, batch_id=attempt)


@dataclass(frozen=True)
class SilverRun:
    """What a run will add: computed, but not yet written."""

    number: int
    loads: list[int]
    rows: DataFrame
    waiting: DataFrame


def prepare_run(store: VersionedStore) -> SilverRun | None:
    """Join the loads that silver has not taken in yet, or None if there are none."""
    runs = stored(store, "runs")
    taken = runs.select(F.explode("loads").alias("load"))
    loads = sorted(r["load"] for r in stored(store, "loads").join(taken, "load", "left_anti").collect())
    if not loads:
        return None
    orders, history = stored(store, "orders"), stored(store, "history")
    is_new = F.col("load").isin(loads)
    fresh = exclude_status(history.where(is_new)).drop("load")
    matched = fresh.join(orders.drop("load"), "orderid", "left").unionByName(
        store.read("waiting", schema_of(store, "waiting")).join(orders.where(is_new).drop("load"), "orderid", "left"))
    matched = cut_lineage(matched)
    found = F.col("ordertime").isNotNull()
    rows = with_partition_date(matched.where(found), "updatedat").select(*SILVER_COLUMNS)
    return SilverRun(runs.count() + 1, loads, rows, matched.where(~found).select(*schema_of(store, "waiting").names))


def write_run(store: VersionedStore, run: SilverRun) -> None:
    """Publish the rows of a run together with the record of the loads it took in."""
    attempt = uuid.uuid4().hex
    size = run.rows.agg(F.count(F.lit(1)).alias("silver_rows"), F.countDistinct("update").alias("dates"))
    record = size.select(F.lit(run.number).alias("run"), F.array(*map(F.lit, run.loads)).alias("loads"), "silver_rows", "dates")
    store.append("silver", run.rows.repartitionByRange("update", "historyid"), attempt, partition_by="update")
    store.append("runs", record, attempt)
    store.commit({"waiting": run.waiting}, batch_id=attempt)


def run_silver(store: VersionedStore) -> bool:
    """Bring silver up to date with all loads; False when it was."""
    run = prepare_run(store)
    if run is not None:
        write_run(store, run)
    return run is not None
