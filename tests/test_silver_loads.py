"""Silver built up load by load: stops, repeats and rows that wait for their order."""

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.retail import silver_orders
from strata.plans import silver_loads as runs
from strata.sources.tables import Tables
from strata.sources.versioned import VersionedStore


def _store(spark):
    return VersionedStore(spark, tempfile.mkdtemp(prefix="strata-silver-"))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_silver_equals_a_full_rebuild_whatever_stops(spark, sf001, odd, monkeypatch):
    for base in (odd, sf001):
        t, store = Tables(spark, base), _store(spark)
        part = lambda table, key, i: table.where(F.pmod(F.xxhash64(key, F.lit(key)), F.lit(4)) == i)
        for i in range(4):
            add = lambda: runs.add_load(store, i, part(t.retail_orders, "orderid", i), part(t.order_history, "historyid", i))
            if i == 1:  # stops after the rows are written and before they are published
                monkeypatch.setattr(store, "commit", lambda *a, **k: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    add()
                monkeypatch.undo()
            assert add() and not add()
            if i == 2:
                monkeypatch.setattr(store, "commit", lambda *a, **k: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    runs.run_silver(store)
                monkeypatch.undo()
                continue
            assert runs.run_silver(store) and not runs.run_silver(store)
        expected = silver_orders(t.retail_orders, t.order_history)
        assert _rows(runs.stored(store, "silver")) == _rows(expected)
        found = runs.stored(store, "runs").orderBy("run").collect()
        assert [(r.run, r.loads) for r in found] == [(1, [0]), (2, [1]), (3, [2, 3])]
        assert sum(r.silver_rows for r in found) == expected.count()


def test_history_waits_for_its_order(spark):
    orders = spark.sql("SELECT 1L orderid, TIMESTAMP_NTZ'2025-01-01' ordertime, 'b' branch")
    history = spark.sql("""SELECT * FROM VALUES (1L, 1L, 'NEW', TIMESTAMP_NTZ'2025-01-02'), (2L, 1L, 'INTRANSIT', TIMESTAMP_NTZ'2025-01-02'),
                           (3L, 9L, 'NEW', TIMESTAMP_NTZ'2025-01-02') t(historyid, orderid, status, updatedat)""")
    store = _store(spark)
    runs.add_load(store, 5, orders.limit(0), history)
    assert runs.run_silver(store)
    runs.add_load(store, 7, orders, history.limit(0))
    assert runs.run_silver(store)
    assert [(r.run, r.loads, r.silver_rows, r.dates) for r in runs.stored(store, "runs").orderBy("run").collect()] == [
        (1, [5], 0, 0), (2, [7], 1, 1)]
    assert [r.historyid for r in store.read("waiting").collect()] == [3]
