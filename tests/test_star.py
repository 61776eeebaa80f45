import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import rentals, star
from strata.sources.tables import Tables
from strata.sources.versioned import VersionedStore, upsert
from tests.oracle import assert_same_rows, explain_text


def _store(spark):
    return VersionedStore(spark, os.path.join(tempfile.mkdtemp(prefix="strata-star-"), "star"))


def test_full_load_matches_fact_sql(spark, sf001):
    assert_same_rows(star.star_schema_load(spark, sf001), sf001, rentals.STAR_FACT_SALES_SQL)


def test_incremental_loads_equal_full_load(spark, sf001):
    assert_same_rows(star.star_incremental_load(spark, sf001), sf001, rentals.STAR_FACT_SALES_SQL)


def test_reload_is_idempotent_and_failed_load_invisible(spark, sf001):
    t = Tables(spark, sf001)
    store = _store(spark)
    star.load_star(store, star.star_from_sources(t))
    before = {n: sorted(map(tuple, star.read_star(store, n).collect())) for n in star.STAR_KEYS}
    star.load_star(store, star.star_from_sources(t))
    assert {n: sorted(map(tuple, star.read_star(store, n).collect())) for n in star.STAR_KEYS} == before
    tables = star.star_from_sources(t)
    # A fact whose computation fails after both dimensions were written.
    tables["fact_sales"] = tables["fact_sales"].withColumn(
        "amount", F.when(F.col("sales_id") > 0, F.raise_error("load failed")).otherwise(F.col("amount")))
    with pytest.raises(Exception):
        star.load_star(store, {"dim_customers": t.renter.select(
            "customer_id", F.lit("changed").alias("name"), F.lit(True).alias("active")),
            "dim_films": tables["dim_films"], "fact_sales": tables["fact_sales"]})
    assert {n: sorted(map(tuple, star.read_star(store, n).collect())) for n in star.STAR_KEYS} == before


def test_incremental_load_rewrites_only_touched_key_ranges(spark, sf001):
    t = Tables(spark, sf001)
    store = _store(spark)
    # Narrow ranges (64 ids) so that the loads span many of them.
    star.incremental_star_load(spark, t, store, until="2025-06-01 00:00:00", part_bits=6)
    before = dict(store.latest().versions)
    star.incremental_star_load(spark, t, store, part_bits=6)
    after = dict(store.latest().versions)
    fact_before = {k: v for k, v in before.items() if k.startswith("fact_sales#")}
    kept = [k for k, v in fact_before.items() if after.get(k) == v]
    assert 0 < len(kept) < len(fact_before)
    assert_same_rows(star.read_star(store, "fact_sales"), sf001, rentals.STAR_FACT_SALES_SQL)


def test_narrow_key_ranges_give_the_same_star(spark, sf001):
    store = _store(spark)
    t = Tables(spark, sf001)
    tables = star.star_from_sources(t)
    first = {n: df.where(F.col(star.STAR_KEYS[n][0]) % 2 == 0) for n, df in tables.items()}
    star.load_star(store, first, part_bits=6)
    star.load_star(store, tables, part_bits=6)
    assert len([k for k in store.latest().versions if k.startswith("fact_sales#")]) > 10
    assert_same_rows(star.read_star(store, "fact_sales"), sf001, rentals.STAR_FACT_SALES_SQL)


def test_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    rows = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    assert sorted(map(tuple, upsert(target, rows, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_summary_refresh_and_unique_check(spark, sf001):
    store = _store(spark)
    with pytest.raises(LookupError):
        star.read_materialized(store, "rental_by_category")
    stored, direct = (sorted(map(tuple, f(spark, sf001).collect())) for f in (star.rental_by_category_refresh, rentals.sales_by_film_category))
    assert stored == direct and stored
    good = spark.createDataFrame([("x", 1)], "category string, total_sales int")
    star.refresh_materialized(store, "s", good, ["category"])
    bad = spark.createDataFrame([("x", 1), ("x", 2)], "category string, total_sales int")
    with pytest.raises(ValueError):
        star.refresh_materialized(store, "s", bad, ["category"])
    assert [tuple(r) for r in star.read_materialized(store, "s").collect()] == [("x", 1)]


def test_payment_months_and_pruned_reads(spark, sf001):
    got = star.payment_monthly_partitions(spark, sf001)
    assert_same_rows(got, sf001, star.PAYMENT_MONTHLY_PARTITIONS_SQL)
    path = os.path.join(tempfile.mkdtemp(prefix="strata-pay-"), "payment")
    star.write_payment_months(Tables(spark, sf001).payment, path)
    month = star.read_payment_month(spark, path, "2025-01-01")
    plan = explain_text(month)
    assert "PartitionFilters" in plan and "month" in plan
    bounds = month.agg(F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi")).first()
    assert bounds.lo >= dt.datetime(2025, 1, 1) and bounds.hi < dt.datetime(2025, 2, 1)
    whole = Tables(spark, sf001).payment.where(
        (F.col("payment_date") >= F.lit("2025-01-01 00:00:00").cast("timestamp"))
        & (F.col("payment_date") < F.lit("2025-02-01 00:00:00").cast("timestamp")))
    assert month.count() == whole.count()
