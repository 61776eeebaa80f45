"""The sales star schema: two dimensions and one fact, loaded with upserts.

Every load writes new versions of all three tables and publishes them with a
single commit (see ``strata.sources.versioned``), so readers see either the
previous star or the new one, never a mix, and a load that fails part-way leaves
the previous star in place. Reloading the same data changes nothing: rows whose
key is in the new data replace the stored row whole; other stored rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import rentals as ops
from strata.sources.bookmarks import BookmarkStore, incremental_window
from strata.sources.layers import rebalanced
from strata.sources.tables import Tables
from strata.sources.versioned import VersionedStore, upsert
from strata.sources.workspace import fresh_workspace

# Star tables and their keys.
STAR_KEYS = {"dim_customers": ["customer_id"], "dim_films": ["film_id"], "fact_sales": ["sales_id"]}
STAR_SCHEMAS = {
    "dim_customers": "customer_id bigint, name string, active boolean",
    "dim_films": "film_id bigint, title string, release_year int",
    "fact_sales": "sales_id bigint, sale_date date, customer_id bigint, amount decimal(18,3), film_id bigint",
}
# Star tables are stored in key ranges of 2^PART_BITS ids. Ids grow with time, so
# a load of new sales touches the newest ranges (plus the few ranges of repeated
# old ids) and only those are read and rewritten.
PART_BITS = 20


def _part(key: str, bits: int):
    return F.shiftright(F.col(key), bits)


def read_star(store: VersionedStore, name: str) -> DataFrame:
    """A committed star table (empty before the first load)."""
    return store.read_parts(name, store.spark.createDataFrame([], STAR_SCHEMAS[name]).schema)


def load_star(store: VersionedStore, tables: dict[str, DataFrame], batch_id=None, part_bits: int = PART_BITS) -> bool:
    """Upsert each given star table by its key into the stored star, in one commit.

    Rows whose key is in the new data replace the stored row whole; other stored
    rows stay. Only the key ranges the new rows fall in are read and rewritten.
    """
    parts, cached = {}, []
    try:
        for name, rows in tables.items():
            key = STAR_KEYS[name][0]
            schema = store.spark.createDataFrame([], STAR_SCHEMAS[name]).schema
            # The new rows are read twice (touched ranges, then the write): compute them once.
            rows = rows.select(*schema.fieldNames()).persist()
            cached.append(rows)
            # One value per touched range comes back.
            touched = [r[0] for r in rows.select(_part(key, part_bits)).distinct().collect()]
            current = store.read_parts(name, schema, touched)
            merged = (upsert(current, rows, [key]).withColumn("part", _part(key, part_bits))
                      .repartitionByRange("part", key).sortWithinPartitions("part", key))  # few files per range
            # An upsert never empties a range its new rows fall in.
            parts[name] = (merged, "part", touched, touched)
        return store.commit({}, batch_id=batch_id, parts=parts)
    finally:
        for rows in cached:
            rows.unpersist()


def star_from_sources(t: Tables) -> dict[str, DataFrame]:
    """All three star tables built from the rental database."""
    return {"dim_customers": ops.dim_customers(t.renter),
            "dim_films": ops.dim_films(t.film),
            "fact_sales": ops.fact_sales(t.payment, t.renter, t.rental, t.inventory)}


def incremental_star_load(spark: SparkSession, t: Tables, store: VersionedStore, until: str | None = None,
                          part_bits: int = PART_BITS) -> bool:
    """Load only payments after the stored ``payment_date`` bookmark (up to ``until``),
    refresh both dimensions by key, and advance the bookmark after the commit.

    Returns False when there was nothing new. A rerun after a crash between the
    commit and the bookmark write repeats the same upserts, which changes nothing.
    """
    marks = BookmarkStore(spark, f"{store.root}/_bookmarks")
    batch, upper = incremental_window(t.payment, "payment_date", marks.read("payment"), until)
    if upper is None:
        return False
    fact = ops.fact_sales(batch, t.renter, t.rental, t.inventory)
    load_star(store, {"dim_customers": ops.dim_customers(t.renter), "dim_films": ops.dim_films(t.film),
                      "fact_sales": fact}, part_bits=part_bits)
    marks.write("payment", upper, "timestamp")
    return True


def _fact(store: VersionedStore) -> DataFrame:
    return read_star(store, "fact_sales")


def star_schema_load(spark: SparkSession, base: str) -> DataFrame:
    """Build the star from the sources in ``base`` into empty targets; returns the fact."""
    store = VersionedStore(spark, fresh_workspace(spark, "star"))
    load_star(store, star_from_sources(Tables(spark, base)))
    return _fact(store)


# First incremental run covers payments up to this moment (UTC).
FIRST_RUN_UNTIL = "2025-01-01 00:00:00"


def star_incremental_load(spark: SparkSession, base: str, first_until: str = FIRST_RUN_UNTIL) -> DataFrame:
    """Two incremental runs, the first bounded at ``first_until``; returns the fact,
    which equals one full load."""
    store = VersionedStore(spark, fresh_workspace(spark, "star-incremental"))
    t = Tables(spark, base)
    incremental_star_load(spark, t, store, until=first_until)
    incremental_star_load(spark, t, store)
    return _fact(store)


# ---------------------------------------------------------------- stored summaries

def refresh_materialized(store: VersionedStore, name: str, rows: DataFrame, unique_key: list[str]) -> None:
    """Store a new version of a summary after checking its key is unique. A failed
    check raises and the previous version stays the one readers see."""
    dup = rows.groupBy(*unique_key).count().where(F.col("count") > 1).limit(1)
    if dup.count() > 0:
        raise ValueError(f"{name}: {unique_key} is not unique; keeping the previous version")
    store.commit({name: rows})


def read_materialized(store: VersionedStore, name: str) -> DataFrame:
    """A stored summary; raises while it has never been refreshed."""
    df = store.read(name)
    if df is None:
        raise LookupError(f"{name} has not been populated yet; refresh it first")
    return df


def rental_by_category_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the stored per-category sales summary and read it back."""
    t = Tables(spark, base)
    store = VersionedStore(spark, fresh_workspace(spark, "summaries"))
    rows = ops.sales_by_film_category(t.payment, t.rental, t.inventory, t.film, t.film_category, t.category)
    refresh_materialized(store, "rental_by_category", rows, ["category"])
    return read_materialized(store, "rental_by_category")


# ---------------------------------------------------------------- monthly payment storage

def write_payment_months(payment: DataFrame, path: str) -> None:
    """Append payments into half-open UTC calendar-month partitions; a month's folder
    is created when its first row arrives."""
    (rebalanced(ops.with_payment_month(payment), "month", "payment_date")
     .write.mode("append").partitionBy("month").parquet(path))


def read_payment_month(spark: SparkSession, path: str, month) -> DataFrame:
    """One month of payments; the filter on the partition column prunes all other months."""
    return spark.read.parquet(path).where(F.col("month") == F.lit(month).cast("date"))


def payment_monthly_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Payments stored by month and read back whole."""
    path = f"{fresh_workspace(spark, 'payments')}/payment"
    write_payment_months(Tables(spark, base).payment, path)
    return spark.read.parquet(path).select("payment_id", "customer_id", "staff_id", "rental_id", "amount",
                                           "payment_date", "month")


PAYMENT_MONTHLY_PARTITIONS_SQL = """
SELECT payment_id, customer_id, staff_id, rental_id, amount, payment_date,
       CAST(date_trunc('month', timezone('UTC', payment_date)) AS DATE) AS month
FROM payment
"""
