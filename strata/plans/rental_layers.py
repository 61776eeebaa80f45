"""Rental payments through bronze, silver and gold, for monthly revenue by country.

Bronze takes payments after a stored bookmark and leaves out those it has. Silver, replaced as a whole, holds every payment
with the country of its customer. Gold is a headed CSV report. A stage that fails stops the run; running
again adds no payment twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import rentals as ops
from strata.operators.retail import with_partition_date
from strata.sources.bookmarks import BookmarkStore, incremental_window
from strata.sources.layers import bronze_append, gold_csv_scan, gold_csv_write, layer_scan, overwrite_partitioned
from strata.sources.tables import Tables
from strata.sources.workspace import fresh_workspace

PAYMENT_KEY = ["payment_date", "payment_id"]  # payment ids alone repeat
GOLD_SCHEMA = "country string, month date, payments bigint, customers bigint, revenue decimal(38,2)"


def load_payments(spark: SparkSession, root: str, payment: DataFrame, until: str | None = None) -> None:
    """Add payments later than the bookmark to bronze, then move the bookmark."""
    marks = BookmarkStore(spark, f"{root}/_bookmarks")
    batch, upper = incremental_window(payment, "payment_date", marks.read("payment"), until)
    if upper is not None:
        bronze_append(spark, with_partition_date(batch, "payment_date"), PAYMENT_KEY, f"{root}/bronze/payment")
        marks.write("payment", upper, payment.schema["payment_date"].dataType.simpleString())


def run_rental_layers(spark: SparkSession, root: str, t: Tables, until: str | None = None) -> DataFrame:
    """One run of all stages below folder ``root``; returns the gold report as read back."""
    load_payments(spark, root, t.payment, until)
    bronze = layer_scan(spark, f"{root}/bronze/payment")
    if bronze is None:
        return gold_csv_scan(spark, f"{root}/gold/country_revenue", GOLD_SCHEMA)
    enriched = ops.with_customer_country(bronze, t.renter, t.address, t.city)
    overwrite_partitioned(enriched, f"{root}/silver/payment", key="payment_id")
    gold_csv_write(ops.country_revenue(layer_scan(spark, f"{root}/silver/payment")), f"{root}/gold/country_revenue")
    return gold_csv_scan(spark, f"{root}/gold/country_revenue", GOLD_SCHEMA)


def rental_medallion_run(spark: SparkSession, base: str) -> DataFrame:
    """Monthly payments, customers and revenue per country, from empty storage."""
    return run_rental_layers(spark, fresh_workspace(spark, "rental-layers"), Tables(spark, base))


RENTAL_MEDALLION_RUN_SQL = """
SELECT c.country, CAST(date_trunc('month', timezone('UTC', p.payment_date)) AS DATE) AS month, count(*) AS payments,
       count(DISTINCT p.customer_id) AS customers, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue
FROM payment p LEFT JOIN renter r ON r.customer_id = p.customer_id
LEFT JOIN address a ON a.address_id = r.address_id LEFT JOIN city c ON c.city_id = a.city_id
GROUP BY 1, 2
"""
