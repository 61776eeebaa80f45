"""Payments by country, cohort and load outcome, and the steps between order statuses."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import rental_layers, rentals, retail
from strata.sources.tables import Tables
from tests.oracle import assert_same_rows

REPORTS = [
    (rentals.star_load_audit, rentals.STAR_LOAD_AUDIT_SQL),
    (rentals.customer_cohort_retention, rentals.CUSTOMER_COHORT_RETENTION_SQL),
    (rental_layers.rental_medallion_run, rental_layers.RENTAL_MEDALLION_RUN_SQL),
    (retail.order_status_transitions, retail.ORDER_STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_match_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same_rows(job(spark, base), base, sql)


def _totals(df, count, amount):
    return tuple(df.agg(F.sum(count), F.sum(amount)).first())


def test_every_payment_is_accounted_for(spark, sf001):
    payment = Tables(spark, sf001).payment.withColumn("one", F.lit(1))
    whole = _totals(payment, "one", "amount")
    audit = rentals.star_load_audit(spark, sf001)
    assert _totals(audit, "payments", "amount") == whole
    fact = rentals.star_fact_sales(spark, sf001).withColumn("one", F.lit(1))
    assert _totals(audit.where("outcome = 'loaded'"), "payments", "amount") == _totals(fact, "one", "amount")
    cohorts = rentals.customer_cohort_retention(spark, sf001)
    assert cohorts.where("months_since = 0 AND customers <> cohort_size").count() == 0
    assert cohorts.agg(F.sum("revenue")).first()[0] == whole[1]


def test_steps_add_up(spark, sf001):
    t = Tables(spark, sf001)
    history = t.order_history.join(t.retail_orders, "orderid", "left_semi")
    steps = retail.order_status_transitions(spark, sf001).agg(F.sum("steps")).first()[0]
    assert steps == history.count() - history.select("orderid").distinct().count()


def test_layers_survive_reruns_and_failed_stages(spark, sf001, monkeypatch):
    t, root = Tables(spark, sf001), tempfile.mkdtemp(prefix="strata-layers-")
    rental_layers.run_rental_layers(spark, root, t, until="2025-01-01 00:00:00")
    for stage in ("overwrite_partitioned", "gold_csv_write"):
        monkeypatch.setattr(rental_layers, stage, lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rental_layers.run_rental_layers(spark, root, t)
        monkeypatch.undo()
    for _ in range(2):
        assert_same_rows(rental_layers.run_rental_layers(spark, root, t), sf001, rental_layers.RENTAL_MEDALLION_RUN_SQL)


def test_customers_without_a_country_stay(spark):
    # A made-up customer whose address is not on file.
    payment = spark.sql("SELECT 1L payment_id, 7L customer_id, 2.50BD amount, TIMESTAMP'2025-03-04 05:06:07' payment_date")
    renter = spark.sql("SELECT 7L customer_id, 1L address_id")
    nowhere = spark.sql("SELECT 2L address_id, 1L city_id"), spark.sql("SELECT 1L city_id, 'X' country")
    row = rental_layers.ops.country_revenue(rental_layers.ops.with_customer_country(payment, renter, *nowhere)).first()
    assert (row.country, row.payments, row.customers, row.revenue) == (None, 1, 1, Decimal("2.50"))
