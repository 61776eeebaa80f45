import datetime as dt
import inspect
from decimal import Decimal

import pytest
from pyspark.sql import Row

from strata.operators import rentals as ops
from strata.plans import rentals as plans
from tests.oracle import assert_same_rows

REPORTS = [
    (plans.star_dim_customers, plans.STAR_DIM_CUSTOMERS_SQL, False),
    (plans.star_dim_films, plans.STAR_DIM_FILMS_SQL, False),
    (plans.star_fact_sales, plans.STAR_FACT_SALES_SQL, False),
    (plans.fact_sales_preview, plans.FACT_SALES_PREVIEW_SQL, True),
    (plans.film_revenue_top10, plans.FILM_REVENUE_TOP10_SQL, False),
    (plans.customer_balance, plans.CUSTOMER_BALANCE_SQL, False),
    (plans.rewards_report, plans.REWARDS_REPORT_SQL, False),
    (plans.inventory_in_stock, plans.INVENTORY_IN_STOCK_SQL, False),
    (plans.inventory_held_by_customer, plans.INVENTORY_HELD_BY_CUSTOMER_SQL, False),
    (plans.film_in_stock, plans.FILM_IN_STOCK_SQL, False),
    (plans.film_not_in_stock, plans.FILM_NOT_IN_STOCK_SQL, False),
    (plans.available_copies_by_film_store, plans.AVAILABLE_COPIES_BY_FILM_STORE_SQL, False),
    (plans.film_categories_concat, plans.FILM_CATEGORIES_CONCAT_SQL, False),
    (plans.monthly_revenue_by_category, plans.MONTHLY_REVENUE_BY_CATEGORY_SQL, False),
    (plans.rental_overdue_days, plans.RENTAL_OVERDUE_DAYS_SQL, False),
    (plans.customer_revenue_summary, plans.CUSTOMER_REVENUE_SUMMARY_SQL, False),
    (plans.payment_id_repeats, plans.PAYMENT_ID_REPEATS_SQL, False),
    (plans.film_fulltext_terms, plans.FILM_FULLTEXT_TERMS_SQL, False),
    (plans.rental_utilisation, plans.RENTAL_UTILISATION_SQL, False),
]
IDS = [r[0].__name__ for r in REPORTS]


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=IDS)
def test_report_matches_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=IDS)
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def _ts(d, h=0):
    return dt.datetime(2025, 1, d, h)


def test_balance_example(spark):
    """Rate 2.99, 3 days allowed, held 5 days 6 hours, paid 1.00 -> 3.99."""
    renter = spark.createDataFrame([Row(customer_id=1)])
    film = spark.createDataFrame([Row(film_id=7, rental_rate=Decimal("2.99"), rental_duration=3)],
                                 "film_id long, rental_rate decimal(4,2), rental_duration short")
    inventory = spark.createDataFrame([Row(inventory_id=5, film_id=7)])
    rental = spark.createDataFrame([Row(rental_id=1, customer_id=1, inventory_id=5,
                                        rental_date=_ts(1), return_date=_ts(6, 6))])
    payment = spark.createDataFrame([Row(customer_id=1, amount=Decimal("1.00"), payment_date=_ts(2))],
                                    "customer_id long, amount decimal(5,2), payment_date timestamp")
    got = ops.customer_balance(renter, rental, inventory, film, payment, dt.datetime(2025, 7, 1)).collect()
    assert got == [Row(customer_id=1, balance=Decimal("3.99"))]


def test_rewards_limits_are_strict_and_positive(spark):
    renter = spark.createDataFrame([Row(customer_id=1, first_name="A"), Row(customer_id=2, first_name="B")])
    rows = [Row(customer_id=1, amount=Decimal("5.00"), payment_date=dt.datetime(2025, 1, d)) for d in (3, 4, 5)]
    rows += [Row(customer_id=2, amount=Decimal("1.00"), payment_date=dt.datetime(2025, 1, d)) for d in (3, 4, 5, 6)]
    payment = spark.createDataFrame(rows, "customer_id long, amount decimal(5,2), payment_date timestamp")
    # Limits 2 and 15.00: customer 1 has 3 payments but sums exactly 15.00, customer 2 sums 4.00.
    assert ops.rewards_report(payment, renter, 2, Decimal("15.00"), dt.date(2025, 4, 15)).collect() == []
    got = ops.rewards_report(payment, renter, 2, Decimal("3.00"), dt.date(2025, 4, 15)).collect()
    assert sorted(r.customer_id for r in got) == [1, 2]
    with pytest.raises(ValueError):
        ops.rewards_report(payment, renter, 0, Decimal("3.00"), dt.date(2025, 4, 15))
    with pytest.raises(ValueError):
        ops.rewards_report(payment, renter, 2, Decimal("0"), dt.date(2025, 4, 15))


def test_stock_never_returned_and_out(spark):
    inventory = spark.createDataFrame([Row(inventory_id=i, film_id=1, store_id=1) for i in (1, 2, 3)])
    rental = spark.createDataFrame(
        [Row(rental_id=1, inventory_id=2, customer_id=9, rental_date=_ts(1), return_date=_ts(2)),
         Row(rental_id=2, inventory_id=3, customer_id=8, rental_date=_ts(1), return_date=None),
         Row(rental_id=3, inventory_id=3, customer_id=7, rental_date=_ts(2), return_date=None)],
        "rental_id long, inventory_id long, customer_id long, rental_date timestamp, return_date timestamp")
    stock = {r.inventory_id: r.in_stock for r in ops.inventory_in_stock(inventory, rental).collect()}
    assert stock == {1: True, 2: True, 3: False}
    held = {r.inventory_id: r.customer_id for r in ops.inventory_held_by_customer(inventory, rental).collect()}
    assert held == {1: None, 2: None, 3: 7}
    ins = {r.inventory_id for r in ops.film_in_stock(inventory, rental).collect()}
    outs = {r.inventory_id for r in ops.film_not_in_stock(inventory, rental).collect()}
    assert ins == {1, 2} and outs == {3} and not ins & outs


def test_group_concat_skips_nulls(spark):
    from strata.functions.columns import group_concat
    df = spark.createDataFrame([("k", "b"), ("k", None), ("k", "a"), ("k", "b"), ("z", None)], "g string, v string")
    got = {r.g: (r.c, r.d) for r in df.groupBy("g").agg(group_concat("v").alias("c"),
                                                          group_concat("v", distinct=True).alias("d")).collect()}
    assert got == {"k": ("a, b, b", "a, b"), "z": (None, None)}


def test_category_sales_count_a_film_in_each_of_its_categories(spark):
    frame = spark.createDataFrame
    payment = frame([(1, 10, Decimal("2.50")), (2, 10, Decimal("1.00")), (3, 11, Decimal("4.00")), (4, 99, Decimal("9.00"))],
                    "payment_id long, rental_id long, amount decimal(5,2)")
    rental = frame([(10, 100), (11, 101)], "rental_id long, inventory_id long")
    inventory = frame([(100, 7), (101, 8)], "inventory_id long, film_id long")
    film = frame([(7,), (8,)], "film_id long")
    pairs = frame([(7, 1), (7, 2), (8, 2)], "film_id long, category_id int")
    category = frame([(1, "Drama"), (2, "Music"), (3, "Empty")], "category_id int, name string")
    sold = ops.sales_by_film_category(*[{"payment": payment, "rental": rental, "inventory": inventory, "film": film,
                                         "film_category": pairs, "category": category}[p]
                                        for p in inspect.signature(ops.sales_by_film_category).parameters])
    assert [tuple(r) for r in sold.collect()] == [("Music", Decimal("7.50")), ("Drama", Decimal("3.50"))]


def test_balances_do_not_depend_on_the_zone_of_the_machine(spark, sf001, monkeypatch):
    import time
    from strata.plans import catalog
    at = lambda: sorted(map(tuple, plans.customer_balance(spark, sf001).collect()))
    here = at()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert at() == here
        by_sql = catalog.customer_balance_at(spark, sf001, ("2025-07-01",)).select("customer_id", "balance")
        assert sorted(map(tuple, by_sql.collect())) == here
    finally:
        monkeypatch.undo()
        time.tzset()
