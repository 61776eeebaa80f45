"""Ad hoc SQL over the rental database: tables, reports and functions by name.

``register_sql`` names the source tables and the main reports as temporary views
and defines the database's functions as SQL functions, so an analyst can write
for example ``SELECT * FROM film_in_stock(12, 2)`` or
``SELECT customer_id, balance FROM customer_balance``. Every function body is SQL
that Spark plans like any query: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import rentals as reports
from strata.sources.tables import RENTAL_TABLES, Tables

# Function definitions registered for ad hoc SQL (bodies refer to the table views).
SQL_FUNCTIONS = {
    "month_end": """
CREATE OR REPLACE TEMPORARY FUNCTION month_end(ts TIMESTAMP) RETURNS DATE
RETURN last_day(ts)""",
    "inventory_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION inventory_in_stock(p_inventory_id BIGINT) RETURNS BOOLEAN
RETURN NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = p_inventory_id AND r.return_date IS NULL)""",
    "inventory_held_by_customer": """
CREATE OR REPLACE TEMPORARY FUNCTION inventory_held_by_customer(p_inventory_id BIGINT) RETURNS BIGINT
RETURN (SELECT max_by(customer_id, struct(rental_date, rental_id)) FROM rental r
        WHERE r.inventory_id = p_inventory_id AND r.return_date IS NULL)""",
    "film_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION film_in_stock(p_film_id BIGINT, p_store_id INT)
RETURNS TABLE (inventory_id BIGINT)
RETURN SELECT i.inventory_id FROM inventory i
       WHERE (p_film_id IS NULL OR i.film_id = p_film_id) AND (p_store_id IS NULL OR i.store_id = p_store_id)
         AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)""",
    "film_not_in_stock": """
CREATE OR REPLACE TEMPORARY FUNCTION film_not_in_stock(p_film_id BIGINT, p_store_id INT)
RETURNS TABLE (inventory_id BIGINT)
RETURN SELECT i.inventory_id FROM inventory i
       WHERE (p_film_id IS NULL OR i.film_id = p_film_id) AND (p_store_id IS NULL OR i.store_id = p_store_id)
         AND EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)""",
    "customer_balance_at": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_balance_at(as_of TIMESTAMP)
RETURNS TABLE (customer_id BIGINT, balance DECIMAL(38,2))
RETURN SELECT c.customer_id, CAST(coalesce(due.amount, 0) - coalesce(paid.amount, 0) AS DECIMAL(38,2))
       FROM renter c LEFT JOIN (
         SELECT r.customer_id, sum(f.rental_rate + greatest(
                  timestampdiff(DAY, r.rental_date, r.return_date) - f.rental_duration, 0)) AS amount
         FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
         WHERE r.rental_date <= as_of GROUP BY r.customer_id) due ON due.customer_id = c.customer_id
       LEFT JOIN (
         SELECT customer_id, sum(amount) AS amount FROM payment
         WHERE payment_date <= as_of GROUP BY customer_id) paid ON paid.customer_id = c.customer_id""",
    "rewards_report": """
CREATE OR REPLACE TEMPORARY FUNCTION rewards_report(min_monthly_purchases INT, min_dollar_amount_purchased DECIMAL(10,2),
                                                    today DATE)
RETURNS TABLE (customer_id BIGINT, first_name STRING, last_name STRING, email STRING)
RETURN SELECT c.customer_id, c.first_name, c.last_name, c.email
       FROM renter c JOIN (
         SELECT customer_id, count(*) AS n, sum(amount) AS total FROM payment
         WHERE to_date(payment_date) BETWEEN trunc(add_months(today, -3), 'MM') AND last_day(add_months(today, -3))
         GROUP BY customer_id) p ON p.customer_id = c.customer_id
       WHERE CASE WHEN min_monthly_purchases <= 0 OR min_dollar_amount_purchased <= 0
                  THEN raise_error('both limits must be greater than 0') ELSE true END
         AND p.n > min_monthly_purchases AND p.total > min_dollar_amount_purchased""",
}


def report_views(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Reports exposed as views, under the names users query them by."""
    return {
        "sales_by_film_category": reports.sales_by_film_category(spark, base),
        "customer_balance": reports.customer_balance(spark, base),
        "inventory_stock": reports.inventory_in_stock(spark, base),
        "film_categories": reports.film_categories_concat(spark, base),
    }


def register_sql(spark: SparkSession, base: str) -> list[str]:
    """Register tables, report views and SQL functions; returns the names registered."""
    Tables(spark, base).register(RENTAL_TABLES)
    names = list(RENTAL_TABLES)
    for name, df in report_views(spark, base).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, ddl in SQL_FUNCTIONS.items():
        spark.sql(ddl)
        names.append(name)
    return names


# An ad hoc question answered with the registered names: copies available per
# store (a table function joined to a table) next to each store's copy count.
AVAILABLE_BY_STORE_SQL = """
SELECT i.store_id, count(*) AS copies, count(s.inventory_id) AS available
FROM inventory i LEFT JOIN film_in_stock(NULL, NULL) s ON s.inventory_id = i.inventory_id
GROUP BY i.store_id
"""


def sql_catalog_registration(spark: SparkSession, base: str) -> DataFrame:
    """Register everything, then answer an ad hoc question in SQL with it."""
    register_sql(spark, base)
    return spark.sql(AVAILABLE_BY_STORE_SQL)


BALANCE_TIMES = ("2024-07-01", "2025-01-01", "2025-07-01")


def customer_balance_at(spark: SparkSession, base: str, times: tuple[str, ...] = BALANCE_TIMES) -> DataFrame:
    """Every customer's balance at several times, each asked for in SQL with the time as argument."""
    register_sql(spark, base)
    return spark.sql(" UNION ALL ".join(
        f"SELECT TIMESTAMP '{t} UTC' AS as_of, b.* FROM customer_balance_at(TIMESTAMP '{t} UTC') b"
        for t in (x if " " in x else f"{x} 00:00:00" for x in times)))


AVAILABLE_BY_STORE_CHECK_SQL = """
SELECT i.store_id, count(*) AS copies,
       count(*) FILTER (WHERE i.inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL))
         AS available
FROM inventory i GROUP BY i.store_id
"""
