"""Film-rental reports computed from the source tables in ``base``.

The ``*_SQL`` constants state the same results in plain SQL over tables of the
same names (timestamps with time zone are converted to UTC explicitly).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from strata.operators import rentals as ops
from strata.sources.tables import Tables

# Parameters of the parameterised reports.
BALANCE_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)
REWARDS_MIN_PURCHASES = 3
REWARDS_MIN_AMOUNT = Decimal("15.00")
REWARDS_TODAY = dt.date(2025, 4, 15)
UTILISATION_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def fact_sales_of(t: Tables) -> DataFrame:
    return ops.fact_sales(t.payment, t.renter, t.rental, t.inventory)


def star_dim_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension from ``renter``."""
    return ops.dim_customers(Tables(spark, base).renter)


def star_dim_films(spark: SparkSession, base: str) -> DataFrame:
    """Film dimension from ``film``."""
    return ops.dim_films(Tables(spark, base).film)


def star_fact_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales fact: one row per payment id."""
    return fact_sales_of(Tables(spark, base))


def fact_sales_preview(spark: SparkSession, base: str) -> DataFrame:
    """The five sales with the smallest ids (a top-k, planned as TakeOrderedAndProject)."""
    return fact_sales_of(Tables(spark, base)).orderBy("sales_id").limit(5)


def film_revenue_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten films with the largest sales revenue."""
    t = Tables(spark, base)
    return ops.top_films_by_revenue(fact_sales_of(t), t.film, 10)


def customer_debt_ageing(spark: SparkSession, base: str, as_of=BALANCE_AS_OF) -> DataFrame:
    """What customers owe at ``as_of``, by how long they have owed it."""
    t = Tables(spark, base)
    return ops.debt_ageing(t.renter, t.rental, t.inventory, t.film, t.payment, as_of)


def overdue_call_list(spark: SparkSession, base: str, now=UTILISATION_AS_OF) -> DataFrame:
    """Customers to call about copies that should be back by ``now``."""
    t = Tables(spark, base)
    return ops.overdue_calls(t.rental, t.inventory, t.film, t.renter, t.address, now)


def star_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """What became of every payment when the sales fact was loaded, per month."""
    t = Tables(spark, base)
    return ops.sales_audit(t.payment, t.renter, t.rental, t.inventory)


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers who pay again, and revenue, by months since their first payment."""
    return ops.cohort_retention(Tables(spark, base).payment)


def film_store_stockouts(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a store had every copy of a film out."""
    t = Tables(spark, base)
    return ops.stockouts(t.inventory, t.rental)


def film_list(spark: SparkSession, base: str) -> DataFrame:
    """Films by category with price, length, rating and cast."""
    t = Tables(spark, base)
    return ops.film_list(t.film, t.film_category, t.category, t.film_actor, t.actor)


def film_list_capitalized(spark: SparkSession, base: str) -> DataFrame:
    """The film list with cast names written like ``AdaStone``."""
    t = Tables(spark, base)
    return ops.film_list(t.film, t.film_category, t.category, t.film_actor, t.actor, capitalized=True)


def actor_info(spark: SparkSession, base: str) -> DataFrame:
    """The films of every actor by category, as one text."""
    t = Tables(spark, base)
    return ops.actor_info(t.actor, t.film_actor, t.film, t.film_category, t.category)


def customer_list(spark: SparkSession, base: str) -> DataFrame:
    """Customers with a known address, flattened with that address."""
    t = Tables(spark, base)
    return ops.customer_list(t.renter, t.address, t.city)


def customer_balance(spark: SparkSession, base: str, as_of=BALANCE_AS_OF) -> DataFrame:
    """What every renter owes at ``as_of``."""
    t = Tables(spark, base)
    return ops.customer_balance(t.renter, t.rental, t.inventory, t.film, t.payment, as_of)


def rewards_report(spark: SparkSession, base: str, min_purchases: int = REWARDS_MIN_PURCHASES,
                   min_amount=REWARDS_MIN_AMOUNT, today=REWARDS_TODAY) -> DataFrame:
    """Renters whose purchases three months back exceeded both limits."""
    t = Tables(spark, base)
    return ops.rewards_report(t.payment, t.renter, min_purchases, min_amount, today)


def inventory_in_stock(spark: SparkSession, base: str) -> DataFrame:
    """Whether every copy is in the store now."""
    t = Tables(spark, base)
    return ops.inventory_in_stock(t.inventory, t.rental)


def inventory_held_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Who has each copy out now, if anyone."""
    t = Tables(spark, base)
    return ops.inventory_held_by_customer(t.inventory, t.rental)


def film_in_stock(spark: SparkSession, base: str, film_id=None, store_id=None) -> DataFrame:
    """Copies available to rent."""
    t = Tables(spark, base)
    return ops.film_in_stock(t.inventory, t.rental, film_id, store_id)


def film_not_in_stock(spark: SparkSession, base: str, film_id=None, store_id=None) -> DataFrame:
    """Copies currently out."""
    t = Tables(spark, base)
    return ops.film_not_in_stock(t.inventory, t.rental, film_id, store_id)


def available_copies_by_film_store(spark: SparkSession, base: str) -> DataFrame:
    """Copies and available copies per film and store."""
    t = Tables(spark, base)
    return ops.available_copies(t.inventory, t.rental)


def film_categories_concat(spark: SparkSession, base: str) -> DataFrame:
    """Each film's category names as one text."""
    t = Tables(spark, base)
    return ops.film_categories(t.film_category, t.category)


def sales_by_film_category(spark: SparkSession, base: str) -> DataFrame:
    """Total payments per category name, largest first."""
    t = Tables(spark, base)
    return ops.sales_by_film_category(t.payment, t.rental, t.inventory, t.film, t.film_category, t.category)


def monthly_revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per UTC month and category name."""
    t = Tables(spark, base)
    return ops.monthly_revenue_by_category(t.payment, t.rental, t.inventory, t.film_category, t.category)


def rental_overdue_days(spark: SparkSession, base: str) -> DataFrame:
    """Rentals returned after the allowed period, with the days over."""
    t = Tables(spark, base)
    return ops.rental_overdue(t.rental, t.inventory, t.film)


def customer_revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rentals, payments and amount paid per renter."""
    t = Tables(spark, base)
    return ops.customer_revenue_summary(t.renter, t.rental, t.payment)


def payment_id_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Payment ids held by several rows."""
    return ops.payment_id_repeats(Tables(spark, base).payment)


def rental_utilisation(spark: SparkSession, base: str, as_of=UTILISATION_AS_OF) -> DataFrame:
    """Share of copy-days each film's copies were out, per UTC month."""
    t = Tables(spark, base)
    return ops.monthly_utilisation(t.rental, t.inventory, as_of)


def film_fulltext_terms(spark: SparkSession, base: str) -> DataFrame:
    """Search terms of title and description with token positions."""
    return ops.fulltext_terms(Tables(spark, base).film)


def film_also_rented(spark: SparkSession, base: str) -> DataFrame:
    """For each film the five films most like it by who rented them."""
    t = Tables(spark, base)
    return ops.films_rented_together(t.rental, t.inventory)


# ---------------------------------------------------------------- SQL statements

STAR_DIM_CUSTOMERS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS name,
       CASE WHEN active IS NULL THEN NULL ELSE active <> 0 END AS active
FROM renter
"""

STAR_DIM_FILMS_SQL = "SELECT film_id, title, release_year FROM film"

STAR_FACT_SALES_SQL = """
SELECT sales_id, sale_date, customer_id, amount, film_id FROM (
  SELECT p.payment_id AS sales_id, CAST(timezone('UTC', p.payment_date) AS DATE) AS sale_date,
         p.customer_id, CAST(p.amount AS DECIMAL(18,3)) AS amount, i.film_id,
         row_number() OVER (PARTITION BY p.payment_id
                            ORDER BY p.payment_date DESC, p.customer_id, i.film_id, p.amount, p.rental_id) AS rn
  FROM payment p
  JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE p.customer_id IN (SELECT customer_id FROM renter)) t
WHERE rn = 1
"""

FACT_SALES_PREVIEW_SQL = f"SELECT * FROM ({STAR_FACT_SALES_SQL}) f ORDER BY sales_id LIMIT 5"

FILM_REVENUE_TOP10_SQL = f"""
WITH t AS (
  SELECT film_id, CAST(sum(amount) AS DECIMAL(38,3)) AS revenue, count(*) AS sales
  FROM ({STAR_FACT_SALES_SQL}) f GROUP BY film_id ORDER BY revenue DESC, film_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY t.revenue DESC, t.film_id) AS INTEGER) AS rank,
       t.film_id, fi.title, t.revenue, t.sales
FROM t LEFT JOIN film fi ON fi.film_id = t.film_id
"""

CUSTOMER_BALANCE_SQL = """
WITH ch AS (
  SELECT r.customer_id, sum(f.rental_rate) AS charges,
         sum(CASE WHEN r.return_date IS NULL THEN 0
                  ELSE greatest(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0)
                                - f.rental_duration, 0) END) AS fees
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY r.customer_id),
pd AS (
  SELECT customer_id, sum(amount) AS paid FROM payment
  WHERE payment_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY customer_id)
SELECT c.customer_id,
       CAST(coalesce(ch.charges, 0) + CAST(coalesce(ch.fees, 0) AS DECIMAL(38,2)) - coalesce(pd.paid, 0)
            AS DECIMAL(38,2)) AS balance
FROM renter c LEFT JOIN ch ON ch.customer_id = c.customer_id LEFT JOIN pd ON pd.customer_id = c.customer_id
"""

REWARDS_REPORT_SQL = """
SELECT * FROM renter WHERE customer_id IN (
  SELECT customer_id FROM payment
  WHERE CAST(timezone('UTC', payment_date) AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
  GROUP BY customer_id HAVING count(*) > 3 AND sum(amount) > 15.00)
"""

OPEN_ITEMS_SQL = "SELECT DISTINCT inventory_id FROM rental WHERE return_date IS NULL"

INVENTORY_IN_STOCK_SQL = f"""
SELECT i.inventory_id, o.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN ({OPEN_ITEMS_SQL}) o ON o.inventory_id = i.inventory_id
"""

INVENTORY_HELD_BY_CUSTOMER_SQL = """
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN (
  SELECT inventory_id, customer_id FROM (
    SELECT inventory_id, customer_id,
           row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) AS rn
    FROM rental WHERE return_date IS NULL) t WHERE rn = 1) h ON h.inventory_id = i.inventory_id
"""

FILM_IN_STOCK_SQL = f"""
SELECT inventory_id FROM inventory WHERE inventory_id NOT IN ({OPEN_ITEMS_SQL})
"""

FILM_NOT_IN_STOCK_SQL = f"""
SELECT inventory_id FROM inventory WHERE inventory_id IN ({OPEN_ITEMS_SQL})
"""

AVAILABLE_COPIES_BY_FILM_STORE_SQL = f"""
SELECT i.film_id, i.store_id, count(*) AS copies, count(*) FILTER (WHERE o.inventory_id IS NULL) AS available
FROM inventory i LEFT JOIN ({OPEN_ITEMS_SQL}) o ON o.inventory_id = i.inventory_id
GROUP BY i.film_id, i.store_id
"""

CUSTOMER_DEBT_AGEING_SQL = """
WITH entries AS (
  SELECT r.customer_id, r.rental_date AS due_at, f.rental_rate + CAST(CASE WHEN r.return_date IS NULL THEN 0 ELSE greatest(
           floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0) - f.rental_duration, 0) END AS DECIMAL(20,2)) AS amount
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  UNION ALL SELECT customer_id, payment_date, -amount FROM payment),
due AS (SELECT * FROM entries WHERE due_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND customer_id IN (SELECT customer_id FROM renter)),
paid AS (SELECT customer_id, -sum(least(amount, 0)) AS paid FROM due GROUP BY customer_id),
charges AS (
  SELECT customer_id, amount, floor((epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(due_at)) / 86400000000.0) AS days,
         sum(amount) OVER (PARTITION BY customer_id ORDER BY due_at, amount ROWS UNBOUNDED PRECEDING) AS so_far
  FROM due WHERE amount > 0),
open AS (SELECT customer_id, days, greatest(least(amount, so_far - paid), 0) AS rest FROM charges JOIN paid USING (customer_id))
SELECT customer_id, CAST(sum(rest) AS DECIMAL(38,2)) AS owed,
       CAST(coalesce(sum(rest) FILTER (WHERE days <= 30), 0) AS DECIMAL(38,2)) AS days_0_30,
       CAST(coalesce(sum(rest) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS days_31_60,
       CAST(coalesce(sum(rest) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS days_61_90,
       CAST(coalesce(sum(rest) FILTER (WHERE days > 90), 0) AS DECIMAL(38,2)) AS days_over_90
FROM open GROUP BY customer_id HAVING sum(rest) > 0
"""

OVERDUE_CALL_LIST_SQL = """
SELECT * FROM (
  SELECT r.rental_id, i.store_id, r.customer_id, c.first_name || ' ' || c.last_name AS customer, a.phone, f.title,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(r.rental_date)) / 86400000000.0) AS BIGINT)
           - f.rental_duration AS days_overdue
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  LEFT JOIN renter c ON c.customer_id = r.customer_id LEFT JOIN address a ON a.address_id = c.address_id
  WHERE r.return_date IS NULL AND r.rental_date < TIMESTAMPTZ '2026-01-01 00:00:00+00') o
WHERE days_overdue > 0
"""

STAR_LOAD_AUDIT_SQL = """
WITH linked AS (
  SELECT p.*, CASE WHEN p.customer_id NOT IN (SELECT customer_id FROM renter) THEN 'no_customer'
                   WHEN r.rental_id IS NULL THEN 'no_rental'
                   WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'no_copy' END AS lost
  FROM payment p LEFT JOIN rental r ON r.rental_id = p.rental_id)
SELECT CAST(date_trunc('month', timezone('UTC', payment_date)) AS DATE) AS month,
       coalesce(lost, CASE WHEN EXISTS (SELECT 1 FROM linked o WHERE o.payment_id = l.payment_id AND o.lost IS NULL
                                        AND o.payment_date > l.payment_date) THEN 'replaced' ELSE 'loaded' END) AS outcome,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM linked l GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT customer_id, amount, CAST(date_trunc('month', timezone('UTC', payment_date)) AS DATE) AS month FROM payment),
c AS (SELECT customer_id, min(month) AS cohort FROM p GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, p.month) AS INTEGER) AS months_since, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT p.customer_id) AS customers, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue
FROM p JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY 1, 2
"""

FILM_STORE_STOCKOUTS_SQL = """
WITH spans AS (
  SELECT inventory_id, rental_date AS a, coalesce(return_date, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS b
  FROM rental WHERE return_date IS NULL OR return_date > rental_date),
marked AS (
  SELECT *, max(b) OVER (PARTITION BY inventory_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM spans),
numbered AS (
  SELECT *, sum(CASE WHEN reach >= a THEN 0 ELSE 1 END) OVER (PARTITION BY inventory_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS run
  FROM marked),
away AS (SELECT inventory_id, min(a) AS a, max(b) AS b FROM numbered GROUP BY inventory_id, run),
steps AS (
  SELECT film_id, store_id, a AS t, 1 AS step FROM away JOIN inventory USING (inventory_id)
  UNION ALL SELECT film_id, store_id, b, -1 FROM away JOIN inventory USING (inventory_id)),
levels AS (
  SELECT film_id, store_id, t, sum(sum(step)) OVER (PARTITION BY film_id, store_id ORDER BY t) AS away,
         lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS next
  FROM steps GROUP BY film_id, store_id, t HAVING sum(step) <> 0)
SELECT l.film_id, l.store_id, l.t AS out_from, CASE WHEN next < TIMESTAMPTZ '9999-01-01 00:00:00+00' THEN next END AS out_to
FROM levels l JOIN (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY film_id, store_id) c
  ON c.film_id = l.film_id AND c.store_id = l.store_id AND c.copies = l.away
"""

FILM_CATEGORIES_CONCAT_SQL = """
SELECT fc.film_id, string_agg(c.name, ', ' ORDER BY c.name) AS categories
FROM film_category fc JOIN category c ON c.category_id = fc.category_id
GROUP BY fc.film_id
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', p.payment_date)) AS DATE) AS month, c.name AS category,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
FROM payment p
JOIN rental r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
"""

RENTAL_OVERDUE_DAYS_SQL = """
SELECT rental_id, customer_id, film_id, overdue_days FROM (
  SELECT r.rental_id, r.customer_id, i.film_id,
         CAST(floor((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0) - f.rental_duration
              AS BIGINT) AS overdue_days
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL) t
WHERE overdue_days > 0
"""

CUSTOMER_REVENUE_SUMMARY_SQL = """
WITH r AS (SELECT customer_id, count(*) AS rentals, min(rental_date) AS first_rental, max(rental_date) AS last_rental
           FROM rental GROUP BY customer_id),
     p AS (SELECT customer_id, count(*) AS payments, sum(amount) AS paid FROM payment GROUP BY customer_id)
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid, r.first_rental, r.last_rental
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""

PAYMENT_ID_REPEATS_SQL = """
SELECT payment_id, count(*) AS copies, min(payment_date) AS first_date, max(payment_date) AS last_date,
       arg_max(customer_id, payment_date) AS kept
FROM payment GROUP BY payment_id HAVING count(*) > 1
"""

FILM_FULLTEXT_TERMS_SQL = """
WITH tok AS (
  SELECT film_id, regexp_extract_all(title || ' ' || coalesce(description, ''), '[\\p{L}\\p{Nd}]+') AS t FROM film),
pos AS (
  SELECT film_id, lower(unnest(t)) AS term, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS p FROM tok)
SELECT film_id, term, list_sort(list(p)) AS positions FROM pos
WHERE term NOT IN ('a', 'an', 'the', 'of', 'and', 'or', 'in', 'on', 'at', 'to', 'with', 'for', 'by',
                   'from', 'who', 'must', 'is')
GROUP BY film_id, term
"""

RENTAL_UTILISATION_SQL = """
WITH spans AS (
  SELECT inventory_id, timezone('UTC', rental_date) AS s,
         timezone('UTC', coalesce(return_date, TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS e
  FROM rental),
months AS (
  SELECT inventory_id, s, e, unnest(generate_series(date_trunc('month', s), date_trunc('month', e),
                                                    INTERVAL 1 MONTH)) AS m
  FROM spans WHERE e > s),
out_days AS (
  SELECT i.film_id, CAST(m AS DATE) AS month,
         sum(epoch_us(least(e, m + INTERVAL 1 MONTH)) - epoch_us(greatest(s, m))) / 86400000000.0 AS out_days
  FROM months JOIN inventory i USING (inventory_id) GROUP BY 1, 2),
copies AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id)
SELECT o.film_id, o.month, c.copies,
       c.copies * datediff('day', o.month, CAST(o.month + INTERVAL 1 MONTH AS DATE)) AS copy_days,
       o.out_days,
       o.out_days / (c.copies * datediff('day', o.month, CAST(o.month + INTERVAL 1 MONTH AS DATE))) AS utilisation
FROM out_days o JOIN copies c USING (film_id)
"""

FILM_ALSO_RENTED_SQL = """
WITH rented AS (SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)),
sizes AS (SELECT film_id, count(*) AS n FROM rented GROUP BY film_id),
pairs AS (
  SELECT a.film_id, b.film_id AS also_film_id, count(*) AS customers
  FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id
  GROUP BY 1, 2 HAVING count(*) >= 2),
alike AS (
  SELECT p.film_id, also_film_id, customers, customers / (x.n + y.n - customers) AS similarity
  FROM pairs p JOIN sizes x ON x.film_id = p.film_id JOIN sizes y ON y.film_id = also_film_id)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, also_film_id) AS INTEGER) AS rank,
       also_film_id, customers, similarity
FROM alike QUALIFY rank <= 5
"""
