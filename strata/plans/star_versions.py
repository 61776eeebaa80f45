"""The sales star with a versioned customer dimension: each sale keeps the name and active
flag that its customer had at the time.

Customers change through forms (``renter_change``), which act in the order they were
received. A form that would blank a column that must hold a value, or that is for an unknown
customer without all they need to be known, is set aside with the reason.

A customer with a large share of the forms or payments is spread over days: versions are
found, numbered and matched to sales with two-level scans, not by comparing every sale with
every version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import full_name, int_flag
from strata.operators import rentals as ops
from strata.operators.keyed_scan import first_after, last_before, running_sum, scan
from strata.plans.renters import REQUIRED
from strata.sources.tables import Tables
from strata.sources.versioned import VersionedStore
from strata.sources.workspace import cut_lineage, fresh_workspace

# Columns of a customer that can never be NULL.
ALWAYS_SET = REQUIRED + ("activebool", "create_date")


def _day(at: str) -> Column:
    """The day of ``at``; what has held forever is filed before all other days."""
    return F.coalesce(F.to_date(at), F.lit("0001-01-01").cast("date"))


def _sent(name: str) -> Column:
    return F.coalesce(F.array_contains("sent", name), F.lit(False))


def judged_forms(renter: DataFrame, forms: DataFrame) -> DataFrame:
    """``forms`` with ``opens`` (true for the form that makes its customer known) and ``reason``:
    ``missing_value`` or ``unknown_customer`` for those to set aside, else NULL."""
    blank = reduce(lambda a, b: a | b, [_sent(c) & F.col(c).isNull() for c in ALWAYS_SET])
    complete = reduce(lambda a, b: a & b, [_sent(c) for c in REQUIRED])
    forms = forms.withColumn("seq", F.struct("received_at", "change_id")).withColumn("blank", blank)
    opening = (forms.where(~F.col("blank") & complete).join(renter.select("customer_id"), "customer_id", "left_anti")
               .groupBy("customer_id").agg(F.min("seq").alias("opened")))
    on_file = renter.select("customer_id", F.lit(True).alias("on_file"))
    known = F.coalesce("on_file", F.col("seq") >= F.col("opened"), F.lit(False))
    return (forms.join(on_file, "customer_id", "left").join(opening, "customer_id", "left")
            .withColumn("reason", F.when(F.col("blank"), "missing_value").when(~known, "unknown_customer"))
            .withColumn("opens", F.coalesce(F.col("seq") == F.col("opened"), F.lit(False)))
            .drop("seq", "blank", "on_file", "opened"))


def numbered_versions(renter: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per ``customer_id`` and ``version`` with ``name``, ``active`` and when it held:
    from ``valid_from`` (NULL in version 1: always) to before ``valid_to`` (NULL: still)."""
    parts = ("first_name", "last_name", "active")
    states = renter.select("customer_id", F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("change_id"),
                           *[F.struct(c).alias(c) for c in parts])
    changes = judged.where("reason is null").select(
        "customer_id", F.col("received_at").cast("timestamp").alias("at"), "change_id",
        *[F.when(_sent(c) | F.col("opens"), F.struct(F.when(_sent(c), F.col(c)).alias(c))).alias(c) for c in parts])
    order = ["at", "change_id"]
    steps = states.unionByName(changes).withColumn("day", _day("at"))
    steps = scan(steps, "customer_id", "day", order, [(f"now_{c}", F.col(c), "upto") for c in parts])
    steps = steps.select("customer_id", "day", *order, F.struct(
        full_name("now_first_name.first_name", "now_last_name.last_name").alias("name"),
        int_flag("now_active.active").alias("active")).alias("state"))
    begun = (last_before(steps, "customer_id", "day", order, F.col("state"), "earlier")
             .where(~F.col("state").eqNullSafe(F.col("earlier"))).withColumn("seq", F.struct(*order)))
    begun = running_sum(begun.withColumn("one", F.lit(1)), "customer_id", "day", "seq", "one", "version")
    begun = first_after(begun, "customer_id", "day", order, F.col("at"), "valid_to")
    return begun.select("customer_id", F.col("version").cast("int").alias("version"), "state.name", "state.active",
                        F.when(F.col("version") > 1, F.col("at")).alias("valid_from"), "valid_to")


def with_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with the ``version`` of each one's customer at its ``payment_date``."""
    columns = sales.columns
    begins = versions.select("customer_id", F.col("valid_from").alias("payment_date"), F.col("version").alias("begins"))
    both = sales.unionByName(begins, allowMissingColumns=True).withColumn("day", _day("payment_date"))
    # Versions have no payment id, so that they come before the sales of the same moment.
    order = ["payment_date", "payment_id", "begins"]
    return (last_before(both, "customer_id", "day", order, F.col("begins"), "version", inclusive=True)
            .where("begins is null").select(*columns, "version"))


def load_versioned_star(t: Tables, store: VersionedStore) -> None:
    """Write the customer versions, the film dimension, the sales fact and the forms set aside, in one commit.

    A late form can change which version old sales belong to, so the star is built as a
    whole; the same sources give the same star again.
    """
    judged = cut_lineage(judged_forms(t.renter, t.renter_change))
    versions = cut_lineage(numbered_versions(t.renter, judged))
    known = versions.where("version = 1")
    sales = with_version(ops.latest_sales(t.payment, known, t.rental, t.inventory), versions)
    store.commit({"dim_customers": versions, "dim_films": ops.dim_films(t.film), "fact_sales": ops.as_fact(sales, "version"),
                  "forms_set_aside": judged.where("reason is not null").drop("opens")})


def sales_as_sold(store: VersionedStore) -> DataFrame:
    """The stored sales, each with its customer's name and active flag at the time."""
    customers = store.read("dim_customers").select("customer_id", "version", "name", "active")
    return store.read("fact_sales").join(customers, ["customer_id", "version"]).select(
        *ops.FACT_COLUMNS, "version", "name", "active")


def star_versioned_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the star with customer versions into empty targets; returns the sales as sold."""
    store = VersionedStore(spark, fresh_workspace(spark, "star-versions"))
    load_versioned_star(Tables(spark, base), store)
    return sales_as_sold(store)


STAR_VERSIONED_LOAD_SQL = """
WITH whole AS (
  SELECT * FROM renter_change
  WHERE NOT ((list_contains(sent, 'store_id') AND store_id IS NULL) OR (list_contains(sent, 'first_name') AND first_name IS NULL)
          OR (list_contains(sent, 'last_name') AND last_name IS NULL) OR (list_contains(sent, 'address_id') AND address_id IS NULL)
          OR (list_contains(sent, 'activebool') AND activebool IS NULL)
          OR (list_contains(sent, 'create_date') AND create_date IS NULL))),
opening AS (
  SELECT customer_id, min((received_at, change_id)) AS opened FROM whole
  WHERE list_has_all(sent, ['store_id', 'first_name', 'last_name', 'address_id'])
    AND customer_id NOT IN (SELECT customer_id FROM renter)
  GROUP BY customer_id),
steps AS (
  SELECT customer_id, TIMESTAMPTZ '-infinity' AS since, 0 AS change_id,
         {'v': first_name} AS f, {'v': last_name} AS l, {'v': active} AS a FROM renter
  UNION ALL
  SELECT w.customer_id, received_at, change_id,
         CASE WHEN list_contains(sent, 'first_name') THEN {'v': first_name} END,
         CASE WHEN list_contains(sent, 'last_name') THEN {'v': last_name} END,
         CASE WHEN list_contains(sent, 'active') THEN {'v': active} END
  FROM whole w LEFT JOIN opening o USING (customer_id)
  WHERE w.customer_id IN (SELECT customer_id FROM renter) OR (received_at, change_id) >= opened),
states AS (
  SELECT customer_id, since, change_id, last_value(f IGNORE NULLS) OVER w AS f, last_value(l IGNORE NULLS) OVER w AS l,
         last_value(a IGNORE NULLS) OVER w AS a
  FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY since, change_id ROWS UNBOUNDED PRECEDING)),
named AS (SELECT customer_id, since, change_id, f.v || ' ' || l.v AS name, a.v <> 0 AS active FROM states),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(name) OVER w AS old_name, lag(active) OVER w AS old_active
  FROM named WINDOW w AS (PARTITION BY customer_id ORDER BY since, change_id)),
versions AS (
  SELECT customer_id, since, name, active, row_number() OVER (PARTITION BY customer_id ORDER BY since, change_id) AS version
  FROM compared WHERE n = 1 OR name IS DISTINCT FROM old_name OR active IS DISTINCT FROM old_active),
sales AS (
  SELECT p.payment_id, p.payment_date, p.customer_id, p.amount, i.film_id,
         row_number() OVER (PARTITION BY p.payment_id
                            ORDER BY p.payment_date DESC, p.customer_id, i.film_id, p.amount, p.rental_id) AS rn
  FROM payment p JOIN rental r USING (rental_id) JOIN inventory i USING (inventory_id)
  WHERE p.customer_id IN (SELECT customer_id FROM versions))
SELECT payment_id AS sales_id, CAST(timezone('UTC', payment_date) AS DATE) AS sale_date, s.customer_id,
       CAST(amount AS DECIMAL(18,3)) AS amount, film_id, CAST(version AS INTEGER) AS version, name, active
FROM sales s JOIN versions v ON v.customer_id = s.customer_id AND (version = 1 OR since <= payment_date)
WHERE rn = 1
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY version DESC) = 1
"""
