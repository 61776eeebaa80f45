"""Key, reference and value checks over the carried source tables in ``base``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import rules as ops
from strata.sources.tables import Tables

# Declared primary keys of the carried source tables.
PRIMARY_KEYS = {
    "retail_orders": ["orderid"],
    "order_history": ["historyid"],
    "alarm_feed": ["record_offset"],
    "film": ["film_id"],
    "category": ["category_id"],
    "film_category": ["film_id", "category_id"],
    "inventory": ["inventory_id"],
    "renter": ["customer_id"],
    "rental": ["rental_id"],
    "payment": ["payment_date", "payment_id"],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("order_history", "orderid", "retail_orders", "orderid"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]

# Film ratings allowed by the rating type, in declared order.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
YEAR_MIN, YEAR_MAX = 1901, 2155


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by more than one row, per carried table."""
    t = Tables(spark, base)
    return _union([ops.duplicate_keys(getattr(t, name), keys, name) for name, keys in PRIMARY_KEYS.items()])


def foreign_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Reference values with no parent row, per declared reference."""
    t = Tables(spark, base)
    return _union([ops.orphan_rows(getattr(t, child), ccol, getattr(t, parent), pcol, child)
                   for child, ccol, parent, pcol in FOREIGN_KEYS])


def domain_rules(t: Tables) -> list[DataFrame]:
    """The declared value rules of each table, as violation frames."""
    film = t.film
    return [
        ops.domain_violations(t.retail_orders, "orderid",
                              {"branch_length": F.char_length("branch") > 50}, "retail_orders"),
        ops.domain_violations(t.order_history, "historyid",
                              {"status_length": F.char_length("status") > 10}, "order_history"),
        ops.domain_violations(film, "film_id", {
            "rating_enum": F.col("rating").isNotNull() & ~F.col("rating").isin(*RATINGS),
            "year_range": F.col("release_year").isNotNull()
            & ~F.col("release_year").between(YEAR_MIN, YEAR_MAX),
        }, "film"),
    ]


def domain_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking declared value rules (lengths, rating list, year range)."""
    return _union(domain_rules(Tables(spark, base)))


def _pk_sql(table: str, keys: list[str]) -> str:
    def text(k):
        if (table, k) == ("payment", "payment_date"):
            return "strftime(timezone('UTC', payment_date), '%Y-%m-%d %H:%M:%S.%f')"
        return f"CAST({k} AS VARCHAR)"
    key_text = " || '|' || ".join(text(k) for k in keys)
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, {key_text} AS key_text, count(*) AS copies FROM {table}
WHERE NOT ({nulls}) GROUP BY {cols} HAVING count(*) > 1
UNION ALL
SELECT '{table}' AS table_name, NULL AS key_text, count(*) AS copies FROM {table}
WHERE {nulls} HAVING count(*) > 0"""


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL".join(_pk_sql(t, k) for t, k in PRIMARY_KEYS.items())

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL".join(f"""
SELECT '{c}' AS child_table, '{cc}' AS child_column, CAST(x.{cc} AS BIGINT) AS missing_value, count(*) AS rows
FROM {c} x WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
GROUP BY x.{cc}""" for c, cc, p, pc in FOREIGN_KEYS)

DOMAIN_VIOLATIONS_SQL = """
SELECT 'retail_orders' AS table_name, orderid AS row_id, ['branch_length'] AS rules
FROM retail_orders WHERE length(branch) > 50
UNION ALL
SELECT 'order_history', historyid, ['status_length'] FROM order_history WHERE length(status) > 10
UNION ALL
SELECT 'film', film_id, list_sort(list_filter([
         CASE WHEN rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'rating_enum' END,
         CASE WHEN release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155 THEN 'year_range' END],
       lambda x: x IS NOT NULL))
FROM film
WHERE (rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))
   OR (release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155)
"""
