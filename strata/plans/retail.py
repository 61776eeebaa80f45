"""Retail delivery reports computed straight from the source tables.

Each job reads ``retail_orders`` and ``order_history`` from ``base``. The
``*_SQL`` constants state the same results in plain SQL over tables of those names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import retail as ops
from strata.sources.tables import Tables


def _tables(spark, base):
    t = Tables(spark, base)
    return t.retail_orders, t.order_history


def delivery_times(spark: SparkSession, base: str) -> DataFrame:
    """NEW-to-DELIVERED pairs with hours from order time to delivery."""
    orders, history = _tables(spark, base)
    return ops.delivery_times(orders, history)


def delivery_avg(spark: SparkSession, base: str) -> DataFrame:
    """Mean delivery hours per branch, fastest first."""
    orders, history = _tables(spark, base)
    return ops.deliveries_avg(ops.branch_delivery_stats(ops.delivery_pairs(orders, history)))


def delivery_count(spark: SparkSession, base: str) -> DataFrame:
    """Delivery pairs per branch, most first."""
    orders, history = _tables(spark, base)
    return ops.deliveries_count(ops.branch_delivery_stats(ops.delivery_pairs(orders, history)))


def top_branches(spark: SparkSession, base: str) -> DataFrame:
    """The busiest and the fastest delivering branch."""
    orders, history = _tables(spark, base)
    return ops.top_branches(ops.branch_delivery_stats(ops.delivery_pairs(orders, history)))


def delivery_daily_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Daily delivery count and mean hours per branch."""
    orders, history = _tables(spark, base)
    return ops.daily_deliveries(ops.delivery_pairs(orders, history))


def delivery_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery hours per branch."""
    orders, history = _tables(spark, base)
    return ops.delivery_quantiles(ops.delivery_pairs(orders, history))


# Delivery promise of every branch, in hours.
SLA_HOURS = 48.0


def delivery_sla_breaches(spark: SparkSession, base: str, max_hours: float = SLA_HOURS) -> DataFrame:
    """Per branch, deliveries slower than the promised hours and their share."""
    orders, history = _tables(spark, base)
    return ops.sla_breaches(ops.delivery_pairs(orders, history), max_hours)


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Steps from one order status to the next per branch, with their mean hours."""
    t = Tables(spark, base)
    return ops.status_steps(t.retail_orders, t.order_history)


ARRIVALS_AS_OF = "2025-07-01 00:00:00"


def open_order_arrivals(spark: SparkSession, base: str, as_of: str = ARRIVALS_AS_OF) -> DataFrame:
    """Expected arrival of every order still open at ``as_of``."""
    t = Tables(spark, base)
    return ops.expected_arrivals(t.retail_orders, t.order_history, as_of)


def latest_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Each order's latest history row."""
    _, history = _tables(spark, base)
    return ops.latest_status(history)


def open_orders_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Orders currently waiting as NEW or INTRANSIT, per branch and status."""
    orders, history = _tables(spark, base)
    return ops.open_orders_by_branch(orders, history)


def branch_hourly_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed per branch and hour of day, all dates together, for staffing the branches."""
    orders, _ = _tables(spark, base)
    return orders.groupBy("branch", F.hour("ordertime").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))


BRANCH_HOURLY_ORDERS_SQL = """
SELECT branch, CAST(date_part('hour', ordertime) AS INTEGER) AS hour, count(*) AS orders
FROM retail_orders GROUP BY ALL
"""


def order_status_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per branch, orders that ever reached each status."""
    orders, history = _tables(spark, base)
    return ops.status_funnel(orders, history)


def source_high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    """Greatest ``ordertime`` and greatest ``updatedat``: what the bookmarks advance to."""
    orders, history = _tables(spark, base)
    return (ops.high_water_mark(orders, "ordertime").select(F.lit("retail_orders").alias("table_name"), "high_water_mark")
            .unionByName(ops.high_water_mark(history, "updatedat")
                         .select(F.lit("order_history").alias("table_name"), "high_water_mark")))


def silver_rows(spark: SparkSession, base: str) -> DataFrame:
    """The silver rows computed from the full source tables (no storage involved)."""
    orders, history = _tables(spark, base)
    return ops.silver_orders(orders, history)


# ---------------------------------------------------------------- SQL statements

# NEW/DELIVERED pairs with whole-second durations, shared by the delivery reports.
DELIVERY_PAIRS_SQL = """
SELECT o.orderid, n.historyid, o.branch, o.ordertime AS "start", d.updatedat AS "end",
       epoch(date_trunc('second', d.updatedat)) - epoch(date_trunc('second', o.ordertime)) AS seconds
FROM retail_orders o
JOIN order_history n ON n.orderid = o.orderid AND n.status = 'NEW'
JOIN order_history d ON d.orderid = o.orderid AND d.status = 'DELIVERED'
"""

DELIVERY_TIMES_SQL = f"""
SELECT orderid, historyid, branch, "start", "end", seconds / 3600.0 AS deliverytime
FROM ({DELIVERY_PAIRS_SQL}) p
"""

BRANCH_DELIVERY_STATS_SQL = f"""
SELECT branch, count(*) AS deliveries, sum(seconds) / (count(*) * 3600.0) AS avg_deliverytime
FROM ({DELIVERY_PAIRS_SQL}) p GROUP BY branch
"""

DELIVERY_AVG_SQL = f"""
SELECT branch, avg_deliverytime FROM ({BRANCH_DELIVERY_STATS_SQL}) s ORDER BY avg_deliverytime, branch
"""

DELIVERY_COUNT_SQL = f"""
SELECT branch, deliveries AS deliveries_count FROM ({BRANCH_DELIVERY_STATS_SQL}) s
ORDER BY deliveries_count DESC, branch
"""

TOP_BRANCHES_SQL = f"""
SELECT * FROM (SELECT 'busiest' AS metric, branch, CAST(deliveries AS DOUBLE) AS value
               FROM ({BRANCH_DELIVERY_STATS_SQL}) s ORDER BY deliveries DESC, branch LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'fastest' AS metric, branch, avg_deliverytime AS value
               FROM ({BRANCH_DELIVERY_STATS_SQL}) s ORDER BY avg_deliverytime, branch LIMIT 1)
"""

DELIVERY_DAILY_BY_BRANCH_SQL = f"""
SELECT branch, CAST("end" AS DATE) AS day, count(*) AS deliveries,
       sum(seconds) / (count(*) * 3600.0) AS avg_deliverytime
FROM ({DELIVERY_PAIRS_SQL}) p GROUP BY branch, CAST("end" AS DATE)
"""

# Exact quantiles at rank ceil(q * n); the Spark job may deviate by 1% of n in rank.
DELIVERY_TIME_QUANTILES_SQL = f"""
WITH r AS (
  SELECT branch, seconds / 3600.0 AS h,
         row_number() OVER (PARTITION BY branch ORDER BY seconds) AS rk,
         count(*) OVER (PARTITION BY branch) AS n
  FROM ({DELIVERY_PAIRS_SQL}) p)
SELECT branch, max(n) AS deliveries,
       max(h) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
       max(h) FILTER (WHERE rk = ceil(0.9 * n)) AS p90
FROM r GROUP BY branch
"""

LATEST_ORDER_STATUS_SQL = """
SELECT orderid, status, updatedat, historyid FROM (
  SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY updatedat DESC, historyid DESC) AS rn
  FROM order_history) t
WHERE rn = 1
"""

OPEN_ORDERS_BY_BRANCH_SQL = f"""
SELECT o.branch, l.status, count(*) AS orders
FROM ({LATEST_ORDER_STATUS_SQL}) l JOIN retail_orders o USING (orderid)
WHERE l.status IN ('NEW', 'INTRANSIT')
GROUP BY o.branch, l.status
"""

ORDER_STATUS_FUNNEL_SQL = """
WITH f AS (
  SELECT orderid,
         max(CASE WHEN status = 'NEW' THEN 1 ELSE 0 END) AS n,
         max(CASE WHEN status = 'INTRANSIT' THEN 1 ELSE 0 END) AS t,
         max(CASE WHEN status = 'DELIVERED' THEN 1 ELSE 0 END) AS d
  FROM order_history GROUP BY orderid)
SELECT o.branch, count(*) AS orders,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS with_new,
       CAST(coalesce(sum(f.t), 0) AS BIGINT) AS with_intransit,
       CAST(coalesce(sum(f.d), 0) AS BIGINT) AS with_delivered,
       count(*) FILTER (WHERE f.orderid IS NULL) AS without_history
FROM retail_orders o LEFT JOIN f USING (orderid)
GROUP BY o.branch
"""

SOURCE_HIGH_WATER_MARKS_SQL = """
SELECT 'retail_orders' AS table_name, max(ordertime) AS high_water_mark FROM retail_orders
UNION ALL
SELECT 'order_history' AS table_name, max(updatedat) AS high_water_mark FROM order_history
"""

SILVER_ALL_ORDERS_SQL = """
SELECT o.orderid, o.ordertime, o.branch, h.historyid, h.status, h.updatedat, CAST(h.updatedat AS DATE) AS "update"
FROM retail_orders o JOIN order_history h ON h.orderid = o.orderid
WHERE h.status <> 'INTRANSIT'
"""

OPEN_ORDER_ARRIVALS_SQL = """
WITH o AS (SELECT * FROM retail_orders WHERE ordertime <= TIMESTAMP '2025-07-01'),
h AS (SELECT * FROM order_history WHERE updatedat <= TIMESTAMP '2025-07-01'),
took AS (SELECT branch, epoch_us(min(updatedat)) - epoch_us(any_value(ordertime)) AS took
         FROM o JOIN h USING (orderid) WHERE status = 'DELIVERED' GROUP BY orderid, branch),
open AS (SELECT o.*, l.status FROM o JOIN (
           SELECT orderid, arg_max(status, (updatedat, historyid)) AS status FROM h GROUP BY orderid) l USING (orderid)
         WHERE l.status IN ('NEW', 'INTRANSIT'))
SELECT orderid, open.branch, status, count(took) AS peers,
       any_value(ordertime) + to_microseconds(CAST(quantile_disc(took, 0.5) AS BIGINT)) AS expected_at
FROM open LEFT JOIN took ON took.branch = open.branch AND took > epoch_us(TIMESTAMP '2025-07-01') - epoch_us(ordertime)
GROUP BY orderid, open.branch, status
"""

ORDER_STATUS_TRANSITIONS_SQL = """
SELECT branch, from_status, to_status, count(*) AS steps, avg(seconds) / 3600 AS avg_hours
FROM (SELECT orderid, status AS from_status, lead(status) OVER w AS to_status,
             epoch(date_trunc('second', lead(updatedat) OVER w)) - epoch(date_trunc('second', updatedat)) AS seconds
      FROM order_history WINDOW w AS (PARTITION BY orderid ORDER BY updatedat, historyid)) s
JOIN retail_orders USING (orderid)
WHERE to_status IS NOT NULL
GROUP BY branch, from_status, to_status
"""

BRONZE_ORDERS_SQL = """
SELECT orderid, ordertime, branch, CAST(ordertime AS DATE) AS "update" FROM retail_orders
"""

BRONZE_HISTORY_SQL = """
SELECT historyid, orderid, status, updatedat, CAST(updatedat AS DATE) AS "update" FROM order_history
"""

# Per branch, the mean and the number of pairs: the end state of the daily run.
MEDALLION_DAILY_RUN_SQL = f"""
SELECT branch, avg_deliverytime, deliveries AS deliveries_count FROM ({BRANCH_DELIVERY_STATS_SQL}) s
"""

DELIVERY_SLA_BREACHES_SQL = f"""
SELECT branch, count(*) AS deliveries, count(*) FILTER (WHERE seconds / 3600.0 > 48.0) AS breaches,
       count(*) FILTER (WHERE seconds / 3600.0 > 48.0) / count(*) AS breach_share
FROM ({DELIVERY_PAIRS_SQL}) p GROUP BY branch
"""
