"""Retail orders and their status history: silver join, delivery pairs and reports.

Inputs are an orders table (``orderid, ordertime, branch``) and a history table
(``historyid, orderid, status, updatedat``). Statuses are matched exactly and
case-sensitively; unknown statuses pass through the silver layer untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import date_of, epoch_seconds
from strata.operators.keyed_scan import first_after, running_sum

NEW, INTRANSIT, DELIVERED = "NEW", "INTRANSIT", "DELIVERED"


# ---------------------------------------------------------------- projections

def with_partition_date(df: DataFrame, time_col: str, name: str = "update") -> DataFrame:
    """Add the calendar date of ``time_col`` as the partition column ``update``."""
    return df.withColumn(name, date_of(time_col))


def exclude_status(history: DataFrame, status: str = INTRANSIT) -> DataFrame:
    """Drop rows whose status equals ``status`` exactly; other statuses stay."""
    return history.where(F.col("status") != F.lit(status))


def status_slice(history: DataFrame, status: str) -> DataFrame:
    """Keep rows whose status equals ``status`` exactly."""
    return history.where(F.col("status") == F.lit(status))


# ---------------------------------------------------------------- silver

SILVER_COLUMNS = ("orderid", "ordertime", "branch", "historyid", "status", "updatedat", "update")


def silver_orders(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every history row joined to its order, in-transit rows dropped.

    ``update`` is the date of the history row's ``updatedat``. Both inputs are
    shuffled once on ``orderid``; the status filter runs before the join.
    """
    kept = exclude_status(history.select("historyid", "orderid", "status", "updatedat"))
    joined = orders.select("orderid", "ordertime", "branch").join(kept, "orderid", "inner")
    return with_partition_date(joined, "updatedat").select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- expected arrivals

def expected_arrivals(orders: DataFrame, history: DataFrame, as_of: str) -> DataFrame:
    """When each order still open at ``as_of`` should arrive: ``orderid, branch, status, peers, expected_at``.

    ``peers`` counts the delivered orders of the branch that took longer than this one has waited so far, and the median
    of their durations gives ``expected_at``. An order without peers waits longer than any delivered one did.

    Waiting times take their place among the sorted durations of the branch, whose running count then gives both the
    peers and the median. The sorted rows are cut into ranges, so a branch with most of the orders is spread.
    """
    now, micros = F.lit(as_of).cast("timestamp_ntz"), lambda c: F.unix_micros(c.cast("timestamp"))
    orders, history = orders.where(F.col("ordertime") <= now), history.where(F.col("updatedat") <= now)
    arrived = status_slice(history, DELIVERED).groupBy("orderid").agg(F.min("updatedat").alias("arrived"))
    took = (orders.join(arrived, "orderid").groupBy("branch", (micros(F.col("arrived")) - micros(F.col("ordertime"))).alias("took"))
            .agg(F.count(F.lit(1)).alias("n")))
    waiting = (orders.join(latest_status(history).where(F.col("status").isin(NEW, INTRANSIT)).select("orderid", "status"), "orderid")
               .withColumn("took", micros(now) - micros(F.col("ordertime"))))
    rows = took.unionByName(waiting.withColumn("n", F.lit(0).cast("bigint")), allowMissingColumns=True)
    rows = rows.withColumns({"place": F.struct("took", F.col("orderid").isNotNull().alias("waits"), "orderid"),
                             "day": F.floor(F.col("took") / 86_400_000_000)})
    ranked = running_sum(rows, "branch", "day", "place", "n", "up_to").join(
        took.groupBy("branch").agg(F.sum("n").alias("all")), "branch", "left")
    peers, is_open = F.coalesce("all", F.lit(0)) - F.col("up_to"), F.col("orderid").isNotNull()
    # The median stands half the peers, rounded up, behind all shorter durations.
    ranked = ranked.withColumns({"peers": peers, "count": F.when(is_open, F.col("up_to") + F.floor((peers + 1) / 2)).otherwise(F.col("up_to"))})
    # Orders without peers have no median to find; they are spread over ranges of their own.
    ranked = ranked.withColumns({
        "range": F.when(is_open & (F.col("peers") == 0), -1 - F.pmod("orderid", F.lit(64))).otherwise(F.shiftright("count", 16)),
        "turn": F.when(is_open, 0).otherwise(1)})
    found = first_after(ranked, "branch", "range", ["count", "turn", "orderid"], F.when(~is_open, F.col("took")), "median").where(is_open)
    at = F.timestamp_micros(micros(F.col("ordertime")) + F.col("median")).cast("timestamp_ntz")
    return found.select("orderid", "branch", "status", "peers", F.when(F.col("peers") > 0, at).alias("expected_at"))


# ---------------------------------------------------------------- steps between statuses

def status_steps(orders: DataFrame, history: DataFrame) -> DataFrame:
    """How often and how fast orders pass from one status to the next, per branch.

    Each history row of an order leads to the one after it by time, then id, whatever the two statuses are.
    ``avg_hours`` is the mean time between them, in whole seconds.
    """
    after = Window.partitionBy("orderid").orderBy("updatedat", "historyid")
    steps = history.select("orderid", F.col("status").alias("from_status"), F.lead("status").over(after).alias("to_status"),
                           (F.lead(epoch_seconds("updatedat")).over(after) - epoch_seconds("updatedat")).alias("seconds"))
    return (steps.where(F.col("seconds").isNotNull()).join(orders.select("orderid", "branch"), "orderid")
            .groupBy("branch", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("steps"), (F.avg("seconds") / 3600).alias("avg_hours")))


# ---------------------------------------------------------------- deliveries

DELIVERY_COLUMNS = ("orderid", "historyid", "branch", "start", "end", "deliverytime")


def delivery_pairs(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every NEW row paired with every DELIVERED row of the same order.

    ``start`` is the order's ``ordertime``, ``end`` the DELIVERED row's ``updatedat``
    and ``deliverytime`` the whole-second difference over 3600. ``historyid`` is the
    NEW row's. An order with a NEW and b DELIVERED rows gives a*b rows.

    The two status slices are taken from history before the join, so the order
    table is joined once; all three sides meet on ``orderid`` and share one
    hash partitioning (no extra exchange between the joins).
    """
    new_rows = status_slice(history, NEW).select("orderid", "historyid")
    delivered = status_slice(history, DELIVERED).select("orderid", F.col("updatedat").alias("end"))
    pairs = new_rows.join(delivered, "orderid", "inner")
    return (pairs.join(orders.select("orderid", "branch", F.col("ordertime").alias("start")),
                       "orderid", "inner")
            .withColumn("seconds", epoch_seconds("end") - epoch_seconds("start"))
            .withColumn("deliverytime", F.col("seconds") / F.lit(3600.0)))


def delivery_times(orders: DataFrame, history: DataFrame) -> DataFrame:
    """The delivery pairs with the published columns."""
    return delivery_pairs(orders, history).select(*DELIVERY_COLUMNS)


def branch_delivery_stats(pairs: DataFrame) -> DataFrame:
    """One row per branch with pairs: ``deliveries`` and ``avg_deliverytime``.

    The mean is an integer sum of seconds divided once, so it does not depend on
    how rows are spread over partitions. Both gold reports come from this one
    aggregate (partial aggregation happens before the shuffle, so a hot branch
    costs no more than a cold one).
    """
    if "seconds" not in pairs.columns:
        pairs = pairs.withColumn("seconds", epoch_seconds("end") - epoch_seconds("start"))
    return (pairs.groupBy("branch")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("seconds").alias("total_seconds"))
            .withColumn("avg_deliverytime",
                        F.col("total_seconds") / (F.col("deliveries") * F.lit(3600.0))))


def deliveries_avg(stats: DataFrame) -> DataFrame:
    """Mean hours per branch, fastest first (ties by branch)."""
    return (stats.select("branch", "avg_deliverytime")
            .orderBy(F.col("avg_deliverytime").asc(), F.col("branch").asc()))


def deliveries_count(stats: DataFrame) -> DataFrame:
    """Delivery pairs per branch, most first (ties by branch)."""
    return (stats.select("branch", F.col("deliveries").alias("deliveries_count"))
            .orderBy(F.col("deliveries_count").desc(), F.col("branch").asc()))


def top_branches(stats: DataFrame) -> DataFrame:
    """The busiest (most pairs) and the fastest (lowest mean) branch, ties to the
    branch name that sorts first. Two global aggregates over per-branch rows."""
    busiest = stats.agg(F.min(F.struct((-F.col("deliveries")).alias("k"), F.col("branch"))).alias("m"))
    fastest = stats.agg(F.min(F.struct(F.col("avg_deliverytime").alias("k"), F.col("branch"))).alias("m"))
    return (busiest.select(F.lit("busiest").alias("metric"), F.col("m.branch").alias("branch"),
                           (-F.col("m.k")).cast("double").alias("value"))
            .unionByName(fastest.select(F.lit("fastest").alias("metric"), F.col("m.branch").alias("branch"),
                                        F.col("m.k").alias("value")))
            .where(F.col("branch").isNotNull()))


def daily_deliveries(pairs: DataFrame) -> DataFrame:
    """Per branch and calendar day of delivery: pair count and mean hours."""
    if "seconds" not in pairs.columns:
        pairs = pairs.withColumn("seconds", epoch_seconds("end") - epoch_seconds("start"))
    return (pairs.groupBy("branch", date_of("end").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("seconds").alias("total_seconds"))
            .select("branch", "day", "deliveries",
                    (F.col("total_seconds") / (F.col("deliveries") * F.lit(3600.0))).alias("avg_deliverytime")))


def delivery_quantiles(pairs: DataFrame, quantiles=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of delivery hours per branch.

    ``percentile_approx`` keeps a bounded sketch per branch (rank error at most
    n/accuracy), so a branch holding most deliveries needs no more memory than
    a small one and no group is ever collected.
    """
    qs = F.percentile_approx("deliverytime", list(quantiles), accuracy)
    out = pairs.groupBy("branch").agg(F.count(F.lit(1)).alias("deliveries"), qs.alias("q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select("branch", "deliveries", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------- current state

def latest_status(history: DataFrame) -> DataFrame:
    """Each order's latest history row: greatest ``updatedat``, then greatest ``historyid``.

    Planned as a window group limit: every task keeps only its local top row per
    order before the shuffle, so an order with many rows does not move them all.
    """
    w = Window.partitionBy("orderid").orderBy(F.col("updatedat").desc(), F.col("historyid").desc())
    return (history.select("orderid", "status", "updatedat", "historyid")
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def orders_in_status(history: DataFrame, status: str) -> DataFrame:
    """Orders whose latest row has ``status``; the filter comes after ranking."""
    return latest_status(history).where(F.col("status") == F.lit(status)).select("orderid")


def open_orders_by_branch(orders: DataFrame, history: DataFrame,
                          statuses=(NEW, INTRANSIT)) -> DataFrame:
    """Per branch and current status, the number of orders waiting in that status."""
    waiting = latest_status(history).where(F.col("status").isin(*statuses)).select("orderid", "status")
    return (waiting.join(orders.select("orderid", "branch"), "orderid", "inner")
            .groupBy("branch", "status").agg(F.count(F.lit(1)).alias("orders")))


def status_funnel(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Per branch: orders, orders that ever reached NEW / INTRANSIT / DELIVERED, and
    orders with no history. History is reduced to one flag row per order first."""
    def reached(status):
        return F.max((F.col("status") == F.lit(status)).cast("int"))

    flags = (history.groupBy("orderid")
             .agg(reached(NEW).alias("n"), reached(INTRANSIT).alias("t"), reached(DELIVERED).alias("d"),
                  F.lit(1).alias("h")))
    per_order = orders.select("orderid", "branch").join(flags, "orderid", "left")
    return (per_order.groupBy("branch")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("with_new"),
                 F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("with_intransit"),
                 F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("with_delivered"),
                 F.sum(F.when(F.col("h").isNull(), 1).otherwise(0)).cast("bigint").alias("without_history")))


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One-row frame holding the greatest value of ``col`` (NULL on empty input)."""
    return df.agg(F.max(col).alias("high_water_mark"))


def sla_breaches(pairs: DataFrame, max_hours: float) -> DataFrame:
    """Per branch: delivery pairs, pairs slower than ``max_hours``, and their share."""
    late = F.col("deliverytime") > F.lit(float(max_hours))
    return (pairs.groupBy("branch")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count(F.when(late, 1)).alias("breaches"))
            .withColumn("breach_share", F.col("breaches") / F.col("deliveries")))
