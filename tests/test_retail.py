import datetime as dt

import pytest
from pyspark.sql import Row

from strata.operators import retail as ops
from strata.plans import retail as plans
from tests.oracle import assert_same_rows

REPORTS = [
    (plans.delivery_times, plans.DELIVERY_TIMES_SQL, False),
    (plans.branch_hourly_orders, plans.BRANCH_HOURLY_ORDERS_SQL, False),
    (plans.delivery_avg, plans.DELIVERY_AVG_SQL, True),
    (plans.delivery_count, plans.DELIVERY_COUNT_SQL, True),
    (plans.top_branches, plans.TOP_BRANCHES_SQL, False),
    (plans.delivery_daily_by_branch, plans.DELIVERY_DAILY_BY_BRANCH_SQL, False),
    (plans.latest_order_status, plans.LATEST_ORDER_STATUS_SQL, False),
    (plans.open_orders_by_branch, plans.OPEN_ORDERS_BY_BRANCH_SQL, False),
    (plans.order_status_funnel, plans.ORDER_STATUS_FUNNEL_SQL, False),
    (plans.source_high_water_marks, plans.SOURCE_HIGH_WATER_MARKS_SQL, False),
    (plans.silver_rows, plans.SILVER_ALL_ORDERS_SQL, False),
    (plans.delivery_sla_breaches, plans.DELIVERY_SLA_BREACHES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.branch: r for r in plans.delivery_time_quantiles(spark, sf001).collect()}
    pairs = plans.delivery_times(spark, sf001).select("branch", "deliverytime").collect()
    by_branch = {}
    for r in pairs:
        by_branch.setdefault(r.branch, []).append(r.deliverytime)
    assert set(got) == set(by_branch)
    import math
    for branch, values in by_branch.items():
        values.sort()
        n = len(values)
        assert got[branch].deliveries == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(got[branch], name)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def _t(h, m=0, s=0):
    return dt.datetime(2025, 1, 1, h, m, s)


def test_one_branch_average_and_count(spark):
    orders = spark.createDataFrame([Row(orderid=1, ordertime=_t(0), branch="b"),
                                    Row(orderid=2, ordertime=_t(0), branch="b"),
                                    Row(orderid=3, ordertime=_t(0), branch="b")])
    history = spark.createDataFrame([
        Row(historyid=1, orderid=1, status="NEW", updatedat=_t(0)),
        Row(historyid=2, orderid=1, status="DELIVERED", updatedat=_t(1, 30)),
        Row(historyid=3, orderid=2, status="NEW", updatedat=_t(0)),
        Row(historyid=4, orderid=2, status="DELIVERED", updatedat=_t(2, 30)),
        Row(historyid=5, orderid=3, status="NEW", updatedat=_t(0)),
        Row(historyid=6, orderid=3, status="INTRANSIT", updatedat=_t(1)),
        Row(historyid=7, orderid=3, status="delivered", updatedat=_t(3)),
    ])
    stats = ops.branch_delivery_stats(ops.delivery_pairs(orders, history)).collect()
    assert [(r.branch, r.deliveries, r.avg_deliverytime) for r in stats] == [("b", 2, 2.0)]


def test_latest_status_filter_comes_after_ranking(spark):
    history = spark.createDataFrame([
        Row(historyid=1, orderid=1, status="NEW", updatedat=_t(0)),
        Row(historyid=2, orderid=1, status="INTRANSIT", updatedat=_t(1)),
        Row(historyid=3, orderid=2, status="NEW", updatedat=_t(1)),
        Row(historyid=4, orderid=2, status="DELIVERED", updatedat=_t(1)),
    ])
    assert ops.orders_in_status(history, "NEW").collect() == []
    latest = {r.orderid: r.status for r in ops.latest_status(history).collect()}
    assert latest == {1: "INTRANSIT", 2: "DELIVERED"}


def test_report_order(spark, sf001):
    rows = plans.delivery_avg(spark, sf001).collect()
    keys = [(r.avg_deliverytime, r.branch) for r in rows]
    assert keys == sorted(keys)
    rows = plans.delivery_count(spark, sf001).collect()
    keys = [(-r.deliveries_count, r.branch) for r in rows]
    assert keys == sorted(keys)
