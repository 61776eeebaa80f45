"""Lists that people act on: debts, calls, expected arrivals and net changes of the replica."""

import pytest
from pyspark.sql import functions as F

from strata.operators.keyed_scan import first_after
from strata.plans import cdc, rentals, retail
from tests.oracle import assert_same_rows
from tests.sequential_replay import COLUMNS, lsn_num, sequential_replay
from tests.test_cdc import _log_rows

REPORTS = [
    (rentals.customer_debt_ageing, rentals.CUSTOMER_DEBT_AGEING_SQL),
    (rentals.overdue_call_list, rentals.OVERDUE_CALL_LIST_SQL),
    (retail.open_order_arrivals, retail.OPEN_ORDER_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_match_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same_rows(job(spark, base), base, sql)
    assert job(spark, sf001).count() > 0


def test_debts_equal_balances(spark, sf001):
    debts = rentals.customer_debt_ageing(spark, sf001)
    parts = sum(F.col(c) for c in debts.columns[2:])
    assert debts.where(F.col("owed") != parts).count() == 0
    balances = rentals.customer_balance(spark, sf001).where("balance > 0")
    assert sorted(map(tuple, debts.select("customer_id", "owed").collect())) == sorted(map(tuple, balances.collect()))


def test_arrivals_lie_ahead(spark, sf001):
    found = retail.open_order_arrivals(spark, sf001)
    assert found.where(F.col("expected_at") <= F.lit(retail.ARRIVALS_AS_OF).cast("timestamp_ntz")).count() == 0
    assert found.where("(peers = 0) <> (expected_at is null)").count() == 0


@pytest.mark.parametrize("since", [None, "0/0", "FFFF/0"])
def test_net_changes_lead_from_the_old_replica_to_the_new(spark, odd, since):
    since = since or cdc.SINCE_DEFAULT
    replica, _ = sequential_replay(_log_rows(odd), as_of=lsn_num(since))
    expected, _ = sequential_replay(_log_rows(odd))
    found = cdc.cdc_net_changes(spark, odd, since).collect()
    for r in found:
        row = {c: r[c] for c in COLUMNS}
        assert (r.action == "insert") == (r.requestid not in replica) and replica.get(r.requestid) != row
        if r.action == "delete":
            del replica[r.requestid]
        else:
            replica[r.requestid] = row
    assert replica == expected and (found or since == "FFFF/0")


def test_next_values_take_one_walk(spark):
    rows = [(1, i // 4, i, i if i % 3 == 0 else None) for i in range(12)]
    df = spark.createDataFrame(rows, "k long, part long, at long, v long")
    found = first_after(df, "k", "part", ["at"], F.col("v"), "next")
    assert {r.at: r.next for r in found.collect()} == {i: (i // 3 + 1) * 3 if i < 9 else None for i in range(12)}
    # Such a window looks through all later rows again for every row.
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
