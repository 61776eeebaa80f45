"""Finding requests in which the replica has drifted from its source."""

import random

import pytest

from strata.functions.changes import unnest_changes
from strata.operators import cdc as ops
from strata.plans import cdc as plans
from tests.sequential_replay import sequential_replay
from tests.sequential_source import expected_problems, sequential_source
from tests.test_cdc import _del, _ins, _log_rows, _tx, _upd


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reconcile_equals_sequential_tables(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = _log_rows(base)
    expected = expected_problems(sequential_replay(rows)[0], sequential_source(rows))
    found = plans.cdc_replica_reconcile(spark, base).collect()
    assert {r.requestid: r.problem for r in found} == expected and len(found) == len(expected) > 0


@pytest.mark.parametrize("seed", range(4))
def test_reconcile_on_random_logs(spark, seed):
    # A made-up log over few keys, so that changes keep getting in each other's way.
    pick = random.Random(seed)

    def change():
        key = pick.randint(1, 9)
        kind = pick.random()
        if kind < 0.3:
            return _ins(key, pick.choice("abc"), pick.random() < 0.5)
        if kind < 0.5:
            return _del(key)
        listed = {"details": pick.choice(["x", "y", None]), "fulfilled": pick.random() < 0.5, "requestid": pick.randint(1, 9)}
        return _upd(key, **{c: listed[c] for c in pick.sample(sorted(listed), pick.randint(1, 3))})

    rows = [(f"0/{i + 1:X}", i + 1, _tx(*[change() for _ in range(pick.randint(0, 5))])) for i in range(40)]
    log = spark.createDataFrame(rows, "lsn string, xid long, data string")
    decoded = plans.decoded_requests(unnest_changes(log))
    forced, columns = ops.without_obstacles(decoded, plans.REQUESTS_COLUMNS, plans.REQUESTS_KEY)
    result = ops.replay(forced, columns, plans.REQUESTS_KEY)
    source = sequential_source([(r[0], r[2]) for r in rows])
    known = {r.requestid: {c: r[c] for c in plans.REQUESTS_COLUMNS if c == "requestid" or r["known_" + c]}
             for r in result.replica.collect()}
    assert known == source
    replica = ops.replay(decoded, plans.REQUESTS_COLUMNS, plans.REQUESTS_KEY).replica
    found = ops.differences(replica, result.replica, plans.REQUESTS_COLUMNS, plans.REQUESTS_KEY)
    assert {r.requestid: r.problem for r in found.collect()} == expected_problems(
        sequential_replay([(r[0], r[2]) for r in rows])[0], source)
