import json

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.functions.changes import unnest_changes
from strata.operators import cdc as ops
from strata.plans import cdc as plans
from tests.oracle import assert_same_rows
from tests.sequential_replay import COLUMNS, lsn_num, sequential_replay

REPORTS = [
    (plans.cdc_unnest_changes, plans.CDC_UNNEST_CHANGES_SQL),
    (plans.cdc_change_counts, plans.CDC_CHANGE_COUNTS_SQL),
    (plans.cdc_decode_requests, plans.CDC_DECODE_REQUESTS_SQL),
    (plans.cdc_key_changes, plans.CDC_KEY_CHANGES_SQL),
]
IDS = [r[0].__name__ for r in REPORTS]


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _log_rows(base):
    return duckdb.connect().execute(f"SELECT lsn, data FROM '{base}/change_log.parquet'").fetchall()


def _replica_rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def _expected_rows(rep):
    return sorted(tuple(v[c] for c in COLUMNS) for v in rep.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_equals_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    rep, rejected = sequential_replay(_log_rows(base))
    assert _replica_rows(plans.cdc_replay_batch(spark, base)) == _expected_rows(rep)
    got = sorted(tuple(r) for r in plans.cdc_rejected_changes(spark, base).collect())
    assert got == sorted(rejected)


def test_replay_with_narrow_log_ranges(spark, sf001):
    rep, rejected = sequential_replay(_log_rows(sf001))
    changes = unnest_changes(spark.read.parquet(f"{sf001}/change_log.parquet"))
    result = ops.replay(plans.decoded_requests(changes), plans.REQUESTS_COLUMNS, plans.REQUESTS_KEY,
                        bucket_bits=12)
    assert _replica_rows(result.replica) == _expected_rows(rep)
    assert sorted(tuple(r) for r in result.rejected.collect()) == sorted(rejected)


def test_replica_as_of(spark, sf001):
    as_of = lsn_num(plans.AS_OF_DEFAULT)
    rep, _ = sequential_replay(_log_rows(sf001), as_of=as_of)
    assert _replica_rows(plans.cdc_replica_as_of(spark, sf001)) == _expected_rows(rep)


def test_replay_in_batches_equals_one_batch(spark, sf001):
    changes = unnest_changes(spark.read.parquet(f"{sf001}/change_log.parquet"))
    bounds = changes.select(F.percentile_approx("lsn_num", [0.3, 0.7]).alias("q")).first()["q"]
    state = None
    for lo, hi in [(None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)]:
        part = changes
        if lo is not None:
            part = part.where(F.col("lsn_num") > lo)
        if hi is not None:
            part = part.where(F.col("lsn_num") <= hi)
        state = plans.replay_requests(spark, part, state).replica.checkpoint()
    rep, _ = sequential_replay(_log_rows(sf001))
    assert _replica_rows(state) == _expected_rows(rep)


# ---------------------------------------------------------------- hand cases
# Change logs below are made up for the tests.

def _tx(*changes):
    return json.dumps({"change": list(changes)})


def _ins(k, details="d", fulfilled=False, due="2026-01-01"):
    return {"kind": "insert", "table": "itrequests", "columnnames": ["requestid", "details", "duedate", "fulfilled"],
            "columnvalues": [k, details, due, fulfilled]}


def _upd(old, **cols):
    return {"kind": "update", "table": "itrequests", "columnnames": list(cols), "columnvalues": list(cols.values()),
            "oldkeys": {"keynames": ["requestid"], "keyvalues": [old]}}


def _del(old):
    return {"kind": "delete", "table": "itrequests", "oldkeys": {"keynames": ["requestid"], "keyvalues": [old]}}


def _run(spark, txs):
    rows = [(f"0/{i + 1:X}", i + 1, data) for i, data in enumerate(txs)]
    log = spark.createDataFrame(rows, "lsn string, xid long, data string")
    seq_rep, seq_rej = sequential_replay([(r[0], r[2]) for r in rows])
    # Once with the default log ranges, once with every log position its own range.
    for bits in (ops.BUCKET_BITS, 0):
        result = ops.replay(plans.decoded_requests(unnest_changes(log)), plans.REQUESTS_COLUMNS,
                            plans.REQUESTS_KEY, bucket_bits=bits)
        replica = {r.requestid: (r.details, r.fulfilled) for r in result.replica.collect()}
        assert replica == {k: (v["details"], v["fulfilled"]) for k, v in seq_rep.items()}
        rejected = sorted(tuple(r) for r in result.rejected.collect())
        assert rejected == sorted(seq_rej)
    return replica, rejected


def test_demo_sequence(spark):
    replica, rejected = _run(spark, [_tx(_ins(1), _ins(2), _ins(3)), _tx(_upd(2, fulfilled=True)), _tx(_del(1))])
    assert replica == {2: ("d", True), 3: ("d", False)} and rejected == []


def test_duplicate_insert_keeps_existing_row(spark):
    replica, rejected = _run(spark, [_tx(_ins(1, "a")), _tx(_ins(1, "b"))])
    assert replica == {1: ("a", False)} and len(rejected) == 1


def test_changes_without_a_key_are_kept_apart(spark):
    log = spark.createDataFrame([("0/1", 1, _tx(_ins(None), _ins(1), _upd(1, requestid=None)))],
                                "lsn string, xid long, data string")
    result = plans.replay_requests(spark, unnest_changes(log))
    assert result.rejected.count() == 0
    assert [(r.pos, r.reason) for r in result.keyless.orderBy("pos").collect()] == [(0, "missing_key"), (2, "missing_key")]


def test_missing_rows_are_no_ops(spark):
    replica, rejected = _run(spark, [_tx(_upd(5, details="x")), _tx(_del(5))])
    assert replica == {} and rejected == []


def test_key_move_and_partial_update(spark):
    replica, _ = _run(spark, [_tx(_ins(1, "a")), _tx(_upd(1, requestid=9, fulfilled=True)),
                              _tx(_upd(9, fulfilled=False))])
    assert replica == {9: ("a", False)}


def test_move_onto_live_key_is_rejected(spark):
    replica, rejected = _run(spark, [_tx(_ins(1, "a"), _ins(2, "b")), _tx(_upd(1, requestid=2))])
    assert replica == {1: ("a", False), 2: ("b", False)} and rejected[0][3:] == (2, "duplicate_key")


def test_chained_moves_and_reinserts(spark):
    _run(spark, [_tx(_ins(1, "a"), _upd(1, requestid=2), _ins(1, "c")),
                 _tx(_upd(2, requestid=3, details="m"), _upd(1, requestid=2), _del(3)),
                 _tx(_ins(3, "z"), _upd(2, requestid=3), _upd(3, requestid=4, fulfilled=True)),
                 _tx(_upd(4, requestid=1), _ins(4, "q"))])


def test_redelivered_transaction_applies_once(spark):
    data = _tx(_ins(1, "a"), _upd(1, requestid=2))
    log = spark.createDataFrame([("0/1", 1, data), ("0/1", 1, data)], "lsn string, xid long, data string")
    replica = plans.replay_requests(spark, unnest_changes(log)).replica.collect()
    assert [r.requestid for r in replica] == [2]


def test_relay_publishes_each_change_once(spark, sf001):
    got = plans.cdc_relay_changes(spark, sf001)
    expected = duckdb.connect().execute(
        f"SELECT lsn_num, pos, c FROM ({plans.CHANGES_SQL.replace('change_log', repr(sf001 + '/change_log.parquet'))})"
    ).fetchall()
    by_pos = {(r[0], r[1]): json.loads(r[2]) for r in expected}
    rows = got.collect()
    assert len(rows) == len(by_pos) == len({(r.lsn_num, r.pos) for r in rows})
    for r in rows:
        assert json.loads(r.value) == by_pos[(r.lsn_num, r.pos)]


def test_keyed_scan_matches_brute_force(spark):
    import random
    from strata.operators.keyed_scan import scan
    random.seed(11)
    rows = [(random.randint(1, 3), i, random.choice([None, None, random.randint(0, 99)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, s long, v long").withColumn("b", F.floor(F.col("s") / F.lit(37)))
    got = {(r.k, r.s): (r.lb, r.li, r.fa) for r in scan(df, "k", "b", ["s"], [
        ("lb", F.col("v"), "before"), ("li", F.col("v"), "upto"), ("fa", F.col("v"), "after")]).collect()}
    for k, s, _ in rows:
        prev = [x for (kk, ss, x) in rows if kk == k and ss < s and x is not None]
        upto = [x for (kk, ss, x) in rows if kk == k and ss <= s and x is not None]
        nxt = [x for (kk, ss, x) in rows if kk == k and ss > s and x is not None]
        assert got[(k, s)] == (prev[-1] if prev else None, upto[-1] if upto else None, nxt[0] if nxt else None)


def _sequential_versions(rows):
    """Versions of each row from a one-change-at-a-time replay: (key, values, from, to)."""
    seen, txs = set(), []
    for lsn, data in rows:
        if lsn not in seen:
            seen.add(lsn)
            txs.append((lsn_num(lsn), json.loads(data)))
    txs.sort(key=lambda t: t[0])
    live, out = {}, []

    def close(k, at):
        row, since = live.pop(k)
        out.append((k, row["details"], row["duedate"], row["fulfilled"], since, at))

    from tests.sequential_replay import _typed
    for num, tx in txs:
        for pos, ch in enumerate(tx.get("change") or []):
            if ch.get("table") != "itrequests" or ch.get("kind") not in ("insert", "update", "delete"):
                continue
            at = (num, pos)
            vals = dict(zip(ch.get("columnnames") or [], ch.get("columnvalues") or []))
            old = ((ch.get("oldkeys") or {}).get("keyvalues") or [None])[0]
            if ch["kind"] == "insert":
                k = vals.get("requestid")
                if k is not None and k not in live:
                    live[k] = ({c: _typed(c, vals.get(c)) for c in COLUMNS}, at)
            elif ch["kind"] == "delete":
                if old in live:
                    close(old, at)
            elif old in live:
                new = vals.get("requestid", old)
                if new is None or (new != old and new in live):
                    continue
                row = dict(live[old][0])
                close(old, at)
                for c in COLUMNS:
                    if c in vals:
                        row[c] = _typed(c, vals[c])
                row["requestid"] = new
                live[new] = (row, at)
    for k in list(live):
        close(k, None)
    return sorted((k, d, due, f, s, t) for k, d, due, f, s, t in out)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replica_history_equals_sequential_versions(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = plans.cdc_replica_history(spark, sf001).collect()
    actual = sorted((r.requestid, r.details, r.duedate, r.fulfilled, (r.valid_from_lsn, r.valid_from_pos),
                     None if r.valid_to_lsn is None else (r.valid_to_lsn, r.valid_to_pos)) for r in got)
    expected = _sequential_versions(_log_rows(sf001))
    assert actual == expected
    current = sorted((r.requestid, r.details, r.duedate, r.fulfilled) for r in got if r.is_current)
    rep, _ = sequential_replay(_log_rows(sf001))
    assert current == _expected_rows(rep)
