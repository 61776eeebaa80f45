import datetime as dt

import duckdb
import pytest
from pyspark.sql import Row

from strata.operators import history as hist
from strata.plans import catalog, rentals
from strata.plans import cdc as cdc_plans
from strata.plans.renters import customer_history, insert_renters, stamp_renters
from tests.oracle import assert_same_rows
from tests.sequential_replay import lsn_num


def test_catalog_answers_match_reports(spark, sf001):
    assert_same_rows(catalog.sql_catalog_registration(spark, sf001), sf001, catalog.AVAILABLE_BY_STORE_CHECK_SQL)
    via_sql = {r.customer_id for r in spark.sql(
        "SELECT customer_id FROM rewards_report(3, 15.00, DATE'2025-04-15')").collect()}
    via_df = {r.customer_id for r in rentals.rewards_report(spark, sf001).collect()}
    assert via_sql == via_df
    stock = {r.inventory_id: r.s for r in spark.sql(
        "SELECT inventory_id, inventory_in_stock(inventory_id) AS s FROM inventory").collect()}
    assert stock == {r.inventory_id: r.in_stock for r in rentals.inventory_in_stock(spark, sf001).collect()}
    held = {r.inventory_id: r.c for r in spark.sql(
        "SELECT inventory_id, inventory_held_by_customer(inventory_id) AS c FROM inventory").collect()}
    assert held == {r.inventory_id: r.customer_id for r in rentals.inventory_held_by_customer(spark, sf001).collect()}
    out = {r.inventory_id for r in spark.sql("SELECT * FROM film_not_in_stock(NULL, NULL)").collect()}
    assert out == {r.inventory_id for r in rentals.film_not_in_stock(spark, sf001).collect()}
    one = {r.inventory_id for r in spark.sql("SELECT * FROM film_in_stock(1, 2)").collect()}
    assert one == {r.inventory_id for r in rentals.film_in_stock(spark, sf001, film_id=1, store_id=2).collect()}
    assert spark.sql("SELECT month_end(TIMESTAMP'2024-02-10 12:00:00') AS d").first().d.day == 29
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM rewards_report(0, 15.00, DATE'2025-04-15')").collect()


def test_insert_defaults_keep_explicit_nulls(spark):
    batch = spark.createDataFrame([Row(customer_id=1, store_id=1, first_name="A", last_name="B", email=None,
                                       address_id=5, active=None)],
                                  "customer_id long, store_id int, first_name string, last_name string, "
                                  "email string, address_id long, active int")
    row = insert_renters(batch, "2026-01-01 00:00:00").first()
    assert row.activebool is True and row.create_date == dt.date(2026, 1, 1)
    assert row.last_update == dt.datetime(2026, 1, 1) and row.email is None and row.active is None


def _renter(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, store_id int, first_name string, last_name string, "
                                       "email string, address_id long, activebool boolean, create_date date, "
                                       "last_update timestamp, active int")


def test_stamped_upsert_and_type2_history(spark):
    old = dt.datetime(2020, 1, 1)
    base = _renter(spark, [(1, 1, "A", "B", None, 1, True, dt.date(2020, 1, 1), old, 1),
                           (2, 1, "C", "D", None, 2, True, dt.date(2020, 1, 1), old, 1)])
    change = _renter(spark, [(2, 1, "C", "E", None, 2, True, dt.date(2020, 1, 1), old, 0),
                             (3, 1, "F", "G", None, 3, True, dt.date(2020, 1, 1), old, 1)])
    now = "2026-01-01 00:00:00"
    after = {r.customer_id: r for r in stamp_renters(base, change, now).collect()}
    assert after[1].last_update == old and after[2].last_update == dt.datetime(2026, 1, 1)
    assert after[2].last_name == "E" and 3 in after
    history = customer_history([("2025-01-01 00:00:00", base), (now, stamp_renters(base, change, now))])
    versions = sorted((r.customer_id, r.name, r.active, r.is_current) for r in history.collect())
    assert versions == [(1, "A B", True, True), (2, "C D", True, False), (2, "C E", False, True),
                        (3, "F G", True, True)]
    unchanged = hist.scd2_merge(history, history.where("is_current").select("customer_id", "name", "active"),
                                "customer_id", ["name", "active"], "2027-01-01 00:00:00")
    assert sorted(map(tuple, unchanged.collect())) == sorted(map(tuple, history.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_note_cascade_follows_moves_in_order(spark, request, folder):
    check_note_cascade(spark, request.getfixturevalue(folder))


def test_note_cascade_over_changed_notes(spark, tmp_path):
    """A log made up for this test: notes that are updated, moved and deleted between request changes."""
    import json
    import random
    rng = random.Random(4)

    def change(table, key):
        kind = rng.choice(["insert", "update", "update", "delete"])
        values = {key: rng.randint(1, 6)}
        if table == "itnotes":
            values |= {"requestid": rng.randint(1, 6), "body": "x"}
        if kind == "update":
            values = {c: v for c, v in values.items() if rng.random() < 0.5}
        made = {"kind": kind, "schema": "public", "table": table}
        if kind != "delete":
            made |= {"columnnames": list(values), "columntypes": ["text"] * len(values), "columnvalues": list(values.values())}
        if kind != "insert":
            made["oldkeys"] = {"keynames": [key], "keytypes": ["bigint"], "keyvalues": [rng.randint(1, 6)]}
        return made

    log = [(f"{n // 40}/{n % 40 * 16:X}", n, json.dumps({"change": [
        change(*rng.choice([("itrequests", "requestid"), ("itnotes", "noteid")])) for _ in range(3)]})) for n in range(120)]
    spark.createDataFrame(log, "lsn string, xid long, data string").coalesce(1).write.parquet(f"{tmp_path}/change_log.parquet")
    moved, blocked = check_note_cascade(spark, str(tmp_path), "/*.parquet")
    assert moved and blocked


def check_note_cascade(spark, sf001, files=""):
    got = cdc_plans.cdc_cascade_note_keys(spark, sf001).collect()
    rows = duckdb.connect().execute(f"SELECT lsn, data FROM '{sf001}/change_log.parquet{files}'").fetchall()
    import json
    # Brute force: apply request changes one at a time and carry moves to notes as they happen.
    seen, txs = set(), []
    for lsn, data in rows:
        if lsn not in seen:
            seen.add(lsn)
            txs.append((lsn_num(lsn), json.loads(data)))
    txs.sort(key=lambda t: t[0])
    live, notes, moved, blocked = set(), {}, [], []
    for num, tx in txs:
        for pos, ch in enumerate(tx.get("change") or []):
            kind, table = ch.get("kind"), ch.get("table")
            vals = dict(zip(ch.get("columnnames") or [], ch.get("columnvalues") or []))
            old = ((ch.get("oldkeys") or {}).get("keyvalues") or [None])[0]
            if table == "itnotes" and kind == "insert" and vals.get("noteid") not in notes:
                notes[vals["noteid"]] = (vals["noteid"], vals.get("requestid"))
            elif table == "itnotes" and kind == "delete":
                notes.pop(old, None)
            elif table == "itnotes" and kind == "update" and old in notes:
                new = vals.get("noteid", old)
                if new == old or new not in notes:
                    held = notes.pop(old)
                    notes[new] = (new, vals["requestid"]) if "requestid" in vals else held
            if table != "itrequests":
                continue
            if kind == "insert" and vals.get("requestid") is not None and vals["requestid"] not in live:
                live.add(vals["requestid"])
            elif kind == "delete" and old in live:
                live.discard(old)
                blocked += [(num, pos, n, old) for n, k in notes.values() if k == old]
            elif kind == "update" and old in live:
                new = vals.get("requestid", old)
                if new is not None and new != old and new not in live:
                    live.discard(old)
                    live.add(new)
                    for note, (n, k) in list(notes.items()):
                        if k == old:
                            notes[note] = (n, new)
                            moved.append((num, pos, n, old, new))
    assert sorted((r.lsn_num, r.pos, r.noteid, r.requestid, r.new_requestid) for r in got
                  if r.event == "moved") == sorted(moved)
    assert sorted((r.lsn_num, r.pos, r.noteid, r.requestid) for r in got
                  if r.event == "blocked_delete") == sorted(blocked)
    return moved, blocked
