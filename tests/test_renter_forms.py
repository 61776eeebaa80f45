"""Customer forms applied in bulk, against the same forms applied one at a time."""

import datetime as dt

import pytest

from strata.plans import renters
from strata.sources.tables import Tables


def one_at_a_time(renter, forms):
    """The table after all forms, the accounts opened, and every state of a customer in turn."""
    table = {r.customer_id: r.asDict() for r in renter}
    states = {k: [(dt.datetime.combine(r["create_date"], dt.time()) if r["create_date"] else None, dict(r))]
              for k, r in table.items()}
    opened = {}
    for form in sorted(forms, key=lambda f: f.change_id):
        sent = {c: form[c] for c in form.sent or []}
        key = form.customer_id
        if key in table:
            table[key] |= sent | {"last_update": form.received_at}
        elif key is not None and all(c in sent for c in ("store_id", "first_name", "last_name", "address_id")):
            defaults = {"email": None, "activebool": True, "create_date": form.received_at.date(),
                        "last_update": form.received_at, "active": None}
            table[key] = {"customer_id": key} | defaults | sent
            opened[key] = dict(table[key])
        else:
            continue
        states.setdefault(key, []).append((form.received_at, dict(table[key])))
    return table, opened, states


def versions(states):
    for key, seen in states.items():
        kept = []
        for i, (at, row) in enumerate(seen):
            if i + 1 < len(seen) and at is not None and seen[i + 1][0] == at:
                continue
            first, last, active = row["first_name"], row["last_name"], row["active"]
            state = (None if first is None or last is None else f"{first} {last}",
                     None if active is None else active != 0)
            if not kept or kept[-1][1] != state:
                kept.append((at, state))
        for i, (at, state) in enumerate(kept):
            yield (key, *state, at, kept[i + 1][0] if i + 1 < len(kept) else None, i + 1 == len(kept))


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=str)


def check(renter, forms):
    table, opened, states = one_at_a_time(renter.collect(), forms.collect())
    in_order = lambda rows: by_text([r[c] for c in renters.RENTER_COLUMNS] for r in rows)
    assert by_text(renters.opened_renters(renter, forms).collect()) == in_order(opened.values())
    assert by_text(renters.apply_forms(renter, forms).collect()) == in_order(table.values())
    assert by_text(renters.customer_versions(renter, forms).collect()) == by_text(versions(states))
    return opened


def test_all_forms(spark, sf001):
    t = Tables(spark, sf001)
    assert check(t.renter, t.renter_change)


def test_odd_forms(spark, sf001):
    """Made-up forms: NULL sent on purpose, two at one moment, unknown customers, no id, a late opening."""
    t = Tables(spark, sf001)
    at = dt.datetime(2026, 1, 1, 8)
    whole = ["store_id", "first_name", "last_name", "address_id"]

    def form(change, key, sent, minutes=0, first=None, last=None, active=None):
        return (change, 1, at + dt.timedelta(minutes=minutes), key, sent, 1, first, last, None, 5, None, None, None, active)

    forms = spark.createDataFrame([
        form(1, 10, ["first_name"], first="NEW"), form(2, 10, ["first_name"]), form(3, 10, ["active"], 5, active=0),
        form(4, -1, ["email"], 6), form(5, -1, whole + ["activebool"], 7, "A", "B"),
        form(6, -1, ["last_name"], 8, last="C"), form(7, -1, ["last_name"], 9, last="C"),
        form(8, -2, ["email"], 9), form(9, None, whole, 9, "X", "Y"), form(10, 11, None, 10)], t.renter_change.schema)
    opened = check(t.renter, forms)
    assert list(opened) == [-1] and opened[-1]["activebool"] is None
    assert check(t.renter, forms.limit(0)) == {}


@pytest.mark.parametrize("job", [renters.insert_with_defaults, renters.stamp_updated_rows, renters.dim_customers_history])
def test_jobs_take_repeated_rows(spark, odd, job):
    assert job(spark, odd).count() > 0
