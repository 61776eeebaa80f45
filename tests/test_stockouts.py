"""Periods without stock, compared with SQL and with a count minute by minute."""

import datetime as dt
import random

from strata.operators.rentals import stockouts
from strata.plans import rentals as plans
from tests.oracle import assert_same_rows

START = dt.datetime(2025, 1, 31, 23, 30)


def test_stockouts_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_rows(plans.film_store_stockouts(spark, base), base, plans.FILM_STORE_STOCKOUTS_SQL)


def test_stockouts_equal_a_count_of_every_minute(spark):
    pick, minutes = random.Random(4), 60
    at = lambda m: None if m is None else START + dt.timedelta(minutes=m)
    copies = [(i, i % 4, i % 2) for i in range(14)]
    rentals = [(pick.randint(0, 15), a, pick.choice([None, *[a + pick.randint(-2, 25) for _ in range(9)]]))
               for a in (pick.randint(0, minutes - 1) for _ in range(160))]
    out = {i: set() for i, *_ in copies}
    for copy, a, b in rentals:
        if copy in out:
            out[copy].update(range(a, minutes + 40 if b is None else b))
    expected = set()
    for shelf in {c[1:] for c in copies}:
        empty = set.intersection(*[out[i] for i, *s in copies if tuple(s) == shelf])
        for a in empty:
            if a - 1 not in empty:
                end = next(m for m in range(a, minutes + 41) if m not in empty)
                expected.add((*shelf, at(a), at(end) if end < minutes + 40 else None))
    inventory = spark.createDataFrame(copies, "inventory_id long, film_id long, store_id int")
    rental = spark.createDataFrame([(c, at(a), at(b)) for c, a, b in rentals],
                                   "inventory_id long, rental_date timestamp, return_date timestamp")
    found = stockouts(inventory, rental)
    found = found.select("film_id", "store_id", *[found[c].cast("timestamp_ntz") for c in ("out_from", "out_to")]).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 5
    assert stockouts(inventory, rental.limit(0)).count() == stockouts(inventory.limit(0), rental).count() == 0
