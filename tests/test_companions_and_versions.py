"""Alarms that announce others, films rented together, and sales with customer versions."""

import pytest
from pyspark.sql import functions as F

from strata.plans import alarms, rentals, star_versions
from strata.sources.tables import Tables
from strata.sources.versioned import VersionedStore
from strata.sources.workspace import fresh_workspace
from tests.oracle import assert_same_rows

REPORTS = [
    (alarms.alarm_follow_ups, alarms.ALARM_FOLLOW_UPS_SQL),
    (rentals.film_also_rented, rentals.FILM_ALSO_RENTED_SQL),
    (star_versions.star_versioned_load, star_versions.STAR_VERSIONED_LOAD_SQL),
]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_match_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same_rows(job(spark, base), base, sql)
    assert job(spark, sf001).count() > 0


def test_mean_lift_is_one(spark, sf001):
    found = alarms.alarm_follow_ups(spark, sf001)
    total = alarms.alarm_decoded(spark, sf001).count()
    means = found.groupBy("follower").agg((F.sum(F.col("lift") * F.col("alarms")) / total).alias("mean"))
    assert means.where("abs(mean - 1) > 1e-9").count() == 0


def test_customers_of_many_films_are_paired_in_parts(spark, sf001):
    t = Tables(spark, sf001)
    whole = rentals.ops.films_rented_together(t.rental, t.inventory)
    parts = rentals.ops.films_rented_together(t.rental, t.inventory, films_at_once=3)
    assert sorted(whole.collect()) == sorted(parts.collect())


RENTER = "customer_id long, store_id int, first_name string, last_name string, address_id long, active int"
FORM = ("change_id long, received_at timestamp, customer_id long, sent array<string>, store_id long, first_name string, "
        "last_name string, address_id long, activebool boolean, create_date date, active int")
OPENING = ["store_id", "first_name", "last_name", "address_id"]


def test_customer_versions(spark):
    at = [F.lit(f"2025-01-0{d} 00:00:00").cast("timestamp") for d in range(1, 8)]
    renter = spark.createDataFrame([(1, 1, "ANN", "LEE", 5, 1)], RENTER)
    rows = [  # invented forms: day, customer, columns sent, first name, active
        (2, 1, ["active"], None, 2),             # 1 and 2 both mean active
        (3, 1, ["first_name"], None, None),      # blanks a name
        (3, 1, ["first_name"], "ANNA", None),
        (3, 1, ["active"], None, None),          # the same moment, another version
        (4, 2, ["first_name"], "BO", None),      # not known yet
        (5, 2, OPENING, "BO", 1),                # active is not sent
        (6, 2, ["first_name"], "BO", None),
    ]
    forms = spark.createDataFrame([(i, None, c, sent, 1, first, "LEE", 5, True, None, active)
                                   for i, (_, c, sent, first, active) in enumerate(rows)], FORM)
    days = F.array(*[at[r[0]] for r in rows])
    judged = star_versions.judged_forms(renter, forms.withColumn("received_at", F.get(days, F.col("change_id").cast("int"))))
    aside = {r.change_id: r.reason for r in judged.where("reason is not null").collect()}
    assert aside == {1: "missing_value", 4: "unknown_customer"}
    versions = star_versions.numbered_versions(renter, judged).orderBy("customer_id", "version").collect()
    day = lambda t: t and t.day
    assert [(r.customer_id, r.version, r.name, r.active, day(r.valid_from), day(r.valid_to)) for r in versions] == [
        (1, 1, "ANN LEE", True, None, 4), (1, 2, "ANNA LEE", True, 4, 4), (1, 3, "ANNA LEE", None, 4, None),
        (2, 1, "BO LEE", None, None, None)]


def test_repeated_load_changes_nothing(spark, odd):
    store = VersionedStore(spark, fresh_workspace(spark, "versions-twice"))
    t = Tables(spark, odd)
    seen = []
    for _ in range(2):
        star_versions.load_versioned_star(t, store)
        seen.append({name: sorted(map(str, store.read(name).collect()))
                     for name in ("dim_customers", "dim_films", "fact_sales", "forms_set_aside")})
    assert seen[0] == seen[1] and all(seen[0].values())


def test_customers_of_nearly_all_films_count_without_being_paired(spark):
    held = {c: {f for f in range(40) if (f * 7 + c * 3) % 10 < (9 if c < 3 else 2)} for c in range(12)}
    rental = spark.createDataFrame([(c, f) for c, films in held.items() for f in films], "customer_id long, inventory_id long")
    inventory = spark.createDataFrame([(f, f) for f in range(40)], "inventory_id long, film_id long")
    by = {f: {c for c in held if f in held[c]} for f in range(40)}
    expected = set()
    for f in by:
        alike = sorted((-len(by[f] & by[g]) / len(by[f] | by[g]), g) for g in by if g != f and len(by[f] & by[g]) >= 2)
        expected |= {(f, i + 1, g, len(by[f] & by[g])) for i, (_, g) in enumerate(alike[:5])}
    found = rentals.ops.films_rented_together(rental, inventory, films_at_once=10)
    assert {tuple(r)[:4] for r in found.collect()} == expected
    films = spark.createDataFrame([(f, 3, 7) for f in range(40)], "film_id long, n int, mask int")
    assert rentals.ops.alike_by_mask(films, 5, 2).count() <= 40 * 6  # not every film with every other
