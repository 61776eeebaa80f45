import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from strata.operators import rules as ops
from strata.plans import rules as plans
from tests.oracle import assert_same_rows

REPORTS = [
    (plans.primary_key_violations, plans.PRIMARY_KEY_VIOLATIONS_SQL),
    (plans.foreign_key_violations, plans.FOREIGN_KEY_VIOLATIONS_SQL),
    (plans.domain_violations, plans.DOMAIN_VIOLATIONS_SQL),
]
IDS = [r[0].__name__ for r in REPORTS]


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_checks_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", REPORTS, ids=IDS)
def test_checks_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_planted_violations_are_found_exactly(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (None, 12), (None, 13), (2, None)],
                               "a long, b long")
    got = {(r.key_text, r.copies) for r in ops.duplicate_keys(df, ["a", "b"], "t").collect()}
    assert got == {(None, 3), ("1|10", 2)}
    parent = spark.createDataFrame([(1,), (3,)], "id long")
    orphans = ops.orphan_rows(df, "a", parent, "id", "t").collect()
    assert [(r.missing_value, r.rows) for r in orphans] == [(2, 1)]
    films = spark.createDataFrame([Row(film_id=1, rating="pg", release_year=1800),
                                   Row(film_id=2, rating=None, release_year=None),
                                   Row(film_id=3, rating="NC-17", release_year=2155)])
    bad = ops.domain_violations(films, "film_id", {
        "year_range": ~F.col("release_year").between(1901, 2155),
        "rating_enum": ~F.col("rating").isin("G", "PG", "PG-13", "R", "NC-17")}, "film").collect()
    assert [(r.row_id, r.rules) for r in bad] == [(1, ["rating_enum", "year_range"])]


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, None)], "customer_id long, email string")
    out = ops.with_defaults(batch, {"email": F.lit("x"), "activebool": F.lit(True)}).collect()
    assert out == [Row(customer_id=1, email=None, activebool=True)]


def test_cascade_and_blocked_deletes(spark):
    notes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "requestid long, note string")
    moves = spark.createDataFrame([(1, 9)], "old_key long, new_key long")
    moved = sorted(map(tuple, ops.cascade_keys(notes, moves, "requestid").collect()))
    assert moved == [(2, "b"), (3, "c"), (9, "a")]
    deletes = spark.createDataFrame([(2,), (7,)], "key long")
    assert [r.key for r in ops.blocked_deletes(notes, deletes, "requestid").collect()] == [2]


def test_conform_types_sets_bad_values_aside(spark):
    from strata.functions.columns import conform_types
    df = spark.createDataFrame([("1", "2024-01-02", "3.50"), ("0", "not a date", "x"), (None, None, None)],
                               "active string, due string, price string")
    got = conform_types(df, {"active": "int", "due": "date", "price": "decimal(5,2)"}).collect()
    assert got[0].conform_errors == [] and str(got[0].price) == "3.50"
    assert got[1].conform_errors == ["due", "price"] and got[1].due is None
    assert got[2].conform_errors == []


def test_sort_and_union_helpers(spark):
    from strata.sources.layers import sort_report, union_parts
    a = spark.createDataFrame([("x", 2.0)], "branch string, avg_deliverytime double")
    b = spark.createDataFrame([("y", 5)], "branch string, deliveries_count long")
    both = union_parts(a, b, a)
    assert both.count() == 3 and set(both.columns) == {"branch", "avg_deliverytime", "deliveries_count"}
    rows = sort_report(both, ["branch"], [False]).collect()
    assert [r.branch for r in rows] == ["y", "x", "x"]


def test_keys_are_dealt_out_before_they_are_counted(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 1)], "a long, b long")
    found = ops.duplicate_keys(df, ["a", "b"], "t")
    assert sorted(map(tuple, found.collect()), key=str) == [("t", "1|1", 2), ("t", None, 1)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
