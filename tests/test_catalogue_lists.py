"""The catalogue lists over small tables made up for these tests, row by row."""

from decimal import Decimal

import pytest

from strata.operators import rentals as ops


@pytest.fixture(scope="module")
def t(spark):
    def table(schema, *rows):
        return spark.createDataFrame(rows, schema)

    return {
        "film": table("film_id long, title string, description string, rental_rate decimal(4,2), length smallint, "
                      "rating string", (1, "UP", "Balloons", Decimal("0.99"), 90, "PG"),
                      (2, "LOW", None, Decimal("2.99"), None, None), (3, "NO GENRE", "x", Decimal("1.00"), 5, "G"),
                      (4, "NO CAST", "y", Decimal("1.00"), 5, "G")),
        "category": table("category_id int, name string", (1, "Drama"), (2, "Comedy")),
        "film_category": table("film_id long, category_id int", (1, 1), (1, 2), (2, 1), (4, 1)),
        "actor": table("actor_id long, first_name string, last_name string", (1, "ADA", "STONE"), (2, "bo", "LEE"),
                       (3, None, "SOLO"), (4, "IDLE", "ONE")),
        "film_actor": table("actor_id long, film_id long", (2, 1), (1, 1), (3, 1), (1, 2), (1, 3), (3, 3)),
        "address": table("address_id long, address string, postal_code string, phone string, city_id long",
                         (1, "1 Elm", "123", "", 7), (2, "2 Oak", None, "55", 8)),
        "city": table("city_id long, city string, country string", (7, "Ulm", "Nordia"), (8, "Ayr", "Sudia")),
        "renter": table("customer_id long, first_name string, last_name string, address_id long, activebool boolean, "
                        "store_id int", (1, "A", "B", 1, True, 1), (2, None, "C", 2, False, 2), (3, "D", "E", 9, True, 1)),
        "staff": table("staff_id int, first_name string, last_name string, address_id long, store_id int",
                       (1, "Max", "Day", 2, 1), (2, "Eve", "Fox", 1, 2), (3, "Far", "Away", 9, 2)),
        "store": table("store_id int, manager_staff_id int, address_id long", (1, 1, 1), (2, 2, 2)),
        "inventory": table("inventory_id long, store_id int", (1, 1), (2, 1), (3, 2)),
        "rental": table("rental_id long, inventory_id long", (1, 1), (2, 2), (3, 3)),
        "payment": table("rental_id long, amount decimal(5,2)", (1, Decimal("1.50")), (2, Decimal("2.00")),
                         (3, Decimal("4.25")), (3, Decimal("-1.00")), (99, Decimal("9.00"))),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _films(t, **how):
    return rows(ops.film_list(t["film"], t["film_category"], t["category"], t["film_actor"], t["actor"], **how))


def test_film_list(t):
    # A name with a missing part is skipped; films without a category or a cast are left out.
    assert _films(t) == [
        (1, "UP", "Balloons", "Comedy", Decimal("0.99"), 90, "PG", "ADA STONE, bo LEE"),
        (1, "UP", "Balloons", "Drama", Decimal("0.99"), 90, "PG", "ADA STONE, bo LEE"),
        (2, "LOW", None, "Drama", Decimal("2.99"), None, None, "ADA STONE")]


def test_film_list_capitalized(t):
    assert [r[-1] for r in _films(t, capitalized=True)] == ["AdaStone, BoLee", "AdaStone, BoLee", "AdaStone"]


def test_actor_info(t):
    got = rows(ops.actor_info(t["actor"], t["film_actor"], t["film"], t["film_category"], t["category"]))
    assert got == [(1, "ADA", "STONE", "Comedy: UP, Drama: LOW, UP"), (2, "bo", "LEE", "Comedy: UP, Drama: UP"),
                   (3, None, "SOLO", "Comedy: UP, Drama: UP"), (4, "IDLE", "ONE", None)]


def test_customer_list(t):
    df = ops.customer_list(t["renter"], t["address"], t["city"])
    assert df.columns == ["id", "name", "address", "zip code", "phone", "city", "country", "notes", "sid"]
    assert rows(df) == [(1, "A B", "1 Elm", "123", "", "Ulm", "Nordia", "active", 1),
                        (2, None, "2 Oak", None, "55", "Ayr", "Sudia", "", 2)]


def test_staff_list(t):
    df = ops.staff_list(t["staff"], t["address"], t["city"])
    assert df.columns == ["id", "name", "address", "zip code", "phone", "city", "country", "sid"]
    assert rows(df) == [(1, "Max Day", "2 Oak", None, "55", "Ayr", "Sudia", 1),
                        (2, "Eve Fox", "1 Elm", "123", "", "Ulm", "Nordia", 2)]


def test_sales_by_store(t):
    df = ops.sales_by_store(*(t[n] for n in ("payment", "rental", "inventory", "store", "address", "city", "staff")))
    assert [tuple(r) for r in df.collect()] == [("Ulm,Nordia", "Max Day", Decimal("3.50")),
                                                ("Ayr,Sudia", "Eve Fox", Decimal("3.25"))]
