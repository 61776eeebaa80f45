"""Maintenance of the customer (renter) table and its history.

Declared defaults of the customer table, applied to insert batches that omit
the column: ``activebool`` true, ``create_date`` the load date and
``last_update`` the load time. A column the batch carries keeps its values,
explicit NULLs included.

Changes arrive as forms (``renter_change``): ``sent`` lists the columns a form holds,
so an omitted column can be told from one sent as NULL. The first form of a customer
who is not on file opens the account if it holds every column that has no default;
later forms change it. Forms for customers who are neither on file nor opened this way
change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import full_name, int_flag
from strata.operators import history as ops
from strata.operators.rentals import dim_customers
from strata.sources.tables import Tables

RENTER_COLUMNS = ("customer_id", "store_id", "first_name", "last_name", "email", "address_id", "activebool",
                  "create_date", "last_update", "active")


def renter_defaults(now) -> dict:
    """The declared defaults of the customer table at load time ``now``."""
    ts = (now if isinstance(now, Column) else F.lit(now)).cast("timestamp")
    return {"activebool": F.lit(True), "create_date": F.to_date(ts), "last_update": ts,
            "email": F.lit(None).cast("string"), "active": F.lit(None).cast("int")}


def insert_renters(batch: DataFrame, now) -> DataFrame:
    """An insert batch completed with the declared defaults, in table column order."""
    return ops.with_defaults(batch, renter_defaults(now)).select(*RENTER_COLUMNS)


def stamp_renters(target: DataFrame, changed: DataFrame, now) -> DataFrame:
    """Upsert changed renter rows by ``customer_id``; each gets ``last_update = now``."""
    return ops.stamp_updates(target, changed.select(*RENTER_COLUMNS), ["customer_id"], now).select(*RENTER_COLUMNS)


CUSTOMER_TRACKED = ["name", "active"]


def customer_history(snapshots: list[tuple[object, DataFrame]]) -> DataFrame:
    """Type-2 customer dimension from renter snapshots ``[(as_of, renter), ...]`` in
    time order: one version per change of name or active flag."""
    (first_at, first), rest = snapshots[0], snapshots[1:]
    history = ops.scd2_start(dim_customers(first), "customer_id", first_at)
    for as_of, snap in rest:
        history = ops.scd2_merge(history, dim_customers(snap), "customer_id", CUSTOMER_TRACKED, as_of)
    return history.select("customer_id", "name", "active", "valid_from", "valid_to", "is_current")


# Columns that a form must hold to open an account: they have no default.
REQUIRED = ("store_id", "first_name", "last_name", "address_id")
CHANGEABLE = tuple(c for c in RENTER_COLUMNS if c not in ("customer_id", "last_update"))


def _holds(name: str) -> Column:
    return F.array_contains("sent", name)


def opening_forms(renter: DataFrame, forms: DataFrame) -> DataFrame:
    """``customer_id`` and ``change_id`` of the form that opens each new account."""
    complete = F.forall(F.array(*map(F.lit, REQUIRED)), lambda c: F.array_contains("sent", c))
    return (forms.where(complete).join(renter.select("customer_id"), "customer_id", "left_anti")
            .groupBy("customer_id").agg(F.min("change_id").alias("change_id")))


def opened_renters(renter: DataFrame, forms: DataFrame) -> DataFrame:
    """The new accounts as inserted: omitted columns get their defaults at the time the form came."""
    defaults = renter_defaults(F.col("received_at"))
    rows = forms.join(opening_forms(renter, forms), ["customer_id", "change_id"], "left_semi").dropDuplicates(["change_id"])
    return rows.select("customer_id", *[
        F.when(_holds(c), F.col(c)).otherwise(defaults.get(c, F.lit(None))).alias(c) for c in RENTER_COLUMNS[1:]])


def changing_forms(renter: DataFrame, forms: DataFrame) -> DataFrame:
    """The forms that change an account: all but the one that opened it and those before."""
    opened = opening_forms(renter, forms).withColumnRenamed("change_id", "opened_by")
    return (forms.where("customer_id is not null").join(opened, "customer_id", "left")
            .where("opened_by is null or change_id > opened_by").drop("opened_by"))


def apply_forms(renter: DataFrame, forms: DataFrame) -> DataFrame:
    """The customer table after all forms, in the order of their ids.

    Each column takes the value last sent for it, NULL included. ``last_update`` becomes the
    time of the customer's last form, also where that form repeats the present values.
    """
    target = renter.select(*RENTER_COLUMNS).unionByName(opened_renters(renter, forms))
    latest = changing_forms(renter, forms).groupBy("customer_id").agg(
        F.max_by("received_at", "change_id").alias("changed_at"),
        *[F.max(F.when(_holds(c), F.struct("change_id", c))).alias(f"new_{c}") for c in CHANGEABLE])
    values = {c: F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}")[c]).otherwise(F.col(c)) for c in CHANGEABLE}
    return (target.join(latest, "customer_id", "left")
            .withColumns(values | {"last_update": F.coalesce("changed_at", "last_update")}).select(*RENTER_COLUMNS))


def customer_versions(renter: DataFrame, forms: DataFrame) -> DataFrame:
    """Type-2 customer dimension: one row for each time a customer's name and active flag held.

    The first version starts when the account was created, or when its opening form came.
    Of several forms at one moment, only the state after the last counts.
    """
    opened_at = forms.join(opening_forms(renter, forms), ["customer_id", "change_id"], "left_semi").groupBy(
        "customer_id").agg(F.min("received_at").alias("at"))
    tracked = ("first_name", "last_name", "active")
    first = renter.withColumn("at", F.col("create_date").cast("timestamp")).unionByName(
        opened_renters(renter, forms).join(opened_at, "customer_id"), allowMissingColumns=True)
    states = first.select("customer_id", "at", F.lit(-1).cast("long").alias("change_id"),
                          *[F.struct(c).alias(c) for c in tracked])
    changes = changing_forms(renter, forms).join(first.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", F.col("received_at").alias("at"), "change_id",
        *[F.when(_holds(c), F.struct(c)).alias(c) for c in tracked])
    in_order = Window.partitionBy("customer_id").orderBy("change_id")
    known = states.unionByName(changes).select(
        "customer_id", "at", "change_id", F.lead("at").over(in_order).alias("next"),
        *[F.last(c, ignorenulls=True).over(in_order)[c].alias(c) for c in tracked])
    versions = known.where("next is null or at is null or next != at").select(
        "customer_id", "change_id", F.col("at").alias("valid_from"),
        full_name("first_name", "last_name").alias("name"), int_flag("active").alias("active"))
    state = F.struct("name", "active")
    return (versions.withColumn("before", F.lag(state).over(in_order))
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .withColumn("is_current", F.lead("change_id").over(in_order).isNull())
            .select("customer_id", "name", "active", "valid_from", "valid_to", "is_current"))


def insert_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Accounts opened by the forms, omitted columns filled with their defaults."""
    t = Tables(spark, base)
    return opened_renters(t.renter, t.renter_change)


def stamp_updated_rows(spark: SparkSession, base: str) -> DataFrame:
    """The customer table after all forms, changed rows stamped with the time of the change."""
    t = Tables(spark, base)
    return apply_forms(t.renter, t.renter_change)


def dim_customers_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer's name and active flag."""
    t = Tables(spark, base)
    return customer_versions(t.renter, t.renter_change)
