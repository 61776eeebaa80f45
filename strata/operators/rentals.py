"""Film-rental database: star-schema pieces, stock, balances and revenue reports.

Tables: ``film``, ``category``, ``film_category``, ``inventory``, ``renter``
(customers), ``rental`` and ``payment``. Money stays decimal end to end.

Scale notes. ``payment`` and ``rental`` are the large tables and one customer may
hold a large share of both. Revenue reports therefore aggregate right after the
one large join (payment to rental on ``rental_id``), so every later join works on
inventory-, film- or category-sized rows. Lookups of film and category labels are
left to the optimizer, which broadcasts them only while their measured size is
under the broadcast threshold and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import cut_lineage, shared_root
from strata.functions.columns import (date_of, full_name, group_concat, int_flag,
                                      month_start, overdue_days, utc_time, whole_days_between)
from strata.operators.keyed_scan import first_after, running_sum


# ---------------------------------------------------------------- star schema

def dim_customers(renter: DataFrame) -> DataFrame:
    """Customer dimension: id, ``first last`` exactly as stored, and the integer
    ``active`` column read as a boolean (``activebool`` plays no part)."""
    return renter.select("customer_id", full_name("first_name", "last_name").alias("name"),
                         int_flag("active").alias("active"))


def dim_films(film: DataFrame) -> DataFrame:
    """Film dimension: id, title and release year (NULL stays NULL)."""
    return film.select("film_id", "title", "release_year")


FACT_COLUMNS = ("sales_id", "sale_date", "customer_id", "amount", "film_id")


def sales_rows(payment: DataFrame, renter: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments that join a renter (by the payment's customer), a rental and an
    inventory row, with the inventory's film. Repeated payment ids stay."""
    return (payment.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
            .join(renter.select("customer_id"), "customer_id", "left_semi")
            .join(rental.select("rental_id", "inventory_id"), "rental_id", "inner")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner"))


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order`` (a window group limit, so tasks
    keep only their local best row per key before the shuffle)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_sales(payment: DataFrame, renter: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``sales_rows`` with one row per payment id: the one with the latest payment date."""
    return latest_per_key(sales_rows(payment, renter, rental, inventory), "payment_id",
                          [F.col("payment_date").desc(), F.col("customer_id"), F.col("film_id"),
                           F.col("amount"), F.col("rental_id")])


def as_fact(sales: DataFrame, *more: str) -> DataFrame:
    """The sales fact's columns, and those named in ``more``: amount as decimal(18,3), sale date in UTC."""
    return sales.select(F.col("payment_id").alias("sales_id"), date_of("payment_date").alias("sale_date"),
                        "customer_id", F.col("amount").cast("decimal(18,3)").alias("amount"), "film_id", *more)


def fact_sales(payment: DataFrame, renter: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales fact: one row per payment id."""
    return as_fact(latest_sales(payment, renter, rental, inventory))


def top_films_by_revenue(fact: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the largest summed fact amount, ties to the smaller id."""
    per_film = fact.groupBy("film_id").agg(F.sum("amount").cast("decimal(38,3)").alias("revenue"),
                                           F.count(F.lit(1)).alias("sales"))
    top = per_film.orderBy(F.col("revenue").desc(), F.col("film_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("film_id").asc())).cast("int"))
    titles = film.select("film_id", "title")
    return (ranked.join(F.broadcast(titles.join(top.select("film_id"), "film_id", "left_semi")), "film_id", "left")
            .select("rank", "film_id", "title", "revenue", "sales"))


# ---------------------------------------------------------------- stock

def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals not yet returned."""
    return rental.where(F.col("return_date").isNull())


def items_out(rental: DataFrame) -> DataFrame:
    """Distinct inventory ids with at least one open rental."""
    return open_rentals(rental).select("inventory_id").distinct()


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with ``in_stock``: false when any rental of it is open."""
    out = items_out(rental).withColumn("_out", F.lit(True))
    return (inventory.select("inventory_id").join(out, "inventory_id", "left")
            .select("inventory_id", F.col("_out").isNull().alias("in_stock")))


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with the customer of its open rental (latest rental date, then
    larger rental id), NULL when none is open."""
    holder = (open_rentals(rental).groupBy("inventory_id")
              .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")))
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


def _filter_inventory(inventory: DataFrame, film_id=None, store_id=None) -> DataFrame:
    if film_id is not None:
        inventory = inventory.where(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        inventory = inventory.where(F.col("store_id") == F.lit(store_id))
    return inventory


def film_in_stock(inventory: DataFrame, rental: DataFrame, film_id=None, store_id=None) -> DataFrame:
    """Copies with no open rental, optionally for one film and one store."""
    inv = _filter_inventory(inventory, film_id, store_id).select("inventory_id")
    return inv.join(open_rentals(rental).select("inventory_id"), "inventory_id", "left_anti")


def film_not_in_stock(inventory: DataFrame, rental: DataFrame, film_id=None, store_id=None) -> DataFrame:
    """Copies with at least one open rental (once each), optionally filtered."""
    inv = _filter_inventory(inventory, film_id, store_id).select("inventory_id")
    return inv.join(open_rentals(rental).select("inventory_id"), "inventory_id", "left_semi")


def available_copies(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film and store: copies, and copies with no open rental."""
    out = items_out(rental).withColumn("_out", F.lit(1))
    return (inventory.select("inventory_id", "film_id", "store_id").join(out, "inventory_id", "left")
            .groupBy("film_id", "store_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sum(F.when(F.col("_out").isNull(), 1).otherwise(0)).cast("bigint").alias("available")))


def level_changes(steps: DataFrame, key: str, full) -> DataFrame:
    """The moments at which ``key`` enters (``step`` 1) or leaves (-1) the state ``full``.

    ``steps`` holds changes of a level (``key``, ``at``, ``step``), and ``full`` says of a level whether the
    state holds. Changes at the same moment count as one, so a state that ends and starts again at once
    goes on. Histories are cut into months, so one with a large share of all rows is spread.
    """
    net = (steps.groupBy(key, "at").agg(F.sum("step").alias("step")).where("step <> 0")
           .withColumn("month", F.trunc("at", "month")))
    level = running_sum(net, key, "month", "at", "step", "level")
    now, before = full(F.col("level")), full(F.col("level") - F.col("step"))
    return level.where(now != before).select(key, "at", F.when(now, 1).otherwise(-1).alias("step"))


def stockouts(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """The periods in which a store had all its copies of a film out: ``film_id, store_id, out_from, out_to``.

    A copy is out from ``rental_date`` until ``return_date``, or for good without one; rentals of a copy may
    overlap. ``out_to`` is the first moment a copy is back, NULL if that never happens. Rentals
    that end when or before they start, and those of unknown copies, keep nothing out.
    """
    kept = rental.where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date")))
    ends = F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("step")))
    steps = kept.select("inventory_id", F.inline(ends)).where(F.col("at").isNotNull())
    copies = inventory.select("inventory_id", F.struct("film_id", "store_id").alias("shelf"))
    moves = level_changes(steps, "inventory_id", lambda rentals: rentals > 0).join(copies, "inventory_id")
    # The level is the number of copies in, so the state of an empty shelf is the same for all.
    start = F.lit("0001-01-01").cast("timestamp")
    owned = copies.groupBy("shelf").agg(F.count(F.lit(1)).alias("step")).select("shelf", start.alias("at"), "step")
    levels = owned.unionByName(moves.select("shelf", "at", (-F.col("step")).cast("bigint").alias("step")))
    empty = level_changes(levels, "shelf", lambda copies_in: copies_in == 0).where(F.col("at") > start)
    months = empty.withColumn("month", F.trunc("at", "month"))
    return (first_after(months, "shelf", "month", ["at"], F.col("at"), "out_to").where("step = 1")
            .select("shelf.film_id", "shelf.store_id", F.col("at").alias("out_from"), "out_to"))


# ---------------------------------------------------------------- payments over time

def payment_month(name: str = "payment_date") -> Column:
    """First day of the UTC calendar month of a payment."""
    return month_start(name).alias("month")


def with_customer_country(payment: DataFrame, renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """``payment`` with the ``country`` of its customer; NULL when customer, address or city is not on file."""
    homes = (renter.select("customer_id", "address_id").join(address.select("address_id", "city_id"), "address_id")
             .join(city.select("city_id", "country"), "city_id").select("customer_id", "country"))
    return payment.join(homes, "customer_id", "left")


def country_revenue(payment: DataFrame) -> DataFrame:
    """Payments, paying customers and revenue per ``country`` and month. Added up per customer first, so no set of customers is held."""
    each = payment.groupBy("country", payment_month(), "customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
    return each.groupBy("country", "month").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def cohort_retention(payment: DataFrame) -> DataFrame:
    """How many customers of each cohort pay again, and how much: ``cohort, months_since, cohort_size, customers, revenue``.

    A cohort is all customers whose first payment falls in the same month. Payments are added up per customer and month before
    anything else, so a customer with very many of them is no burden.
    """
    monthly = payment.groupBy("customer_id", payment_month()).agg(F.sum("amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    found = monthly.withColumn("cohort", first).groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    # All customers of a cohort pay in its first month. The window sees one row per cohort and month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return found.select("cohort", "months_since", size.alias("cohort_size"), "customers", "revenue")


def sales_audit(payment: DataFrame, renter: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """What became of every payment in the sales fact: ``month, outcome, payments, amount``.

    Outcomes are ``no_customer``, ``no_rental`` and ``no_copy`` for payments that point to no row, ``replaced`` for those with a
    later usable payment of the same id, and ``loaded``.
    """
    known = lambda table, key, flag: table.select(key).distinct().withColumn(flag, F.lit(True))
    linked = (payment.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
              .join(known(renter, "customer_id", "customer"), "customer_id", "left")
              .join(rental.select("rental_id", "inventory_id", F.lit(True).alias("rented")), "rental_id", "left")
              .join(known(inventory, "inventory_id", "copy"), "inventory_id", "left"))
    lost = (F.when(F.col("customer").isNull(), "no_customer").when(F.col("rented").isNull(), "no_rental")
            .when(F.col("copy").isNull(), "no_copy"))
    newest = F.max(F.when(F.col("lost").isNull(), F.col("payment_date"))).over(Window.partitionBy("payment_id"))
    outcome = F.coalesce("lost", F.when(F.col("payment_date") < F.col("newest"), "replaced").otherwise("loaded"))
    return (linked.withColumn("lost", lost).withColumn("newest", newest).groupBy(payment_month(), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("amount")))


# ---------------------------------------------------------------- categories and revenue

def film_categories(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Each film's category names, sorted and joined with ``', '`` (repeats kept)."""
    named = film_category.select("film_id", "category_id").join(
        category.select("category_id", F.col("name")), "category_id", "inner")
    return named.groupBy("film_id").agg(group_concat("name").alias("categories"))


def _paid_per_item(payment: DataFrame, rental: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Payment totals per inventory item (and ``extra`` keys): the one large join,
    aggregated immediately so later joins see item-sized rows."""
    extra = extra or []
    pay = payment.select("rental_id", "amount", *extra)
    keys = ["inventory_id"] + [c for c in pay.columns if c not in ("rental_id", "amount")]
    return (pay.join(rental.select("rental_id", "inventory_id"), "rental_id", "inner")
            .groupBy(*keys).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))


def _per_film(paid_items: DataFrame, inventory: DataFrame, film: DataFrame | None) -> DataFrame:
    keys = [c for c in paid_items.columns if c not in ("inventory_id", "amount", "payments")]
    per_film = (paid_items.join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
                .groupBy("film_id", *keys).agg(F.sum("amount").alias("amount"),
                                               F.sum("payments").alias("payments")))
    if film is not None:
        per_film = per_film.join(film.select("film_id"), "film_id", "left_semi")
    return per_film


def _with_category_names(per_film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    return (per_film.join(film_category.select("film_id", "category_id"), "film_id", "inner")
            .join(category.select("category_id", F.col("name").alias("category")), "category_id", "inner"))


def sales_by_film_category(payment, rental, inventory, film, film_category, category) -> DataFrame:
    """Total payments per category name, largest first; a film in two categories
    counts fully in both."""
    per_film = _per_film(_paid_per_item(payment, rental), inventory, film)
    return (_with_category_names(per_film, film_category, category)
            .groupBy("category").agg(F.sum("amount").cast("decimal(38,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").desc(), F.col("category").asc()))


def monthly_revenue_by_category(payment, rental, inventory, film_category, category) -> DataFrame:
    """Revenue and joined payment rows per UTC month and category name."""
    paid = _paid_per_item(payment, rental, [month_start("payment_date").alias("month")])
    per_film = _per_film(paid, inventory, None)
    return (_with_category_names(per_film, film_category, category)
            .groupBy("month", "category")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("revenue"),
                 F.sum("payments").cast("bigint").alias("payments")))


# ---------------------------------------------------------------- customers

def rental_overdue(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals held longer than the film allows, with the days over."""
    rows = (rental.where(F.col("return_date").isNotNull())
            .select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
            .join(film.select("film_id", "rental_duration"), "film_id", "inner"))
    over = (whole_days_between("rental_date", "return_date") - F.col("rental_duration")).cast("bigint")
    return (rows.select("rental_id", "customer_id", "film_id", over.alias("overdue_days"))
            .where(F.col("overdue_days") > 0))


def customer_balance(renter, rental, inventory, film, payment, as_of) -> DataFrame:
    """What each customer owes at ``as_of``: rental rates plus one unit per whole
    overdue day, minus payments; rentals and payments dated after ``as_of`` are
    left out, returns after it still count. Charges and payments are aggregated
    separately per customer and then joined, so neither multiplies the other."""
    as_of = utc_time(as_of)
    charges = (rental.where(F.col("rental_date") <= as_of)
               .select("customer_id", "inventory_id", "rental_date", "return_date")
               .join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
               .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id", "inner")
               .groupBy("customer_id")
               .agg(F.sum("rental_rate").alias("charges"),
                    F.sum(overdue_days("rental_date", "return_date", "rental_duration")).alias("fees")))
    paid = (payment.where(F.col("payment_date") <= as_of)
            .groupBy("customer_id").agg(F.sum("amount").alias("paid")))
    total = (F.coalesce(F.col("charges"), F.lit(0)).cast("decimal(38,2)")
             + F.coalesce(F.col("fees"), F.lit(0)).cast("decimal(38,2)")
             - F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(38,2)"))
    return (renter.select("customer_id").join(charges, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", total.cast("decimal(38,2)").alias("balance")))


def debt_ageing(renter, rental, inventory, film, payment, as_of) -> DataFrame:
    """How long customers have owed what they owe at ``as_of``: ``owed`` and its parts by age in days.

    Rentals are charged as in ``customer_balance``. All payments together settle the oldest charges first. Refunds
    count as charges on their day, charges below zero as payments. Customers who owe nothing have no row.

    Payments settle whole age groups before younger ones, so one sum per customer and age group is enough.
    """
    as_of = utc_time(as_of)
    fee = overdue_days("rental_date", "return_date", "rental_duration")
    charges = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
               .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id")
               .select("customer_id", F.col("rental_date").alias("at"), (F.col("rental_rate") + fee).cast("decimal(20,2)").alias("amount")))
    entries = charges.unionByName(payment.select("customer_id", F.col("payment_date").alias("at"),
                                                 (-F.col("amount")).cast("decimal(20,2)").alias("amount"))).where(F.col("at") <= as_of)
    days, amount = whole_days_between("at", as_of), F.col("amount")
    ages = {"days_over_90": days > 90, "days_61_90": days.between(61, 90), "days_31_60": days.between(31, 60), "days_0_30": days <= 30}
    total = lambda kept: F.sum(F.when(kept, F.abs(amount)).otherwise(0))
    sums = entries.groupBy("customer_id").agg(total(amount < 0).alias("paid"), *[
        total((amount > 0) & age).alias(name) for name, age in ages.items()])
    older, left = F.lit(0), {}
    for name in ages:
        # What is left of a group: all of it, less what payments have over after older groups.
        left[name] = F.greatest(F.col(name) - F.greatest(F.col("paid") - older, F.lit(0)), F.lit(0)).cast("decimal(38,2)")
        older = older + F.col(name)
    owed = F.greatest(older - F.col("paid"), F.lit(0)).cast("decimal(38,2)")
    return (sums.join(renter.select("customer_id"), "customer_id", "left_semi").where(owed > 0)
            .select("customer_id", owed.alias("owed"), *[left[name].alias(name) for name in reversed(ages)]))


def overdue_calls(rental, inventory, film, renter, address, now) -> DataFrame:
    """Copies that should be back by ``now``, with the store that misses them and whom to call.

    Customers or addresses that are not on file leave their columns NULL.
    """
    now = utc_time(now)
    overdue = (whole_days_between("rental_date", now) - F.col("rental_duration")).cast("bigint").alias("days_overdue")
    late = (open_rentals(rental).where(F.col("rental_date") < now).select("rental_id", "inventory_id", "customer_id", "rental_date")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .join(film.select("film_id", "title", "rental_duration"), "film_id")
            .select("rental_id", "store_id", "customer_id", "title", overdue).where("days_overdue > 0"))
    people = (renter.select("customer_id", full_name("first_name", "last_name").alias("customer"), "address_id")
              .join(address.select("address_id", "phone"), "address_id", "left"))
    return late.join(people, "customer_id", "left").select(
        "rental_id", "store_id", "customer_id", "customer", "phone", "title", "days_overdue")


def rewards_report(payment: DataFrame, renter: DataFrame, min_purchases: int, min_amount, today) -> DataFrame:
    """Renters whose payments in the calendar month three months before ``today``
    exceed both limits (strictly). Limits of zero or less are refused."""
    if min_purchases is None or min_purchases <= 0:
        raise ValueError("min_purchases must be greater than 0")
    if min_amount is None or float(min_amount) <= 0:
        raise ValueError("min_amount must be greater than 0")
    first = month_start(F.lit(today).cast("date"), 3)
    last = F.last_day(first)
    day = date_of("payment_date")
    qualifying = (payment.where((day >= first) & (day <= last))
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
                  .where((F.col("n") > F.lit(min_purchases))
                         & (F.col("total") > F.lit(str(min_amount)).cast("decimal(38,2)"))))
    return renter.join(qualifying.select("customer_id"), "customer_id", "left_semi")


def customer_revenue_summary(renter: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per renter: rentals, payment rows, amount paid and first/last rental date."""
    rentals = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"),
                                                F.min("rental_date").alias("first_rental"),
                                                F.max("rental_date").alias("last_rental"))
    paid = payment.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"),
                                              F.sum("amount").alias("paid"))
    return (renter.select("customer_id").join(rentals, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("rentals", F.lit(0)).alias("rentals"),
                    F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"),
                    "first_rental", "last_rental"))


def payment_id_repeats(payment: DataFrame) -> DataFrame:
    """Payment ids held by two or more rows, with the customer a keyed load keeps."""
    return (payment.groupBy("payment_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("payment_date").alias("first_date"),
                 F.max("payment_date").alias("last_date"),
                 F.max_by("customer_id", F.struct("payment_date", "customer_id")).alias("kept"))
            .where(F.col("copies") > 1))


def with_payment_month(payment: DataFrame) -> DataFrame:
    """Payments with ``month``, the first day of their UTC calendar month."""
    return payment.withColumn("month", month_start("payment_date"))


# ---------------------------------------------------------------- search terms

# English words left out of search terms (their token numbers are still counted).
STOP_WORDS = ("a", "an", "the", "of", "and", "or", "in", "on", "at", "to", "with", "for", "by",
              "from", "who", "must", "is")

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def fulltext_terms(film: DataFrame, id_col: str = "film_id", text_cols=("title", "description"),
                   stop_words=STOP_WORDS) -> DataFrame:
    """Search terms of the joined text columns with their 1-based token numbers.

    Tokens are maximal runs of letters or digits, lower-cased; stop words are
    dropped but keep their numbers; there is no stemming.
    """
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols])
    tokens = F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))
    exploded = film.select(F.col(id_col), F.posexplode(tokens).alias("pos", "term"))
    return (exploded.where(~F.col("term").isin(*stop_words))
            .groupBy(id_col, "term")
            .agg(F.sort_array(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions")))


# ---------------------------------------------------------------- catalogue lists

def _names(first: str, last: str, capitalized: bool) -> Column:
    if capitalized:
        from strata.functions.columns import capitalize
        return F.concat(capitalize(first), capitalize(last))
    return full_name(first, last)


def film_list(film: DataFrame, film_category: DataFrame, category: DataFrame, film_actor: DataFrame,
              actor: DataFrame, capitalized: bool = False) -> DataFrame:
    """One row per film and category name with price, length, rating and the cast
    as one sorted, comma-separated text. Films lacking a cast or a category are
    left out. With ``capitalized`` the names are ``AdaStone`` style."""
    cast = (film_actor.select("actor_id", "film_id")
            .join(actor.select("actor_id", _names("first_name", "last_name", capitalized).alias("actor")),
                  "actor_id", "inner"))
    named = (film_category.select("film_id", "category_id")
             .join(category.select("category_id", F.col("name").alias("category")), "category_id", "inner"))
    per_pair = (named.join(cast, "film_id", "inner")
                .groupBy("film_id", "category").agg(group_concat("actor").alias("actors")))
    return (film.select(F.col("film_id"), "title", "description", F.col("rental_rate").alias("price"),
                        "length", "rating")
            .join(per_pair, "film_id", "inner")
            .select(F.col("film_id").alias("fid"), "title", "description", "category", "price", "length",
                    "rating", "actors"))


def actor_info(actor: DataFrame, film_actor: DataFrame, film: DataFrame, film_category: DataFrame,
               category: DataFrame) -> DataFrame:
    """Per actor: distinct ``Category: title, title`` texts joined by ``', '``; NULL for
    actors with no categorised film. Titles are grouped per (actor, category) first,
    so the per-actor text is built from one row per category."""
    titles = (film_actor.select("actor_id", "film_id")
              .join(film.select("film_id", "title"), "film_id", "inner")
              .join(film_category.select("film_id", "category_id"), "film_id", "inner")
              .join(category.select("category_id", F.col("name").alias("category")), "category_id", "inner"))
    per_category = (titles.groupBy("actor_id", "category_id", "category")
                    .agg(group_concat("title").alias("titles")))
    info = (per_category.select("actor_id", F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("t"))
            .groupBy("actor_id").agg(group_concat("t", distinct=True).alias("film_info")))
    return (actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")
            .select("actor_id", "first_name", "last_name", "film_info"))


def _place(address: DataFrame, city: DataFrame) -> DataFrame:
    return (address.select("address_id", "address", F.col("postal_code").alias("zip code"), "phone", "city_id")
            .join(city.select("city_id", "city", "country"), "city_id", "inner").drop("city_id"))


def customer_list(renter: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Customers with their address, postal code, phone, city, country, an
    ``'active'`` note and store. Customers without a known address are left out."""
    return (renter.join(_place(address, city), "address_id", "inner")
            .select(F.col("customer_id").alias("id"), full_name("first_name", "last_name").alias("name"),
                    "address", "zip code", "phone", "city", "country",
                    F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
                    F.col("store_id").alias("sid")))


def staff_list(staff: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """Staff with their address, postal code, phone, city, country and store."""
    return (staff.join(_place(address, city), "address_id", "inner")
            .select(F.col("staff_id").alias("id"), full_name("first_name", "last_name").alias("name"),
                    "address", "zip code", "phone", "city", "country", F.col("store_id").alias("sid")))


def sales_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame, store: DataFrame,
                   address: DataFrame, city: DataFrame, staff: DataFrame) -> DataFrame:
    """Revenue by the store of the rented copy, labelled ``city,country`` with its
    manager's name, ordered by country and city. Payments are summed per copy,
    then per store, before any label is joined."""
    per_store = (_paid_per_item(payment, rental)
                 .join(inventory.select("inventory_id", "store_id"), "inventory_id", "inner")
                 .groupBy("store_id").agg(F.sum("amount").alias("total_sales")))
    labelled = (per_store.join(store.select("store_id", "manager_staff_id", "address_id"), "store_id", "inner")
                .join(address.select("address_id", "city_id"), "address_id", "inner")
                .join(city.select("city_id", "city", "country"), "city_id", "inner")
                .join(staff.select(F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name"),
                      "manager_staff_id", "inner"))
    return (labelled.orderBy("country", "city", "store_id")
            .select(F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
                    full_name("first_name", "last_name").alias("manager"),
                    F.col("total_sales").cast("decimal(38,2)").alias("total_sales")))


def monthly_utilisation(rental: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Per film and UTC month: copies, copy-days available, days its copies were out,
    and the share out. A rental counts from its rental date to its return (or
    ``as_of`` while open), split over the months it spans; returns dated before
    the rental count nothing. Each rental expands only into the months it covers,
    and everything is summed per copy-month before joining films."""
    end_ts = F.coalesce(F.col("return_date"), utc_time(as_of))
    spans = (rental.select("inventory_id", F.col("rental_date").alias("s"), end_ts.alias("e"))
             .where(F.col("e") > F.col("s"))
             .withColumn("month", F.explode(F.sequence(F.trunc("s", "month"), F.trunc("e", "month"),
                                                       F.expr("INTERVAL 1 MONTH")))))
    month_start_ts = F.col("month").cast("timestamp")
    month_end_ts = F.add_months(F.col("month"), 1).cast("timestamp")
    overlap = (F.unix_micros(F.least("e", month_end_ts)) - F.unix_micros(F.greatest("s", month_start_ts)))
    out_days = (spans.groupBy("inventory_id", "month")
                .agg((F.sum(overlap) / F.lit(86_400_000_000.0)).alias("out_days")))
    per_film = (out_days.join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
                .groupBy("film_id", "month").agg(F.sum("out_days").alias("out_days")))
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    days = F.datediff(F.add_months(F.col("month"), 1), F.col("month"))
    return (per_film.join(copies, "film_id", "inner")
            .withColumn("copy_days", F.col("copies") * days)
            .select("film_id", "month", "copies", "copy_days", "out_days",
                    (F.col("out_days") / F.col("copy_days")).alias("utilisation")))


# ---------------------------------------------------------------- recommendations

# Customers of very many films that are kept as one bit per film instead of being paired.
WIDEST = 8


def films_rented_together(rental: DataFrame, inventory: DataFrame, k: int = 5, least_customers: int = 2,
                          films_at_once: int = 1000) -> DataFrame:
    """For each film the ``k`` films most like it by who rented them.

    ``similarity`` is the share of customers who rented both films among those who rented either.
    Pairs shared by fewer than ``least_customers`` are left out; ties go to the smaller film id.

    Rentals shrink to one row per customer and film. Customers' lists of films travel to blocks of
    films, where pairs are counted and ranked in place; pairs themselves are never shuffled. Lists are cut into
    parts of about ``films_at_once`` films.

    A customer of nearly all films would pair nearly all of them. So the ``WIDEST`` customers with more than
    ``films_at_once`` films are a bit each in ``mask``, and two films share those whose bits both have. Only the best pairs
    that share no other customer are added, by ``alike_by_mask``.
    """
    spark = rental.sparkSession
    shared_root(spark)
    rented = cut_lineage(
        rental.select("customer_id", "inventory_id").join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .where("customer_id is not null and film_id is not null").select("customer_id", "film_id").distinct())
    sizes = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("films"))
    wide = [r[0] for r in sizes.where(F.col("films") > films_at_once).orderBy(F.desc("films"), "customer_id").limit(WIDEST).collect()]
    bit = F.lit(0)
    for i, customer in enumerate(wide):
        bit = F.when(F.col("customer_id") == customer, 1 << i).otherwise(bit)
    films = cut_lineage(rented.groupBy("film_id").agg(F.count(F.lit(1)).cast("int").alias("n"), F.sum(bit).cast("int").alias("mask")))

    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("film_id"), F.lit(blocks)).cast("int").alias("block")
    paired = (rented.where(~F.col("customer_id").isin(wide)).join(films, "film_id")
              .join(sizes.select("customer_id", F.ceil(F.col("films") / films_at_once).cast("int").alias("parts")), "customer_id"))
    film = F.struct("film_id", "n", "mask")
    own = (paired.groupBy("customer_id", "parts", block).agg(F.collect_list(film).alias("own"))
           .select("customer_id", "block", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    # Three plain lists take far less room than a list of structs.
    others = (paired.groupBy("customer_id", F.pmod(F.xxhash64("film_id"), F.col("parts")).cast("int").alias("part"))
              .agg(F.sort_array(F.collect_list(film)).alias("all"))
              .select("customer_id", "part", F.col("all.film_id").alias("also_film_id"), F.col("all.n").alias("also_n"),
                      F.col("all.mask").cast("array<smallint>").alias("also_mask")))
    lists = own.join(others, ["customer_id", "part"]).select("block", "own", "also_film_id", "also_n", "also_mask", F.lit(1).alias("each"))
    if len(wide) >= least_customers:
        lists = lists.unionByName(alike_by_mask(films, k, least_customers).select(
            block, F.array(film).alias("own"), F.array("also_film_id").alias("also_film_id"), F.array("also_n").alias("also_n"),
            F.array(F.col("also_mask").cast("smallint")).alias("also_mask"), F.lit(0).alias("each")))
    alike = (lists.repartition(blocks, "block").select("block", F.inline("own"), "also_film_id", "also_n", "also_mask", "each")
             .select("block", "film_id", "n", "mask", "each", F.inline(F.arrays_zip("also_film_id", "also_n", "also_mask")))
             .where("film_id <> also_film_id")
             .groupBy("block", "film_id", "also_film_id", "n", "mask", "also_n", "also_mask").agg(F.sum("each").alias("customers"))
             .withColumn("customers", F.col("customers") + F.bit_count(F.col("mask").bitwiseAND(F.col("also_mask"))))
             .where(F.col("customers") >= least_customers)
             .withColumn("similarity", F.col("customers") / (F.col("n") + F.col("also_n") - F.col("customers"))))
    best = Window.partitionBy("block", "film_id").orderBy(F.col("similarity").desc(), "also_film_id")
    return (alike.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select("film_id", "rank", "also_film_id", "customers", "similarity"))


def alike_by_mask(films: DataFrame, k: int, least: int) -> DataFrame:
    """For each film the films most like it by the bits of ``mask`` alone: ``k`` for each number of shared bits, from ``least`` on.

    Where two films share as many bits, the one with fewer customers is more alike, whatever it is compared
    with. So a few films of each mask stand for all of them. One more than ``k`` is kept, as a film is not its own partner.
    """
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("also_n", "also_film_id"))
    several = films.where(F.bit_count("mask") >= least)
    few = (several.select(F.col("film_id").alias("also_film_id"), F.col("n").alias("also_n"), F.col("mask").alias("also_mask"))
           .withColumn("place", first("also_mask")).where(F.col("place") <= k + 1).drop("place"))
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("also_mask")))
    partners = (several.select("mask").distinct().crossJoin(few).withColumn("shared", shared).where(F.col("shared") >= least)
                .withColumn("place", first("mask", "shared")).where(F.col("place") <= k + 1).drop("place", "shared"))
    return several.join(F.broadcast(partners), "mask").where("film_id <> also_film_id")
