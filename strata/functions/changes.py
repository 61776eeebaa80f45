"""Parsing of the logical-replication change log.

Each log row is one transaction: ``lsn`` (``X/Y``), ``xid`` and ``data``, a JSON
object whose ``change`` array lists the row changes in order. Elements are read as
``variant`` so every field, number and JSON ``null`` is kept exactly; typed values
are taken from them only where a job needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import lsn_number, paired_value

TRANSACTION_SCHEMA = "struct<change: array<variant>>"
ACTING_KINDS = ("insert", "update", "delete")


def unique_transactions(log: DataFrame) -> DataFrame:
    """One row per log position: a transaction delivered again is taken once."""
    return log.dropDuplicates(["lsn"])


def unnest_changes(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per change element: ``lsn, lsn_num, pos, xid, change`` (a variant).

    A transaction whose ``data`` is not JSON stops the job: leaving it out would lose
    changes without a trace. Empty change arrays give no rows. ``(lsn_num, pos)`` is unique and orders
    the changes as they must be replayed.
    """
    if dedupe:
        log = unique_transactions(log)
    parsed = log.select("lsn", lsn_number("lsn").alias("lsn_num"), "xid",
                        F.from_json("data", TRANSACTION_SCHEMA, {"mode": "FAILFAST"}).alias("_t"))
    return parsed.select("lsn", "lsn_num", "xid", F.posexplode("_t.change").alias("pos", "change"))


def field(change: Column | str, path: str, type_: str) -> Column:
    """A typed field of a change element (NULL when absent or of another type)."""
    c = F.col(change) if isinstance(change, str) else change
    return F.try_variant_get(c, F.lit(path), type_)


def with_change_fields(changes: DataFrame) -> DataFrame:
    """Add ``kind``, ``table_name``, ``columnnames``, ``columnvalues`` and ``keyvalues``."""
    return changes.select(
        "*",
        field("change", "$.kind", "string").alias("kind"),
        field("change", "$.table", "string").alias("table_name"),
        field("change", "$.columnnames", "array<string>").alias("columnnames"),
        field("change", "$.columnvalues", "array<variant>").alias("columnvalues"),
        field("change", "$.oldkeys.keyvalues", "array<variant>").alias("keyvalues"))


def typed_value(v: Column, type_: str) -> Column:
    """A variant scalar as ``type_``; dates and timestamps are read from ISO text."""
    if type_ == "date":
        return F.try_to_date(F.try_variant_get(v, F.lit("$"), "string"), "yyyy-MM-dd")
    if type_ in ("timestamp", "timestamp_ntz"):
        return F.try_to_timestamp(F.try_variant_get(v, F.lit("$"), "string")).cast(type_)
    return F.try_variant_get(v, F.lit("$"), type_)


def decode_row_changes(changes: DataFrame, table: str, columns: dict[str, str], key: str) -> DataFrame:
    """Typed new row and old key of every insert, update and delete of ``table``.

    For each column ``c`` of ``columns`` (name -> Spark type) the result holds ``c``
    (its new value, NULL when not listed) and ``has_c`` (whether the change lists
    it). ``old_key`` is the first old-key value (NULL for inserts); ``listed`` is
    the column name array as given (NULL for deletes). Column names and values
    are paired by position, so a names array with a name twice or a values array
    of another length cannot raise.
    """
    rows = with_change_fields(changes).where(
        (F.col("table_name") == F.lit(table)) & F.col("kind").isin(*ACTING_KINDS))
    names, values = F.col("columnnames"), F.col("columnvalues")
    is_delete = F.col("kind") == F.lit("delete")
    out = [F.col("lsn_num"), F.col("pos").cast("int").alias("pos"), F.col("kind"),
           F.when(F.col("kind") != F.lit("insert"), typed_value(F.get(F.col("keyvalues"), 0), columns[key]))
           .alias("old_" + key)]
    for name, type_ in columns.items():
        listed = F.when(is_delete, F.lit(False)).otherwise(F.coalesce(F.array_contains(names, F.lit(name)),
                                                                      F.lit(False)))
        out.append(F.when(listed, typed_value(paired_value(names, values, name), type_)).alias(name))
        out.append(listed.alias("has_" + name))
    out.append(F.when(~is_delete, names).alias("listed"))
    return rows.select(*out)
