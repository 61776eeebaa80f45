"""Column expressions and numbering shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def id_fold(id_col: Column | str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id written as text.

    A NULL id counts as the empty text.
    """
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def own_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def numbered(df: DataFrame, within: str, order: list[Column], out: str, parts: int = 256,
             bucket_by: Column | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... without gaps inside each value of column ``within``.

    One value may hold a large share of all rows, so its rows are first dealt to
    ``parts`` hash buckets. Each bucket is numbered on its own and starts where the
    buckets before it end. ``order`` must tell apart all rows that differ; equal rows
    are interchangeable. Rows with the same ``order`` values share a bucket. Numbers follow
    ``order`` throughout if ``bucket_by`` gives buckets that never fall along it.
    """
    bucket, before, rank = (own_name(df, n) for n in ("bucket_", "before_", "rank_"))
    by_hash = F.pmod(F.xxhash64(*order), F.lit(parts))
    dealt = df.withColumn(bucket, (by_hash if bucket_by is None else bucket_by).cast("int"))
    sizes = dealt.groupBy(within, bucket).agg(F.count(F.lit(1)).alias(before))
    running = Window.partitionBy(within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    key, slot = own_name(df, "key_"), own_name(df, "slot_")
    starts = sizes.select(F.col(within).alias(key), F.col(bucket).alias(slot),
                          F.coalesce(F.sum(before).over(running), F.lit(0)).alias(before))
    inside = Window.partitionBy(within, bucket).orderBy(*order)
    ranked = dealt.withColumn(rank, F.row_number().over(inside) - 1)
    return (ranked.join(starts, ranked[within].eqNullSafe(starts[key]) & (ranked[bucket] == starts[slot]))
            .withColumn(out, (F.col(rank) + F.col(before)).cast("long"))
            .drop(bucket, before, rank, key, slot))
