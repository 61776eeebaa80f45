"""High-water marks ("bookmarks") of incremental loads, one per source table.

A bookmark is kept as an append-only Parquet dataset per table; its current
value is the greatest mark written. Appending is a single job commit, so a crash
leaves either the old or the new mark, never a broken file. Marks travel between
Spark and the driver as text in the session time zone (UTC), which keeps full
microsecond precision and is the same for ``timestamp`` and ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.paths import read_parquet_if_exists


class BookmarkStore:
    """Bookmarks of several source tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> str | None:
        """The stored mark of ``table`` as text, or None when there is none."""
        marks = read_parquet_if_exists(self.spark, self.path(table))
        if marks is None:
            return None
        return marks.agg(F.max("mark").cast("string")).first()[0]

    def write(self, table: str, mark: str | None, data_type: str) -> None:
        """Store ``mark`` (text of a value of ``data_type``); None leaves the mark alone."""
        if mark is None:
            return
        (self.spark.range(1)
         .select(F.lit(mark).cast(data_type).alias("mark"), F.current_timestamp().alias("written_at"))
         .write.mode("append").parquet(self.path(table)))


def typed_mark(mark: str, data_type: str) -> Column:
    """A stored mark as a literal of the column's own type (so filters push down)."""
    return F.lit(mark).cast(data_type)


def incremental_window(source: DataFrame, time_col: str, after: str | None, until: str | None = None,
                       lookback: str | None = None) -> tuple[DataFrame, str | None]:
    """Rows of ``source`` to load in this run, and the mark to store after loading them.

    Rows are taken strictly after ``after`` (all rows when None), optionally only
    up to ``until``, and optionally re-reading ``lookback`` (an interval such as
    ``'48 hours'``) before the mark. The upper end is fixed first, from the
    source itself, so rows that arrive while the run is in progress are neither
    half-loaded nor skipped by the new mark: they fall after it.
    """
    data_type = source.schema[time_col].dataType.simpleString()
    lower = None
    if after is not None:
        lower = typed_mark(after, data_type)
        if lookback:
            lower = lower - F.expr(f"INTERVAL {lookback}")
    window = source
    if lower is not None:
        window = window.where(F.col(time_col) > lower)
    if until is not None:
        window = window.where(F.col(time_col) <= typed_mark(until, data_type))
    upper = window.agg(F.max(time_col).cast("string")).first()[0]
    if upper is None:
        return window.limit(0), None
    return window.where(F.col(time_col) <= typed_mark(upper, data_type)), upper
