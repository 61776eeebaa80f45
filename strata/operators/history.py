"""Keyed tables that keep history: inserts with declared defaults, stamped upserts
and a slowly changing dimension (type 2)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.rules import with_defaults
from strata.sources.versioned import stamp_updates

__all__ = ["with_defaults", "stamp_updates", "scd2_merge", "scd2_start"]


def scd2_start(snapshot: DataFrame, key: str, valid_from) -> DataFrame:
    """First history of a dimension: every row current from ``valid_from``."""
    return snapshot.select("*", F.lit(valid_from).cast("timestamp").alias("valid_from"),
                           F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))


def _differs(tracked: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")) for c in tracked])


def scd2_merge(history: DataFrame, snapshot: DataFrame, key: str, tracked: list[str], as_of) -> DataFrame:
    """Merge a new snapshot into a type-2 history at ``as_of``.

    A key whose tracked values changed gets its current version closed at
    ``as_of`` and a new current version from ``as_of``; a new key gets its first
    version; unchanged keys, closed versions and keys absent from the snapshot
    stay as they are. NULLs compare equal to NULLs.
    """
    ts = F.lit(as_of).cast("timestamp")
    cols = [key] + tracked
    current = history.where("is_current").alias("h")
    snap = snapshot.select(*cols).alias("s")
    joined = snap.join(current, F.col(f"s.{key}") == F.col(f"h.{key}"), "full")
    new_or_changed = joined.where(F.col(f"h.{key}").isNull() | (F.col(f"s.{key}").isNotNull() & _differs(tracked)))
    opened = new_or_changed.select(*[F.col(f"s.{c}").alias(c) for c in cols],
                                   ts.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                                   F.lit(True).alias("is_current"))
    changed_keys = new_or_changed.where(F.col(f"h.{key}").isNotNull()).select(F.col(f"h.{key}").alias(key))
    closed = (history.where("is_current").join(changed_keys, key, "left_semi")
              .withColumn("valid_to", ts).withColumn("is_current", F.lit(False)))
    kept = history.join(changed_keys, key, "left_anti").unionByName(
        history.where(~F.col("is_current")).join(changed_keys, key, "left_semi"))
    return kept.unionByName(closed).unionByName(opened)
