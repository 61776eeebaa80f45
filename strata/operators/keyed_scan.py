"""Running "last value" and "next value" per key over a long ordered history,
without putting a whole key into one task.

A window partitioned by the key alone sends every row of a key to one task; a key
holding a large share of the history would make that task the whole job. Here
the order is also cut into buckets (consecutive ranges of the ordering column)
and the scan runs in two levels:

1. a window per (key, bucket) gives each row the last (or next) value inside its
   bucket;
2. one summary row per (key, bucket) holds the bucket's own last (first) value,
   and a window over those summaries per key carries the value in from earlier
   (later) buckets, which is joined back on (key, bucket).

Only the summaries, one row per key and bucket, are ever grouped by key alone.
Next values are found by walking backwards: a window that reaches to the end of its rows
would look through all of them again for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scan(df: DataFrame, key: str, bucket: str, order: list[str], specs: list[tuple]) -> DataFrame:
    """Add several running values in one pass. Each spec is
    ``(out, value, direction)`` with direction ``"before"`` (latest earlier row),
    ``"upto"`` (latest row up to and including this one) or ``"after"`` (earliest
    later row); only rows where ``value`` is not NULL count."""
    seq = F.struct(*[F.col(c) for c in order])
    local = Window.partitionBy(key, bucket).orderBy(*order)
    across = Window.partitionBy(key).orderBy(bucket)
    local_back = Window.partitionBy(key, bucket).orderBy(*[F.col(c).desc() for c in order])
    across_back = Window.partitionBy(key).orderBy(F.col(bucket).desc())
    own, carry, final = [], [], []
    for i, (out, value, direction) in enumerate(specs):
        v, loc, o, c = f"_v{i}", f"_l{i}", f"_o{i}", f"_c{i}"
        df = df.withColumn(v, value)
        if direction == "after":
            df = df.withColumn(loc, F.last(v, ignorenulls=True).over(
                local_back.rowsBetween(Window.unboundedPreceding, -1)))
            own.append(F.min_by(v, F.when(F.col(v).isNotNull(), seq)).alias(o))
            carry.append(F.last(o, ignorenulls=True).over(across_back.rowsBetween(Window.unboundedPreceding, -1))
                         .alias(c))
        else:
            upper = 0 if direction == "upto" else -1
            df = df.withColumn(loc, F.last(v, ignorenulls=True).over(
                local.rowsBetween(Window.unboundedPreceding, upper)))
            own.append(F.max_by(v, F.when(F.col(v).isNotNull(), seq)).alias(o))
            carry.append(F.last(o, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
                         .alias(c))
        final.append((out, loc, c, v))
    summary = df.groupBy(key, bucket).agg(*own)
    carried = summary.select(key, bucket, *carry)
    df = df.join(carried, [key, bucket], "left")
    for out, loc, c, v in final:
        df = df.withColumn(out, F.coalesce(loc, c)).drop(loc, c, v)
    return df


def running_sum(df: DataFrame, key: str, bucket: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows of the same key. ``order`` must
    tell the rows of a key apart and never fall from one bucket to the next."""
    inside = Window.partitionBy(key, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (df.groupBy(key, bucket).agg(F.sum(value).alias("_own"))
               .select(key, bucket, F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_carried")))
    return (df.withColumn(out, F.sum(value).over(inside)).join(carried, [key, bucket])
            .withColumn(out, F.col(out) + F.col("_carried")).drop("_carried"))


def last_before(df: DataFrame, key: str, bucket: str, order: list[str], value: Column, out: str,
                inclusive: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the latest row of the same key, before this row (or up
    to and including it) in ``order``, among rows where ``value`` is not NULL."""
    return scan(df, key, bucket, order, [(out, value, "upto" if inclusive else "before")])


def first_after(df: DataFrame, key: str, bucket: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the earliest later row of the same key among rows where
    ``value`` is not NULL."""
    return scan(df, key, bucket, order, [(out, value, "after")])
