"""Table rules that a database would enforce per row, checked as whole-table jobs.

Parquet enforces no key, reference or domain, so these jobs find the rows that
break them. Each check is one aggregate or one anti-join; child tables are
reduced to distinct reference values (with counts) before joining, so a value
held by a third of all rows is one row by the time it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _key_text(df: DataFrame, keys: list[str]) -> Column:
    """Key values as text joined by ``'|'``; timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS``
    in the session (UTC) zone, integers in decimal."""
    parts = []
    for k in keys:
        dtype = df.schema[k].dataType
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            parts.append(F.date_format(F.col(k), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        else:
            parts.append(F.col(k).cast("string"))
    return F.concat_ws("|", *parts) if len(parts) > 1 else parts[0]


def duplicate_keys(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by more than one row (``table_name, key_text, copies``). Rows with
    a NULL key part are reported together under a NULL ``key_text``.

    Nearly all keys differ, so counting them before they are dealt out would hold every key of a
    file in one task. They are dealt out first, to a fixed number of tasks."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.select(*keys).where(~any_null).repartition(parts, *keys)
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")))
    dups = counted.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), _key_text(counted, keys).alias("key_text"), "copies")
    nulls = (df.where(any_null).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 0)
             .select(F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("key_text"), "copies"))
    return dups.unionByName(nulls)


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                child_table: str) -> DataFrame:
    """Reference values of ``child`` with no parent row, with how many child rows hold
    each. NULL references pass."""
    values = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("_v"))
    return (values.join(parents, "_v", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
                    F.col("_v").cast("bigint").alias("missing_value"), "rows"))


def domain_violations(df: DataFrame, id_col: str, rules: dict[str, Column], table_name: str) -> DataFrame:
    """Rows breaking any named rule (a Column true on violation), with the sorted
    names of all rules they break, in one pass over the table."""
    flags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in rules.items()]))
    return (df.select(F.col(id_col).cast("bigint").alias("row_id"), F.sort_array(flags).alias("rules"))
            .where(F.size("rules") > 0)
            .select(F.lit(table_name).alias("table_name"), "row_id", "rules"))


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add columns the batch omits, with their declared defaults. A column that is
    present keeps its values, explicit NULLs included."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def cascade_keys(child: DataFrame, key_changes: DataFrame, on: str, old_col: str = "old_key",
                 new_col: str = "new_key") -> DataFrame:
    """Carry parent key changes (``old_key -> new_key``) to the child's ``on`` column."""
    moves = key_changes.select(F.col(old_col).alias(on), F.col(new_col).alias("_new"))
    return (child.join(moves, on, "left")
            .withColumn(on, F.coalesce(F.col("_new"), F.col(on))).drop("_new"))


def blocked_deletes(child: DataFrame, deleted_keys: DataFrame, on: str, key_col: str = "key") -> DataFrame:
    """Parent deletes that child rows still reference (what a restricting foreign key
    would refuse)."""
    return deleted_keys.join(child.select(F.col(on).alias(key_col)).distinct(), key_col, "left_semi")
