"""Bronze, silver and gold storage of the layered (medallion) flow.

Bronze and silver are Parquet partitioned by the date column ``update``; gold
reports are headed CSV folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.paths import read_parquet_if_exists

PARTITION_COL = "update"


def rebalanced(df: DataFrame, partition_col: str, *tie_break: str) -> DataFrame:
    """Arrange rows for a partitioned write: range-partitioned on the date and then
    ``tie_break`` columns (``spark.sql.shuffle.partitions`` ranges). Each task writes
    a run of consecutive dates, so a date gets one file (or a few), and a date
    holding a large share of the rows is split across tasks by the key range."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, partition_col, *tie_break)


def bronze_append(spark: SparkSession, batch: DataFrame, key: str | list[str], path: str,
                  partition_col: str = PARTITION_COL) -> None:
    """Append ``batch`` to the bronze table at ``path``, partitioned by ``partition_col``,
    leaving out rows whose ``key`` (one column or several) is already there.

    A row's partition follows from its own time, so only the partitions the batch
    touches are searched: the semi-join on the partition column lets dynamic
    partition pruning skip every other day. This makes a rerun after a crash
    (between the append and the bookmark write) add nothing twice.
    """
    existing = read_parquet_if_exists(spark, path)
    keys = [key] if isinstance(key, str) else key
    rows = batch
    if existing is not None:
        touched = batch.select(partition_col).distinct()
        known = existing.select(*keys, partition_col).join(touched, partition_col, "left_semi").select(*keys)
        rows = batch.join(known, keys, "left_anti")
    rebalanced(rows, partition_col, *keys).write.mode("append").partitionBy(partition_col).parquet(path)


def layer_scan(spark: SparkSession, path: str, view_name: str | None = None,
               schema: StructType | None = None) -> DataFrame | None:
    """Read a layer table; optionally name it for SQL. None when it does not exist."""
    df = read_parquet_if_exists(spark, path, schema)
    if df is not None and view_name:
        df.createOrReplaceTempView(view_name)
    return df


def overwrite_partitioned(df: DataFrame, path: str, partition_col: str = PARTITION_COL,
                          key: str | None = None) -> None:
    """Replace the whole table at ``path``; within each date rows are ordered by
    ``key`` so Parquet row-group statistics can skip data on later reads."""
    keys = [key] if key else []
    (rebalanced(df, partition_col, *keys).sortWithinPartitions(partition_col, *keys)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_col: str = PARTITION_COL,
                       key: str | None = None) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    keys = [key] if key else []
    (rebalanced(df, partition_col, *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def gold_csv_write(df: DataFrame, path: str) -> None:
    """Replace a report with headed CSV files. Text keeps its outer spaces, quotes and line breaks."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def gold_csv_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All CSV parts of a report folder as one typed table; an absent folder is empty."""
    try:
        return (spark.read.schema(schema).option("header", True).option("pathGlobFilter", "*.csv")
                .option("mode", "FAILFAST").option("escape", '"').option("multiLine", True).csv(path))
    except Exception as exc:
        from strata.sources.paths import _is_missing_path
        from pyspark.errors import AnalysisException
        if isinstance(exc, AnalysisException) and _is_missing_path(exc):
            return spark.createDataFrame([], schema)
        raise


def union_parts(*dfs: DataFrame) -> DataFrame:
    """Concatenate report parts by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def sort_report(df: DataFrame, keys: list[str], ascending: list[bool]) -> DataFrame:
    """Total order by ``keys``."""
    return df.orderBy(*[F.col(k).asc() if a else F.col(k).desc() for k, a in zip(keys, ascending)])
