"""Relational sources read over JDBC.

A large table is read in parallel by splitting a numeric (or date/time) column's
range into ``num_partitions`` stripes, one query per stripe. Filters written as
DataFrame expressions (such as a bookmark's ``time > mark``) are pushed into every
stripe's WHERE clause, so the database returns only new rows; the plan shows them
under ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict | None = None, partition_column: str | None = None, lower=None, upper=None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table (or a query) over JDBC, split into stripes of ``partition_column``
    when it is given together with its bounds."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        if lower is None or upper is None or not num_partitions:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", num_partitions))
    return reader.load()


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """``(min, max)`` of ``column``, computed by the database (two values come back)."""
    row = jdbc_scan(spark, url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                    properties=properties).first()
    return row[0], row[1]


def jdbc_partitioned_scan(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                          properties: dict | None = None) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel stripes of ``column``."""
    lo, hi = jdbc_bounds(spark, url, table, column, properties)
    if lo is None:
        return jdbc_scan(spark, url, table=table, properties=properties)
    return jdbc_scan(spark, url, table=table, properties=properties, partition_column=column,
                     lower=lo, upper=hi, num_partitions=num_partitions)


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Write rows to a database table in batches, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def rows_after(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    """Rows strictly after a bookmark; the comparison is pushed to the source."""
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark).cast(df.schema[column].dataType))
