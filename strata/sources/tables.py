"""Access to the source tables of the four flows.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder. Reads
are lazy, so the columns and filters a job uses reach the Parquet scan
(``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import prepare

# The flows' source tables, grouped by flow.
RETAIL_TABLES = ("retail_orders", "order_history")
ALARM_TABLES = ("alarm_feed",)
CHANGE_TABLES = ("change_log",)
RENTAL_TABLES = ("film", "category", "film_category", "inventory", "renter", "rental", "payment", "actor",
                 "film_actor", "address", "city", "renter_change")
ALL_TABLES = RETAIL_TABLES + ALARM_TABLES + CHANGE_TABLES + RENTAL_TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazily read one source table from ``base``."""
    prepare(spark)
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Named access to the source tables of one folder: ``Tables(spark, base).payment``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = prepare(spark)
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def register(self, names=ALL_TABLES) -> None:
        """Expose the tables to SQL under their own names."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
