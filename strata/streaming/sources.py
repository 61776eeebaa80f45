"""Source tables read as streams.

A table stored as a single Parquet file is streamed from its folder with a file
name filter; a table stored as a folder of part files is streamed from that
folder, so new files landing in it become new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import prepare
from strata.sources.tables import table_path


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` in ``base``, from its earliest data."""
    prepare(spark)
    path = table_path(base, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in folder ``path``."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
