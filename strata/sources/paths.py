"""Reading datasets that may not exist yet.

Only a missing location counts as "no data"; every other read error is raised.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _is_missing_path(exc: AnalysisException) -> bool:
    condition = None
    for getter in ("getCondition", "getErrorClass"):
        if hasattr(exc, getter):
            condition = getattr(exc, getter)()
            if condition:
                break
    if condition:
        return condition in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
    return "Path does not exist" in str(exc)


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return None
        raise
