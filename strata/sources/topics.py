"""Topic folders: an append-only stand-in for a message topic.

Publishing appends one JSON object per message; consuming reads every message
written so far. Where a Kafka cluster is available, the same frames can be sent
with ``df.write.format("kafka")`` (``value`` column, no key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(messages: DataFrame, path: str) -> None:
    """Append ``messages`` to the topic folder at ``path``."""
    messages.write.mode("append").json(path)


def consume(spark: SparkSession, path: str, schema: str, dedupe_on: list[str] | None = None) -> DataFrame:
    """All messages in a topic folder; optionally dropping repeats of ``dedupe_on``."""
    df = spark.read.schema(schema).json(path)
    return df.dropDuplicates(dedupe_on) if dedupe_on else df
