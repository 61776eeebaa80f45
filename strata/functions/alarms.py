"""Decoding of alarm messages: JSON text to a typed alarm or a reason it fails.

A message decodes when it is a JSON object whose ``timestamp``, ``node`` and
``alarm`` fields are all present, non-null strings, and the timestamp parses
completely in one of the accepted layouts (second grain, read as UTC). Field order
and extra fields do not matter; text is kept exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import parse_timestamp

# Reasons a message is set aside, in the order they are checked.
NULL_VALUE, BAD_JSON, MISSING_FIELD, BAD_TIMESTAMP = "null_value", "bad_json", "missing_field", "bad_timestamp"
ALARM_FIELDS = ("timestamp", "node", "alarm")


def _string_field(doc: Column, name: str) -> tuple[Column, Column]:
    """(is a non-null JSON string, its text) for top-level field ``name``."""
    raw = F.try_variant_get(doc, F.lit(f"$.{name}"), "variant")
    return F.coalesce(F.schema_of_variant(raw) == F.lit("STRING"), F.lit(False)), \
        F.try_variant_get(raw, F.lit("$"), "string")


def decode_alarms(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``event_time``, ``node``, ``alarm`` and ``reason`` to every feed row.

    ``reason`` is NULL for rows that decode; otherwise the first failing check.
    Everything is a built-in expression, so decoding runs inside generated code
    in the scan stage, with no Python and no shuffle.
    """
    value = F.col(value_col)
    doc = F.col("_doc")
    fields = {name: _string_field(doc, name) for name in ALARM_FIELDS}
    # The parser stops after the first value, so text behind it only shows inside brackets;
    # a second object would pass as a list element, but not as an object's field.
    whole = (F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull())
    is_object = doc.isNotNull() & value.rlike(r"^\s*\{") & whole
    all_strings = fields["timestamp"][0] & fields["node"][0] & fields["alarm"][0]
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(~is_object, F.lit(BAD_JSON))
              .when(~all_strings, F.lit(MISSING_FIELD))
              .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP)))
    ok = F.col("reason").isNull()
    out = (feed.withColumn("_doc", F.try_parse_json(value))
           .withColumn("_ts", parse_timestamp(fields["timestamp"][1]))
           .withColumn("reason", reason)
           .withColumn("event_time", F.when(ok, F.col("_ts")))
           .withColumn("node", F.when(ok, fields["node"][1]))
           .withColumn("alarm", F.when(ok, fields["alarm"][1]))
           .drop("_doc", "_ts"))
    # Emit the decoded row through a generator: a later filter on ``reason`` cannot
    # be pushed below it, so each message is parsed once instead of once per
    # reference in the pushed-down condition.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def decoded_alarms(feed: DataFrame) -> DataFrame:
    """Rows that decode: ``record_offset, received_at, event_time, node, alarm``."""
    return (decode_alarms(feed).where(F.col("reason").isNull())
            .select("record_offset", "received_at", "event_time", "node", "alarm"))


def quarantined_alarms(feed: DataFrame) -> DataFrame:
    """Rows that do not decode, with the value as read and one reason."""
    return decode_alarms(feed).where(F.col("reason").isNotNull()).select("record_offset", "value", "reason")


def alarm_message(event_time="event_time", node="node", alarm="alarm") -> Column:
    """One keyless JSON message per alarm; NULL fields are written as ``null``."""
    payload = F.struct(F.date_format(F.col(event_time), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
                       F.col(node).alias("node"), F.col(alarm).alias("alarm"))
    return F.to_json(payload, {"ignoreNullFields": "false"})
