"""Dealing documents to shards of nearly equal size, with copies kept together.

Groups of equal texts must share a shard. Longest-processing-time scheduling gives the
groups out from the largest to the smallest, each to the shard with the least bytes so
far, which a heap keeps at hand.

A corpus has too many groups to schedule one by one, but few of them matter: at most
``shards`` x ``GRAIN`` groups can hold more than one part in that number of all bytes.
These are scheduled singly. All others are first dealt by hash to a fixed number of small
bundles, and a bundle is scheduled like a group.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import numbered, own_name
from strata.sources.tables import read_table

# Groups above 1 / (shards x GRAIN) of all bytes are scheduled singly.
GRAIN = 500
BUNDLES = 250  # for each shard
STRETCHES = 256  # parts of a given order that are numbered side by side


def schedule(sizes: dict[object, int], shards: int) -> dict[object, int]:
    """Give each unit, largest first, to the shard with the fewest bytes so far; ties go by name and number."""
    loads = [(0, k) for k in range(shards)]
    result = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        load, k = heapq.heappop(loads)
        result[unit] = k
        heapq.heappush(loads, (load + size, k))
    return result


def shard_documents(docs: DataFrame, shards: int, text_col: str = "text", id_col: str = "doc_id",
                    overhead: int = 16, order: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (0, 1, 2, ... within the shard).

    A document's size is its text in UTF-8 bytes plus ``overhead``. NULL and empty texts
    are equal. Shards differ by about the largest group or bundle at most; a group larger than
    a shard's fair share fills a shard on its own. Existing columns of these names are replaced.

    ``order`` names the columns with a document's block (0, 1, 2, ...) and its place there, as
    ``mix_sources`` gives them. Slots then follow that order, so each shard read by slot is
    mixed like the whole. Without it, slots follow a hash.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    group, bundle, single, many = (own_name(docs, n) for n in ("group_", "bundle_", "single_", "many_"))
    sized = docs.drop("shard", "slot").withColumn("size", (F.octet_length(text) + overhead).cast("long")).withColumn(
        group, F.md5(text))
    groups = sized.groupBy(group).agg(F.sum("size").alias("bytes"))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    floor = total / (shards * GRAIN)
    number = F.pmod(F.xxhash64(group), F.lit(shards * BUNDLES)).cast("int")
    units = groups.groupBy(F.when(F.col("bytes") > floor, F.col(group)).alias("name"),
                           F.when(F.col("bytes") <= floor, number).alias("number")).agg(F.sum("bytes").alias("bytes"))
    dealt = schedule({r["name"] or r["number"]: r["bytes"] for r in units.collect()}, shards)
    singly = spark.createDataFrame([(u, k) for u, k in dealt.items() if isinstance(u, str)], f"`{group}` string, `{single}` int")
    bundled = spark.createDataFrame([(u, k) for u, k in dealt.items() if isinstance(u, int)], f"`{bundle}` int, `{many}` int")
    placed = (sized.withColumn(bundle, number).join(F.broadcast(singly), group, "left").join(F.broadcast(bundled), bundle, "left")
              .withColumn("shard", F.coalesce(single, many)).drop(single, many, bundle))
    if order is None:
        return numbered(placed, "shard", [F.col(id_col), F.col(group)], "slot").drop(group)
    last = docs.agg(F.coalesce(F.max(order[0]), F.lit(0))).first()[0]
    stretch = F.floor(F.col(order[0]) * STRETCHES / (last + 1))
    return numbered(placed, "shard", [*map(F.col, order)], "slot", bucket_by=stretch).drop(group)


def document_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Per document: its size, text checksum, shard and slot, with shards of nearly equal bytes."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
