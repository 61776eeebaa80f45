"""Interleaving sources so that every stretch of the output holds them in target proportions.

Documents are dealt out in blocks. A source with target weight w is due one block every
1 / w places, so its i-th block may go out from place floor(i / w) on and must be out by
place ceil((i + 1) / w). Of the blocks that may go out, the one due first goes next
(earliest deadline first). The windows of all sources fit one place at a time, so no
deadline is missed and at any place no source is a whole block ahead or behind.

When a source is used up, the others share its places in proportion to their weights.
All documents are kept. Windows follow from the exact weights and the block's number, so
nothing is rounded that could add up over a long output. The schedule is worked out for
blocks, never for documents; placing the documents is plain DataFrame work.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import numbered, own_name
from strata.sources.tables import read_table

# Blocks of a source in one row of the schedule.
CHUNK = 1000
# Schedules up to this many rows are sent to every task; larger ones are joined.
SENT_ROWS = 5_000


def interleave(counts: list[int], weights: list[float] | None = None) -> list[array]:
    """The places of each source's blocks, by earliest deadline first.

    ``counts`` says how many blocks each source gives; there are as many places. Without
    ``weights``, sources weigh as much as they give and are used up together.
    """
    exact = [Fraction(w) for w in weights or counts]
    scale = math.lcm(*(w.denominator for w in exact))
    whole = [int(w * scale) for w in exact]
    # Stretches between the places where a source is used up: the source that ends each one,
    # the blocks of those used up before, and the weight of the others.
    stretches, gone, weight = [], 0, sum(w for w, n in zip(whole, counts) if n)
    for k in sorted((k for k, n in enumerate(counts) if n), key=lambda k: Fraction(counts[k], whole[k])):
        stretches.append((counts[k], whole[k], gone, weight))
        gone, weight = gone + counts[k], weight - whole[k]

    places = [array("q") for _ in counts]
    at = [0] * len(counts)  # the stretch each source has come to

    def due(k: int, i: int) -> tuple[int, int]:
        """The place where source ``k`` should have given ``i`` blocks, rounded down and up."""
        while i * stretches[at[k]][1] > stretches[at[k]][0] * whole[k]:
            at[k] += 1
        _, _, before, rate = stretches[at[k]]
        place, rest = divmod(i * rate, whole[k])
        return before + place, before + place + (rest > 0)

    later = []  # release, deadline, source, release of the next block
    for k, n in enumerate(counts):
        if n:
            release, deadline = due(k, 1)
            later.append((0, deadline, k, release))
    heapq.heapify(later)
    ready: list[tuple[int, int, int]] = []
    for place in range(sum(counts)):
        while later and later[0][0] <= place:
            _, deadline, k, following = heapq.heappop(later)
            heapq.heappush(ready, (deadline, k, following))
        _, k, release = heapq.heappop(ready)
        places[k].append(place)
        if len(places[k]) < counts[k]:
            following, deadline = due(k, len(places[k]) + 1)
            heapq.heappush(later, (release, deadline, k, following))
    return places


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source_col: str = "source",
                order_cols: tuple[str, ...] = ("doc_id",), block_docs: int = 32, flatten: float = 0.5) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_place``: sorted by them, sources are mixed to ``weights``.

    ``weights`` gives each source's share (positive, any scale); sources it does not name
    get the smallest weight given. Without weights, a source of n documents weighs
    n ** ``flatten``, which lifts small sources. NULL is a source like any other. Inside a
    source, documents go by the hash of ``order_cols``. Rows equal in ``order_cols`` are
    interchangeable. Blocks hold ``block_docs`` documents, the last one of a source perhaps
    fewer. An empty table stays empty.
    """
    spark = docs.sparkSession
    sizes = sorted(((r[0], r[1]) for r in docs.groupBy(source_col).count().collect()), key=lambda x: (x[0] is None, str(x[0])))
    if weights is not None and (not weights or min(weights.values()) <= 0):
        raise ValueError("weights must be positive")
    share = [weights.get(s, min(weights.values())) if weights else n ** flatten for s, n in sizes]
    placed_blocks = interleave([-(-n // block_docs) for _, n in sizes], share)
    rows = [(s, start // CHUNK, places[start:start + CHUNK].tolist())
            for (s, _), places in zip(sizes, placed_blocks) for start in range(0, len(places), CHUNK)]
    name = {c: own_name(docs, f"{c}_") for c in ("n", "block", "source", "chunk", "places")}
    kind = docs.schema[source_col].dataType.simpleString()
    schedule = spark.createDataFrame(rows, f"`{name['source']}` {kind}, `{name['chunk']}` long, `{name['places']}` array<long>")
    if len(rows) <= SENT_ROWS:
        schedule = F.broadcast(schedule)
    c = {k: F.col(v) for k, v in name.items()}
    placed = numbered(docs, source_col, [F.xxhash64(*order_cols), *map(F.col, order_cols)], name["n"]).withColumn(
        name["block"], F.floor(c["n"] / block_docs))
    return (placed.join(schedule, placed[source_col].eqNullSafe(schedule[name["source"]])
                        & (F.floor(c["block"] / CHUNK) == c["chunk"]))
            .withColumn("mix_block", F.get(c["places"], (c["block"] % CHUNK).cast("int")))
            .withColumn("mix_place", (c["n"] % block_docs).cast("int"))
            .drop(*name.values()))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its block and place in a mix that lifts small sources by the square root of their size."""
    return mix_sources(read_table(spark, base, "documents").select("doc_id", "source"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted so that every stretch holds the sources in their target proportions."""
    return mix_sources(docs).orderBy("mix_block", "mix_place").drop("mix_block", "mix_place")
