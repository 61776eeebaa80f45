"""Finding benchmark items inside documents, also where a few characters were changed.

Edit distance is costly to search by, so texts are embedded first (Chakraborty, Goldenberg
and Koucky): a walk copies a text's characters one by one, and after each copy a random bit
for that step and character says whether to move on or to copy the character again. Two
texts walked with the same bits fall back into step soon after an edit, so few edits mean
few differing places. Sampling some places then gives a key that close texts often share.

Items and documents are keyed at each of their words, so a passage meets its item at many
places and with several sets of bits. The number of steps, sampled places and sets is chosen
so that at least 9 of 10 items are found when as many of their characters are changed as
may be, also among the shortest; short walks matter most for this, as they fit between edits.
Each meeting is verified: the item is aligned with an item-sized window of the document, and
the exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import own_name
from strata.sources.tables import read_table

STEPS, SAMPLED, TABLES = 36, 14, 4
ROOM = 20        # characters an item must have left where a walk starts: about as many as a walk copies
LEAST_ITEM = 40  # shorter items are common phrases
HEAD = np.uint64(44)  # a key's first 20 bits tell most keys apart from those of all items
ITEMS_SENT = 20_000  # benchmark items searched for in one pass

LEAKS = "array<struct<item_id:long,edits:int,first_word:int>>"


def normal(text: str | None) -> bytes:
    """Words joined by single spaces, A-Z lower-cased, so that line breaks and case do not hide a passage."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def walk_keys(buffer: np.ndarray, starts: np.ndarray, table: int) -> np.ndarray:
    """The sampled embedding of the text at each start, as one 64-bit key."""
    rng = np.random.default_rng(table)
    moves = rng.integers(0, 2, (STEPS, 256)).astype(np.int64)
    sampled = set(rng.choice(STEPS, SAMPLED, replace=False).tolist())
    at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
    for step in range(max(sampled) + 1):
        here = buffer[at]
        if step in sampled:
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys += here
        at += moves[step][here]
    return keys


def word_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer with room for walks after each: the buffer, where each text begins,
    where each word starts, and the text it is in.

    Characters of three and more bytes count as words: many of their scripts put no spaces between words.
    """
    padded = [t + bytes(STEPS + 1) for t in texts]
    buffer = np.frombuffer(b"".join(padded), np.uint8)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    begins = np.cumsum(sizes) - sizes
    first = (buffer >= 0xE0)
    first[1:] |= buffer[:-1] == 32
    first[begins[sizes > STEPS + 1]] = True
    starts = np.flatnonzero(first)
    return buffer, begins, starts, np.searchsorted(begins, starts, "right") - 1


def edit_distance_within(item: bytes, window: bytes) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``window``, and where that part ends.

    Bit-parallel dynamic programming (Myers): one column of the table is two long integers.
    """
    size = len(item)
    places = [0] * 256
    for i, c in enumerate(item):
        places[c] |= 1 << i
    ones, top = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = ones, 0, size
    best = (size, 0)
    for end, c in enumerate(window, 1):
        same = places[c]
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (ones & ~(diagonal | up)), up & diagonal
        edits += bool(more & top) - bool(less & top)
        more, less = (more << 1) & ones, (less << 1) & ones
        up, down = less | (ones & ~(diagonal | more)), more & diagonal
        if edits < best[0]:
            best = (edits, end)
    return best


@dataclass(frozen=True)
class ItemIndex:
    """Items with the keys of their walks: for each table sorted keys, the item and the offset behind
    each, and which first bits occur among the keys (``heads``)."""

    ids: list[int]
    texts: list[bytes]
    runs: list[np.ndarray]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    heads: list[np.ndarray]


def index_items(items: list[tuple[int, str]]) -> ItemIndex:
    known = [(i, normal(t)) for i, t in items]
    known = [(i, t) for i, t in known if len(t) >= LEAST_ITEM]
    ids, texts = [i for i, _ in known], [t for _, t in known]
    if not texts:
        return ItemIndex([], [], [], [], [])
    buffer, begins, starts, owner = word_starts(texts)
    offset = starts - begins[owner]
    room = offset + ROOM <= np.array([len(t) for t in texts])[owner]
    starts, owner, offset = starts[room], owner[room], offset[room]
    tables, heads = [], []
    for table in range(TABLES):
        keys = walk_keys(buffer, starts, table)
        order = np.argsort(keys, kind="stable")
        tables.append((keys[order], owner[order].astype(np.int32), offset[order].astype(np.int32)))
        heads.append(np.bincount((keys >> HEAD).astype(np.int64), minlength=1 << 20) > 0)
    return ItemIndex(ids, texts, [fours(np.frombuffer(t, np.uint8)) for t in texts], tables, heads)


def fours(text: np.ndarray) -> np.ndarray:
    """Each four neighbouring bytes as one hash of 16 bits."""
    wide = text.astype(np.uint16)
    return ((wide[:-3] * 31 + wide[1:-2]) * 251 + wide[2:-1]) * 199 + wide[3:]


def search(texts: list[str | None], index: ItemIndex, most_edits: float) -> list[list[dict]]:
    """For each text the items found in it, each once, with the fewest edits.

    An edit breaks at most four of an item's runs of four letters, so windows that lack
    more of them than the edits allow are passed over without an alignment.
    """
    found: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    docs = [normal(t) for t in texts]
    if index.texts and any(docs):
        buffer, begins, starts, owner = word_starts(docs)
        runs, tried, present = fours(buffer), set(), np.zeros(1 << 16, bool)
        for table, (keys, items, offsets) in enumerate(index.tables):
            mine = walk_keys(buffer, starts, table)
            likely = np.flatnonzero(index.heads[table][mine >> HEAD])
            low, high = (np.searchsorted(keys, mine[likely], side) for side in ("left", "right"))
            for m in np.flatnonzero(high > low):
                k = likely[m]
                doc, at = int(owner[k]), int(starts[k] - begins[owner[k]])
                for j in range(low[m], high[m]):
                    which, first = int(items[j]), at - int(offsets[j])
                    item = index.texts[which]
                    allowed = int(most_edits * len(item))
                    place = first // (allowed + 1)
                    if (doc, which, place) in tried:
                        continue
                    tried.add((doc, which, place))
                    begin = max(0, first - 2 * allowed - 1)
                    stop = first + len(item) + 2 * allowed + 1
                    here = runs[begins[doc] + begin:begins[doc] + stop - 3]
                    present[here] = True
                    shared = np.count_nonzero(present[index.runs[which]])
                    present[here] = False
                    if shared < len(item) - 3 - 4 * allowed:
                        continue
                    edits, end = edit_distance_within(item, docs[doc][begin:stop])
                    if edits <= allowed:
                        word = docs[doc].count(b" ", 0, max(0, begin + end - len(item)))
                        found[doc][which] = min(found[doc].get(which, (edits, word)), (edits, word))
    return [[{"item_id": index.ids[i], "edits": e, "first_word": w} for i, (e, w) in sorted(f.items())] for f in found]


def searcher(index, most_edits: float):
    """A column function that searches texts for the items of ``index``, a broadcast ``ItemIndex``."""
    @F.pandas_udf(LEAKS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([x for i in range(0, len(texts), 128) for x in
                             search(list(texts.iloc[i:i + 128]), index.value, most_edits)], dtype=object)

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out: str = "leaks",
               item_id: str = "item_id", item_text: str = "text", most_edits: float = 0.15) -> DataFrame:
    """``docs`` with ``out``: the benchmark items each text contains, with their number of edits.

    An item counts when some part of the text differs from it by at most ``most_edits`` edits
    per character of the item (case and white space aside); at that limit more than 9 of 10 are
    found, with fewer edits nearly all. Rows that repeat each get the same result. Items shorter than 40
    characters are common phrases rather than leaks and are left out, as are NULL ones;
    NULL and empty texts contain nothing. A large benchmark is searched for in several passes,
    each with a bounded number of items sent to the tasks.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("t")).where("t is not null")
    passes = -(-items.count() // ITEMS_SENT)
    columns = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(passes)) == k)
        index = docs.sparkSession.sparkContext.broadcast(index_items(sorted(
            ((r["id"], r["t"]) for r in part.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))))
        columns.append(searcher(index, most_edits)(F.col(text_col)))
    return docs.withColumn(out, F.concat(*columns) if columns else F.array().cast(LEAKS))


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document: the two ids, the edits and the word where it starts (from 0)."""
    found = find_leaks(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item."""
    leaks = own_name(docs, "leaks_")
    return find_leaks(docs, benchmark, out=leaks).where(F.size(leaks) == 0).drop(leaks)
