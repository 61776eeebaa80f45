"""Finding collocations: phrases whose words occur together more often than their parts suggest.

All phrases of up to ``LONGEST`` words could be counted by writing out every one of them, which
multiplies the text. Instead, the texts are read as suffixes: at every word, the words that
follow it, cut to ``LONGEST``. In a tree of all suffixes each phrase is a node, and the number of
suffixes below it is the number of times it occurs. The tree is never in one place:

1. Word counts come first. Suffixes end before words too rare to be in any wanted phrase.
2. Suffixes are grouped by their first word, or by a longer prefix: up to the first
   word that occurs at most ``budget`` times. So no group is larger than a task can hold, and groups are
   packed together until they fill one.
3. Each group of prefixes becomes a sorted table of its suffixes, the leaves of its part of the tree.
   Sums over the leaves give the count of every phrase at once.

Equal suffixes are added up before they leave a task, so passages that many documents share
arrive as a few rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.sources.workspace import cut_lineage, shared_root

LONGEST = 5
BREAK = b"."  # stands between pieces of text; no word contains it
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(PIECE_ENDS + bytes(range(65, 91)), BREAK * len(PIECE_ENDS) + bytes(range(97, 123)))
# Words looked at together in a task; longer texts are cut, with an overlap, so that no phrase is lost.
SLICE_WORDS = 500_000
# Bits of the filter that tells frequent words; it has this size whatever the corpus.
FILTER_BITS = 1 << 25


def text_words(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased and ``BREAK`` between its pieces."""
    return (text or b"").translate(TO_WORDS).replace(BREAK, b" . ").split()


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], int]]:
    """The words of all texts by language: ``lang``, ``words``, and how many of the last words the next slice repeats."""
    for batch in batches:
        for lang, texts in batch.groupby("lang", sort=False)["text"]:
            words = []
            for text in texts:
                words += text_words(text)
                words.append(BREAK)
                while len(words) >= SLICE_WORDS:
                    yield lang, words[:SLICE_WORDS], LONGEST - 1
                    words = words[SLICE_WORDS - LONGEST + 1:]
            yield lang, words, 0


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``f``, the number of times it occurs. ``texts`` has ``lang`` and binary ``text``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, repeated in slices(batches):
            found = Counter(words[:len(words) - repeated])
            del found[BREAK]
            yield pd.DataFrame({"lang": lang, "word": list(found), "f": list(found.values())})

    return texts.mapInPandas(count, "lang string, word binary, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def word_bit(lang: str, word: bytes) -> int:
    """The place of a word in the filter of frequent words."""
    return zlib.crc32(word, zlib.crc32(lang.encode() + b" ")) % FILTER_BITS


def frequent_filter(counts: DataFrame, least: int) -> np.ndarray:
    """A bit for every word that occurs at least ``least`` times. Rare words may share one, which only costs time."""
    place = F.pmod(F.crc32(F.concat(F.encode("lang", "utf-8"), F.lit(b" "), "word")), F.lit(FILTER_BITS)) + 1  # bitmaps count from 1
    # At most FILTER_BITS / 8 bytes come back.
    parts = (counts.where(F.col("f") >= least).select(place.alias("p"))
             .groupBy(F.bitmap_bucket_number("p").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
             .collect())
    bits = np.zeros(FILTER_BITS, bool)
    for part, packed in parts:
        found = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little"))
        bits[found + (part - 1) * 8 * len(packed)] = True
    return np.packbits(bits)


def first_places(rows: np.ndarray) -> np.ndarray:
    """For sorted ``rows``, which of their columns is the first to differ from the row before."""
    changed = rows[1:] != rows[:-1]
    return np.r_[0, np.where(changed.any(axis=1), changed.argmax(axis=1), rows.shape[1])]


def added_up(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows``, sorted, and the sum of ``counts`` of each."""
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    starts = np.flatnonzero(first_places(rows) < rows.shape[1])
    return rows[starts], np.add.reduceat(counts[order], starts)


class Codes(dict):
    """Numbers words in the order they turn up; ``BREAK`` is 0, and the empty word 1."""

    def __init__(self):
        super().__init__({BREAK: 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def packed(names: np.ndarray, rows: np.ndarray) -> bytes:
    """Sorted ``rows`` as one text. Words that a row begins with in common with the row before are left empty."""
    words = names[rows]
    words[np.arange(LONGEST) < first_places(rows)[:, None]] = b""
    return b" ".join(words.ravel())


def unpacked(text: bytes, codes: Codes) -> np.ndarray:
    """The rows of a text made by ``packed``, as numbers of ``codes``."""
    words = text.split(b" ")
    rows = np.fromiter(map(codes.__getitem__, words), np.int32, len(words)).reshape(-1, LONGEST)
    last = np.maximum.accumulate(np.where(rows != codes[b""], np.arange(len(rows))[:, None], 0), axis=0)
    return rows[last, np.arange(LONGEST)]


def grouped_suffixes(texts: DataFrame, frequent: np.ndarray, heavy: set[tuple[str, bytes]], groups: int) -> DataFrame:
    """The suffixes of two and more frequent words, by group: ``part``, ``lang``, ``suffixes`` and ``counts``.

    ``suffixes`` holds ``LONGEST`` words for each suffix, filled up with ``BREAK``, in one text (see ``packed``).
    It is deflated, as sorted suffixes shrink by much more than Spark's fast codec for shuffled blocks finds.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, heavy))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, often = shared.value
        for lang, words, repeated in slices(batches):
            codes = Codes()
            text = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
            names = np.array(list(codes), dtype=object)
            places = np.fromiter((word_bit(lang, w) for w in names), np.int64, len(names))
            known = (bits[places >> 3] >> (7 - (places & 7))) & 1
            known[0] = 0
            text = np.r_[np.where(known[text], text, 0), np.zeros(LONGEST, np.int32)]
            starts = np.flatnonzero((text[:len(words) - repeated] > 0) & (text[1:len(words) - repeated + 1] > 0))
            if not len(starts):
                continue
            rows = text[starts[:, None] + np.arange(LONGEST)]
            rows[np.logical_or.accumulate(rows == 0, axis=1)] = 0
            rows, counts = added_up(rows, np.ones(len(rows), np.int64))
            # The group follows from the prefix that ends with the first word that is not heavy.
            light = np.fromiter(((lang, w) not in often for w in names), bool, len(names))
            after = np.c_[np.zeros(len(rows), bool), np.logical_or.accumulate(light[rows], axis=1)[:, :-1]]
            mixed = np.where(after, 0, places[rows] + 1) @ np.array([1, 31, 961, 29791, 923521])
            part = mixed % groups
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            yield pd.DataFrame([
                (part[these[0]], lang, zlib.compress(packed(names, rows[these]), 1), counts[these].astype(np.int32))
                for these in np.split(order, cuts)], columns=["part", "lang", "suffixes", "counts"])

    return texts.mapInPandas(deal, "part int, lang string, suffixes binary, counts array<int>")


def phrase_counts(suffixes: DataFrame, least: int, budget: int, heavy: set[tuple[str, bytes]], groups: int) -> DataFrame:
    """``lang``, ``words`` (a phrase of two and more words, joined by spaces) and ``a``, how often it occurs, from ``least`` on.

    A task holds the different suffixes of its groups as numbers, and adds up equal ones whenever
    ``budget`` more have come in.
    """
    often = suffixes.sparkSession.sparkContext.broadcast(heavy)

    def nodes(lang: str, names: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        """The inner nodes of the tree over ``rows`` that are frequent, or may go on in another group."""
        rows, counts = added_up(rows, counts)
        first = first_places(rows)
        light = np.fromiter(((lang, w) not in often.value for w in names), bool, len(names))
        phrases, totals = [], []
        for depth in range(2, LONGEST + 1):
            starts = np.flatnonzero(first < depth)
            total = np.add.reduceat(counts, starts)
            found = rows[starts, :depth]
            kept = (found[:, -1] > 0) & ((total >= least) | ~light[found].any(axis=1))
            phrases += map(b" ".join, names[found[kept]])
            totals.append(total[kept])
        return pd.DataFrame({"lang": lang, "words": phrases, "a": np.concatenate(totals)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = {}
        for batch in batches:
            for lang, text, counts in zip(batch["lang"], batch["suffixes"], batch["counts"]):
                codes, held, waiting = trees.setdefault(lang, (Codes(), [], [0]))
                rows = unpacked(zlib.decompress(text), codes)
                held.append((rows, np.asarray(counts, np.int64)))
                waiting[0] += len(rows)
                if waiting[0] > budget:
                    held[:] = [added_up(*(np.concatenate(x) for x in zip(*held)))]
                    waiting[0] = 0
        for lang, (codes, held, _) in trees.items():
            yield nodes(lang, np.array(list(codes), dtype=object), *(np.concatenate(x) for x in zip(*held)))

    found = suffixes.repartition(groups, "part").select("lang", "suffixes", "counts").mapInPandas(
        count, "lang string, words binary, a long")
    return found.groupBy("lang", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def exact(count: Column) -> Column:
    """A count as a decimal whose products do not overflow."""
    return count.cast("decimal(19,0)")


def scored(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the lowest score of their cuts in two, and the counts ``l`` and ``r`` of the parts there.

    The score is how many times more often the parts meet than if words fell at random, in
    thousandths, rounded down. Of equal scores the shortest first part counts.
    """
    size = F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first")).withColumn(
        "rest", F.expr("substr(phrase, length(first) + 2)"))
    counted = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
               .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
               .join(F.broadcast(totals), "lang"))  # one row for each language
    together, apart = exact(F.col("a") * 1000) * exact(F.col("n")), exact(F.col("l")) * exact(F.col("r"))
    counted = counted.withColumns({"together": together, "apart": apart}).withColumn("score", F.expr("together div apart"))
    return counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, top: int = 2000,
                 budget: int = 2_000_000) -> DataFrame:
    """The ``top`` collocations of each language, best first: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase is two to five words within a piece of text (between ``.,;:!?`` and line ends) that
    occur together ``a`` times, at least ``least``. ``l`` and ``r`` count its two parts where it is cut, ``n`` all words
    of the language. Phrases that only occur inside a longer one are left out. Ties go to the more frequent
    phrase, then the one that sorts first.

    A NULL language is ``und``. NULL and empty texts hold no words, repeated rows count again, and other
    columns are left out. ``budget`` is the number of suffixes that a task holds at a time.
    """
    spark = docs.sparkSession
    shared_root(spark)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("text"))
    counts = cut_lineage(word_counts(texts))
    totals = cut_lineage(counts.groupBy("lang").agg(F.sum("f").alias("n")))
    # Fewer than one word in ``budget`` is heavy, so this set stays small beside the corpus.
    heavy = {(r["lang"], bytes(r["word"])) for r in counts.where(F.col("f") > budget).select("lang", "word").collect()}
    size = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * size // budget)
    suffixes = grouped_suffixes(texts, frequent_filter(counts, least), heavy, groups)
    text_of = lambda name: F.decode(name, "utf-8").alias("phrase")
    phrases = cut_lineage(phrase_counts(suffixes, least, budget, heavy, groups).select("lang", text_of("words"), "a"))
    parts = phrases.unionByName(counts.where(F.col("f") >= least).select("lang", text_of("word"), F.col("f").alias("a")))
    # A phrase lies inside a longer one all the time only if one more word on either side does not change its count.
    inner = F.expr("array(substr(phrase, locate(' ', phrase) + 1), substring_index(phrase, ' ', size(split(phrase, ' ')) - 1))")
    inside = phrases.select("lang", F.explode(inner).alias("phrase"), "a").distinct()
    own = phrases.join(inside, ["lang", "phrase", "a"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (scored(own, parts, totals).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The collocations of each language in ``documents``."""
    return collocations(read_table(spark, base, "documents"))
