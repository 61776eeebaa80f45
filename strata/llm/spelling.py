"""Grouping spelling variants: words that one inserted, deleted or replaced letter sets apart.

Comparing every two words is out of the question, and a word has hundreds of possible
neighbours. So letters are first mapped to a few symbols. One edit of a word is then one edit
of its reduced form, or none. Reduced words are fewer and have fewer neighbours:

1. The whole one-edit neighbourhood of every reduced word is generated.
2. Joined with the reduced vocabulary, it gives the pairs of reduced words that may belong together.
3. The words behind each pair are compared as they are spelled.

The number of symbols follows from the size of the vocabulary, so that the words behind one
reduced word stay few at any size. A word's ``form`` is its most frequent neighbour, if that one is
clearly more frequent. Forms of forms lead to the ``root``, the spelling a whole group goes back to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import cut_lineage, shared_root

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LATIN_1 = "".join(map(chr, range(0xC0, 0x100)))
# A run of Latin letters, the two signs among them included.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row (``doc_id``, ``word``) for every longest run of Latin letters, with A-Z lower-cased.

    NULL and empty texts have none. Repeated rows count again; other columns are left out.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), CAPITALS, SMALL)
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n``, without short and rare words. NULL is no word."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def symbol_count(words: int) -> int:
    """Symbols enough for seven letters to tell ``words`` words apart, from 4 to 26."""
    return next((k for k in range(4, 26) if k ** 7 >= words), 26)


def reduced(word: Column, symbols: int) -> Column:
    """``word`` with each letter replaced by one of ``symbols`` symbols; other characters stay."""
    return F.translate(word, SMALL + LATIN_1, "".join(SMALL[i % symbols] for i in range(len(SMALL + LATIN_1))))


def neighbourhood(word: Column, symbols: int) -> Column:
    """``word`` and everything one deleted, replaced or inserted symbol away from it, each once."""
    def each(last: Column, skip: int, middle: list[str]) -> Column:
        """For every place up to ``last``: the text before it, one of ``middle``, the text ``skip`` after it."""
        return F.flatten(F.transform(F.sequence(F.lit(1), last), lambda i: F.array(*[
            F.concat(word.substr(F.lit(1), i - 1), F.lit(m), word.substr(i + skip, F.length(word))) for m in middle])))

    letters = list(SMALL[:symbols])
    return F.array_distinct(F.concat(each(F.length(word), 1, ["", *letters]), each(F.length(word) + 1, 0, letters)))


def near_words(counted: DataFrame, symbols: int) -> DataFrame:
    """All pairs of words exactly one edit apart, both ways round: ``word``, ``n``, ``near`` and ``near_n``."""
    words = counted.select("word", "n", reduced(F.col("word"), symbols).alias("shape"))
    shapes = words.select("shape").distinct()
    around = (shapes.select("shape", F.explode(neighbourhood(F.col("shape"), symbols)).alias("near_shape"))
              .join(shapes.select(F.col("shape").alias("near_shape")), "near_shape"))
    others = words.select(F.col("shape").alias("near_shape"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = words.join(around, "shape").join(others, "near_shape")
    return found.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for the rows of ``forms`` (``word``, ``form``), which must not run in circles.

    Every round doubles the distance looked ahead, so long chains need few rounds.
    """
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = cut_lineage(links.join(ahead, "root", "left").select("word", "root", "next"))
        links = step.select("word", F.coalesce("next", "root").alias("root"))
        if not step.where(F.col("next").isNotNull()).take(1):
            return links


def spelling_groups(counted: DataFrame, times: int = 2, symbols: int | None = None) -> DataFrame:
    """Group the words of ``counted`` (``word``, ``n``; each word once) by spelling.

    Returns for every word:

    - ``form``: its most frequent neighbour, if at least ``times`` as frequent as the word
      (of equally frequent ones the first in code-point order), else NULL
    - ``root``: where forms lead from the word, or the word itself
    - ``n``, ``n_near`` (neighbours, 0 if none) and ``form_n``

    ``times`` must be above 1, which rules out circles. Further columns of ``counted`` are left out.
    An empty vocabulary gives no rows.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    shared_root(counted.sparkSession)
    counted = cut_lineage(counted.select("word", "n"))
    pairs = near_words(counted, symbols or symbol_count(counted.count()))
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    ranked = counted.join(best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")),
                          "word", "left")
    follows = F.col("near_n") >= times * F.col("n")
    ranked = cut_lineage(ranked.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                       F.when(follows, F.col("near")).alias("form"),
                                       F.when(follows, F.col("near_n")).alias("form_n")))
    found = roots(ranked.where(F.col("form").isNotNull()))
    return ranked.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
