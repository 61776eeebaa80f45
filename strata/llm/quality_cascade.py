"""Rule-based quality filtering as a short-circuit cascade.

A document is kept when no rule rejects it. Rules run one after another and a rejected
document meets no further rule, so their order decides the work. The order is taken from
a sample: at each step the rule that rejects the most of the remaining documents per
unit of cost comes next. The order changes the work and which rule is named as the
reason, never which documents are kept.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import SPACES, let, own_name
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for documents to reject; ``cost`` is the rule's work on a document,
    in characters looked at. Both may use the text and the columns of ``text_stats``."""

    name: str
    fails: Column
    cost: Column


def words(text: Column) -> Column:
    """The words of a text: runs without white space. NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def repeated_window_words(words_: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Windows are compared by a 64-bit hash of their words. Sorting brings equal windows
    together; each repeated one then adds the words that the repeated ones before it do
    not cover yet.
    """
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

        def repeats(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        add = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"))
        return F.aggregate(F.sort_array(let(F.sort_array(windows), repeats)), start, add, lambda acc: acc["n"])

    return let(words_, lambda w: F.when(F.size(w) < 4, F.lit(0)).otherwise(count(w)))


def text_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text, as long columns: ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (markup and table characters), ``n_lines`` (lines
    holding a word), ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (words in three-word windows found more than once). Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counted = let(words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("c"), repeated_window_words(w).alias("r")))
    per_line = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("d")))
    by_word, by_line = own_name(docs, "by_word_"), own_name(docs, "by_line_")
    stats = {
        "n_words": F.col(by_word)["n"], "word_chars": F.col(by_word)["c"],
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.col(by_line)["n"], "n_dup_lines": F.col(by_line)["d"], "n_repeat_words": F.col(by_word)["r"]}
    return (docs.withColumns({by_word: counted, by_line: per_line})
            .withColumns({k: v.cast("long") for k, v in stats.items()}).drop(by_word, by_line))


def default_rules(text_col: str = "text") -> list[Rule]:
    """Rules for running prose in alphabetic scripts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.length(text)
    matches = lambda pattern: F.regexp_count(text, F.lit(pattern))
    n = F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n, F.lit(1)),
        Rule("word_length", ~(F.col("word_chars") / F.greatest(n, F.lit(1))).between(2.5, 14), F.lit(1)),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.col("n_lines"), F.lit(1)),
        Rule("few_letters", matches(r"[^\p{L} \t-\r]") * 10 > F.col("word_chars") * 4, size),
        Rule("capitals", matches(r"\p{Lu}") * 10 > F.col("word_chars") * 4, size),
        Rule("shouting", matches(r"!!") * 10 > n, size),
        Rule("cut_lines", matches(r"(?m)(?:\.\.\.|…)$") * 10 > F.col("n_lines") * 3, size),
    ]


def cascade_order(docs: DataFrame, rules: list[Rule], text_col: str = "text",
                  sample_rows: int = 5_000, seed: int = 7) -> list[Rule]:
    """``rules`` in the order that rejects most per cost, judged on about ``sample_rows`` documents.

    The sample is summed up by which rules reject a document, so only one row per
    combination of rules comes back, and the choice at each step counts just the
    documents that the earlier rules let through. Ties keep the given order.
    """
    total = docs.count()
    if not total or not rules:
        return list(rules)
    sample = text_stats(docs.sample(fraction=min(1.0, sample_rows / total), seed=seed), text_col)
    failed = F.concat(*[F.when(r.fails, "1").otherwise("0") for r in rules])
    seen = [(x["failed"], x["n"], x["costs"]) for x in sample.groupBy(failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(r.cost.cast("double")) for r in rules]).alias("costs")).collect()]
    order, left = [], list(range(len(rules)))
    while left:
        worth = {k: sum(n for f, n, _ in seen if f[k] == "1") / (1 + sum(c[k] for _, _, c in seen)) for k in left}
        best = max(left, key=lambda k: (worth[k], -k))
        order.append(rules[best])
        left.remove(best)
        seen = [x for x in seen if x[0][best] == "0"]
    return order


def apply_rules(stats: DataFrame, rules: list[Rule], out: str = "rejected_by") -> DataFrame:
    """Add ``out``: the first rule that rejects the document, NULL for documents to keep."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.fails, rule.name).otherwise(verdict)
    return stats.withColumn(out, verdict)


def quality_filter(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None,
                   sample_rows: int = 5_000) -> DataFrame:
    """``docs`` with the counts of ``text_stats`` and ``rejected_by``, NULL where a document is kept.

    All rows stay. NULL, empty and blank texts have no words; the default rules reject
    them for their word length. Repeated rows are judged alike.
    """
    order = cascade_order(docs, rules or default_rules(text_col), text_col, sample_rows)
    return apply_rules(text_stats(docs, text_col), order)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its counts, whether it is too short or too repetitive, and whether it is kept."""
    judged = quality_filter(read_table(spark, base, "documents").select("doc_id", "text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")
