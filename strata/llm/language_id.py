"""Language identification in two steps: the language family first, then the language.

Languages of different families differ in most letter sequences and are easy to tell
apart; related ones share many. So linear support vector machines first separate the
families (each against the rest), and inside the chosen family one machine for every
pair of languages votes. All machines read the same features: the share of each hashed
three-byte sequence of the lower-cased text.

A machine's value for a text is the mean of its weights over the text's sequences, so a
text of any length is scored whole in one pass of table look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import id_fold, own_name
from strata.sources.tables import read_table

# Language families by ISO 639-1 code. A language not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
}
UNKNOWN = "und"
BINS = 1 << 13
NOT_WORD = re.compile(r"[\W\d_]+")


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members.split()), f"only {language}")


def sequence_bins(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of each text's words, one text after another, and where each text starts."""
    parts = [f"  {NOT_WORD.sub(' ', (t or '').lower())}  ".encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    code = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    bins = (code * np.uint32(2654435761)) >> np.uint32(32 - 13)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return bins, np.cumsum(sizes) - sizes


def shares(texts) -> np.ndarray:
    """One row of sequence shares per text, scaled to unit length."""
    rows = np.zeros((len(texts), BINS), np.float32)
    for k, text in enumerate(texts):
        rows[k] = np.bincount(sequence_bins([text])[0], minlength=BINS)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, y: np.ndarray, passes: int = 30, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, labels +1 and -1).

    Dual coordinate descent in a fixed order, each class weighing the same in total.
    """
    weight = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    ridge = 1 / (2 * cost * weight)
    norms = (x * x).sum(axis=1) + ridge
    alpha, w = np.zeros(len(y)), np.zeros(x.shape[1], np.float32)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            step = max(alpha[i] - (y[i] * float(w @ x[i]) - 1 + ridge[i] * alpha[i]) / norms[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += np.float32(step * y[i]) * x[i]
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Weights of all machines (``tables``, one column each) and what each one decides between."""

    languages: tuple[str, ...]
    families: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    tables: np.ndarray


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          per_language: int = 400) -> LanguageModel:
    """Fit the machines on at most ``per_language`` texts of each language.

    The texts are those whose ids hash lowest, found from ids and labels alone; only
    they are then read. Rows without text, letters or a label teach nothing.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (labelled.select("id", "lang").withColumn("r", F.row_number().over(rank))
              .where(F.col("r") <= per_language).select("id").distinct())
    rows = (labelled.join(F.broadcast(chosen), "id", "left_semi")
            .select("text", "lang", F.xxhash64("id", "text")).collect())
    rows = sorted((r for r in rows if has_letter(r[0])), key=lambda r: (r[1], r[2]))
    labels = np.array([r[1] for r in rows], dtype=object)
    languages = tuple(sorted(set(labels)))
    x = shares([r[0] for r in rows])
    own = np.array([family_of(lang) for lang in labels], dtype=object)
    families = tuple(sorted(set(own)))
    machines = [fit_svm(x, np.where(own == f, 1, -1)) for f in families] if len(families) > 1 else []
    pairs = tuple(p for f in families for p in combinations([g for g in languages if family_of(g) == f], 2))
    for a, b in pairs:
        these = np.isin(labels, (a, b))
        machines.append(fit_svm(x[these], np.where(labels[these] == a, 1, -1)))
    tables = np.stack(machines, axis=1) if machines else np.zeros((BINS, 0), np.float32)
    return LanguageModel(languages, families if len(families) > 1 else (), pairs, np.ascontiguousarray(tables, np.float32))


def decide(values: np.ndarray, model: LanguageModel) -> tuple[str, float]:
    """The language for one text's machine values, and how sure the deciding machines are (0 to 1)."""
    sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
    confidence, candidates = 1.0, model.languages
    if model.families:
        ranked = values[:len(model.families)]
        best = int(np.argmax(ranked))
        candidates = [g for g in model.languages if family_of(g) == model.families[best]]
        confidence = sure(ranked[best])
    votes = {g: (0, 0.0) for g in candidates}
    for (a, b), value in zip(model.pairs, values[len(model.families):]):
        if a in votes:
            winner = a if value >= 0 else b
            votes[winner] = (votes[winner][0] + 1, votes[winner][1] + abs(value))
    language = max(candidates, key=lambda g: votes[g])
    if votes[language][0]:
        confidence = min(confidence, sure(votes[language][1] / votes[language][0]))
    return language, float(confidence)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with ``out``: a struct of the predicted ``lang`` and its ``score`` from 0 to 1.

    NULL texts, texts without a letter, and all texts when nothing was learned are
    ``und`` with score 0. The label column is not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def values(texts: list[str]) -> np.ndarray:
        tables = shared.value.tables
        bins, starts = sequence_bins(texts)
        ends = np.append(starts[1:], len(bins))
        sums = np.add.reduceat(tables[bins], starts, axis=0) if tables.shape[1] else np.zeros((len(texts), 0))
        norms = [np.linalg.norm(np.bincount(bins[a:b], minlength=BINS)) for a, b in zip(starts, ends)]
        return sums / np.maximum(np.array(norms), 1e-9)[:, None]

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            result = []
            for i in range(0, len(texts), 64):
                part = [t or "" for t in texts.iloc[i:i + 64]]
                known = [has_letter(t) and bool(shared.value.languages) for t in part]
                result += [decide(v, shared.value) if k else (UNKNOWN, 0.0) for k, v in zip(known, values(part))]
            yield pd.DataFrame(result, columns=["lang", "score"])

    return docs.withColumn(out, identify(F.col(text_col)))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the predicted language. A quarter of the documents is held out of training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", id_fold("doc_id", 4) == 2)
    model = train(docs.where(~F.col("held_out")))
    return predict(docs.drop("lang"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def with_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                        least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a language learned from the labels of ``docs``.

    Dropped are NULL texts, texts without letters and texts that no machine claims
    (score below ``least_score``). Without any label nothing can be judged, so all rows stay.
    """
    model = train(docs, text_col, lang_col, id_col)
    if not model.languages:
        return docs
    found = own_name(docs, "language_")
    kept = predict(docs, model, text_col, found).where(
        (F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= least_score))
    return kept.drop(found)
