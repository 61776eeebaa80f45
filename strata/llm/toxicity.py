"""Tagging toxic words with a linear-chain conditional random field.

Labels say only whether a document is toxic, so token labels come first: a word is labelled
toxic where it stands in a toxic document and occurs in toxic documents far more often than
chance allows for any word of the vocabulary. The field then learns from these labels how
strongly each grade of word, and a toxic neighbour, speak for a toxic word.

For a new text, the forward-backward algorithm gives each word its probability of being
toxic. The expected number of toxic words becomes the document's score, by a logistic curve
fitted to the document labels, and the likely words are reported with their places.
Texts are tagged in runs of ``RUN`` words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import id_fold
from strata.sources.tables import read_table

RUN = 64
WORD = re.compile(r"[^\W\d_]+")
# Log odds of standing in a toxic document, from which a word belongs to grade 1, 2, 3.
GRADES = (2.0, 3.5, 5.0)
TAGS = "score double, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ToxicityModel:
    grades: dict[str, int]    # grade of a word, or of a word beginning (written with a star); all others have 0
    emission: np.ndarray      # per grade: how much it speaks for a toxic word
    transition: np.ndarray    # how well tag [i] is followed by tag [j]
    curve: tuple[float, float]


def lowered(text: str) -> str:
    """``text`` in lower case, as long as before: the one letter that would become two becomes ``i``."""
    return text.replace("\u0130", "i").lower()


def beginnings(word: str) -> list[str]:
    """The beginnings of a word that stand for its inflected and compound forms."""
    return [word[:k] + "*" for k in range(4, min(len(word), 8) + 1)]


def word_grades(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Grades of the words and beginnings whose excess in toxic texts beats chance over the whole vocabulary."""
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return {}
    counts = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic):
        words = set(WORD.findall(lowered(text)))
        counts[bool(label)].update(words.union(*map(beginnings, words)))
    bar = math.log(len(counts[True].keys() | counts[False].keys()) + 1) + 2
    result = {}
    for word, a in counts[True].items():
        b = counts[False][word]
        share = (a + b) / (n_toxic + n_clean)
        gain = a * math.log(a / n_toxic / share) + (b * math.log(b / n_clean / share) if b else 0)
        odds = math.log((a + 0.5) / (n_toxic + 1)) - math.log((b + 0.5) / (n_clean + 1))
        if gain > bar and odds >= GRADES[0]:
            result[word] = sum(odds >= g for g in GRADES)
    return result


class Grader(dict):
    """Looks up the grade of a word, the highest of its own and its beginnings', and remembers it."""

    def __init__(self, grades: dict[str, int]):
        super().__init__()
        self.grades = grades

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = grade = max(self.grades.get(x, 0) for x in [word, *beginnings(word)])
        return grade


def runs_of(text: str, grades: Grader) -> np.ndarray:
    """The grades of a text's words in rows of ``RUN``; places after the last word hold -1."""
    found = [grades[w] for w in WORD.findall(lowered(text))]
    return np.array(found + [-1] * (-len(found) % RUN), np.int8).reshape(-1, RUN)


def marginals(runs: np.ndarray, emission: np.ndarray, transition: np.ndarray):
    """For each place its probability of a toxic tag, for neighbouring places those of both tags,
    and the log partition function of each run, by forward-backward."""
    n, size = runs.shape
    weight = np.exp(transition)
    there = runs >= 0
    local = np.ones((n, size, 2))
    local[..., 1] = np.where(there, np.exp(emission[np.maximum(runs, 0)]), 0.0)
    forward, scale = np.zeros((n, size, 2)), np.ones((n, size))
    for t in range(size):
        now = local[:, t] * (forward[:, t - 1] @ weight if t else 1.0)
        scale[:, t] = now.sum(axis=1)
        forward[:, t] = now / scale[:, t, None]
    backward = np.ones((n, size, 2))
    for t in range(size - 2, -1, -1):
        backward[:, t] = (local[:, t + 1] * backward[:, t + 1]) @ weight.T / scale[:, t + 1, None]
    single = forward * backward
    pair = (forward[:, :-1, :, None] * weight * (local[:, 1:] * backward[:, 1:])[:, :, None, :] / scale[:, 1:, None, None])
    return single[..., 1] * there, pair, np.log(scale).sum(axis=1)


def fit_field(runs: np.ndarray, tags: np.ndarray, times: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights of highest penalised likelihood; row k of ``runs`` counts ``times[k]`` times."""
    params = np.concatenate([np.full(len(GRADES) + 1, -2.0), np.zeros(4)])
    size, moment = np.zeros_like(params), np.zeros_like(params)
    grade = [(runs == g) for g in range(len(GRADES) + 1)]
    follows = (runs[:, 1:] >= 0)
    seen = np.array([(tags * g).sum(axis=1) @ times for g in grade] + [
        ((tags[:, :-1] == i) & (tags[:, 1:] == j) & follows).sum(axis=1) @ times for i in (0, 1) for j in (0, 1)])
    for step in range(1, steps + 1):
        single, pair, _ = marginals(runs, params[:-4], params[-4:].reshape(2, 2))
        pairs = ((pair * follows[..., None, None]).sum(axis=1) * times[:, None, None]).sum(axis=0)
        expected = np.array([(single * g).sum(axis=1) @ times for g in grade] + list(pairs.ravel()))
        slope = (seen - expected) / max(1.0, tags.sum(axis=1) @ times) - 0.002 * params
        moment = 0.9 * moment + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        params = params + 0.2 * (moment / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return params[:-4], params[-4:].reshape(2, 2)


def tag(texts: list[str], model: ToxicityModel, grades: Grader) -> list[np.ndarray]:
    """For each text, each word's probability of being toxic, beyond that of any ungraded word.

    Without this deduction, the faint doubts about many harmless words would add up in long
    texts. Places after the last word hold 0.
    """
    runs = [runs_of(t, grades) for t in texts]
    every = np.concatenate([np.zeros((1, RUN), np.int8), *runs])  # the first run stands for all without graded words
    special = (every > 0).any(axis=1)
    special[0] = True
    found = marginals(every[special], model.emission, model.transition)[0]
    result = np.zeros(every.shape)
    result[special] = np.maximum(found - found[0].max(), 0)
    ends = np.cumsum([1] + [len(r) for r in runs])
    return [result[a:b].ravel() for a, b in zip(ends, ends[1:])]


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on one feature, by Newton's method with a slight penalty."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w = w + np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, field_docs: int = 2_000) -> ToxicityModel:
    """Learn from at most ``max_docs`` labelled documents, those whose ids hash lowest.

    Word grades and the score curve use all of them, the field the first ``field_docs``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; NULL
    teaches nothing). Without labels of both kinds every text scores the share of toxic labels.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = sorted(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
                  .select(F.xxhash64("doc_id").alias("h"), "doc_id", "text", "toxic").collect(), key=lambda r: r[:2])
    texts, toxic = [r["text"] or "" for r in rows], np.array([r["toxic"] == 1 for r in rows], bool)
    grades = word_grades(texts, toxic)
    grader = Grader(grades)
    patterns: Counter = Counter()
    for text, label in zip(texts[:field_docs], toxic):
        for run in runs_of(text, grader):
            patterns[run.tobytes(), bool(label and (run > 0).any())] += 1
    emission, transition = np.full(len(GRADES) + 1, -8.0), np.zeros((2, 2))
    if grades:
        runs = np.stack([np.frombuffer(k, np.int8) for k, _ in patterns])
        tags = (runs > 0) & np.array([label for _, label in patterns])[:, None]
        emission, transition = fit_field(runs, tags, np.array(list(patterns.values()), float))
    model = ToxicityModel(grades, emission, transition, (0.0, 0.0))
    x = np.array([math.log(p.sum() + 0.01) for i in range(0, len(texts), 256) for p in tag(texts[i:i + 256], model, grader)])
    return ToxicityModel(grades, emission, transition, fit_curve(x, toxic.astype(float)) if len(x) else (0.0, -5.0))


def find_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with ``out``: the ``score`` (0 to 1) of each whole text and the ``spans`` of its toxic words.

    Spans are in code points, end exclusive. NULL, empty and wordless texts have no toxic
    word and get the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(TAGS)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        slope, level = shared.value.curve
        grades = Grader(shared.value.grades)
        for batch in batches:
            scores, spans = [], []
            for i in range(0, len(batch), 256):
                texts = [t or "" for t in batch.iloc[i:i + 256]]
                for text, each in zip(texts, tag(texts, shared.value, grades)):
                    scores.append(1 / (1 + math.exp(-np.clip(slope * math.log(each.sum() + 0.01) + level, -30, 30))))
                    likely = set(np.flatnonzero(each >= 0.5).tolist())
                    places = enumerate(WORD.finditer(lowered(text))) if likely else ()
                    spans.append([{"start": m.start(), "end": m.end()} for k, m in places if k in likely])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return docs.withColumn(out, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its toxicity score. A fifth of the documents is held out of training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text").withColumn("held_out", id_fold("doc_id", 5) == 0)
    model = train(docs.where(~F.col("held_out")), read_table(spark, base, "labels").where(id_fold("doc_id", 5) != 0))
    return find_toxicity(docs, model).select(
        "doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"))
