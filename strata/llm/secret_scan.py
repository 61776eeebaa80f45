"""Finding secrets in documents.

Three patterns find credentials that announce themselves: assignments to names such as
``password`` or ``api_key``, cloud access keys, and long hexadecimal runs. A fourth test
needs no pattern: a byte-pair vocabulary covers ordinary words with few tokens, so a long
run of letters and digits that needs many tokens for its length is a random string. Known
digests and identifiers (hexadecimal digests, UUIDs, plain numbers, dates, words joined
by hyphens or underscores) are random or rare by nature, so the test leaves them out. Where a
run as a whole looks ordinary, the parts between its signs are tested too, as a readable label may
stand before a short key.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

# How the vocabulary splits text before looking up byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

# Kinds of spans, in the order in which spans starting at the same place are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
LONG_RUN = 20  # from here on, a run of letters alone can be random
PART = re.compile(r"[A-Za-z0-9+]{16,}")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=-]+"
    r"|[A-Z]?[a-z]+(?:[_/=+-]+[A-Z]?[a-z]+)+")

SPANS = "array<struct<kind:string,start:int,end:int>>"


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def find_spans(text: str, encoder, max_chars_per_token: float) -> list[tuple[str, int, int]]:
    """All secret spans of one text as (kind, start, end), in code points, end exclusive."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    is_random = lambda run: len(run) < max_chars_per_token * len(encoder.encode_ordinary(run))
    # Announced secrets and runs both come in order of place, so one walk finds where they meet.
    announced, at, reach = sorted((a, b) for _, a, b in found), 0, 0
    for m in RUN.finditer(text):
        while at < len(announced) and announced[at][0] < m.end():
            reach, at = max(reach, announced[at][1]), at + 1
        if reach > m.start() or KNOWN.fullmatch(m[0]):
            continue
        if len(m[0]) >= LONG_RUN and is_random(m[0]):
            found.append(("random", m.start(), m.end()))
            continue
        found += [("random", p.start(), p.end()) for p in PART.finditer(text, m.start(), m.end())
                  if not WORD.fullmatch(p[0]) and not KNOWN.fullmatch(p[0]) and is_random(p[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets",
                 vocabulary: str | None = None, max_chars_per_token: float = 2.0) -> DataFrame:
    """``docs`` with column ``out``: the secret spans (kind, start, end) of each text.

    ``vocabulary`` is a byte-pair rank file (default: ``byte_bpe_50k.tiktoken`` in the
    folder named by TOKENIZER_DIR). It is read once here and sent to the workers. Every
    text is scanned whole; NULL and empty texts give an empty list, and other columns
    pass through. An existing column named ``out`` is replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(ranks.value)
        for texts in batches:
            yield pd.Series([
                [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "", encoder, max_chars_per_token)]
                for t in texts], dtype=object)

    return docs.withColumn(out, scan(F.col(text_col)))


def span_list(spans, kinds=KINDS):
    """Spans of the given kinds written as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of each announced kind, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_list(F.col("secrets"), KINDS[:3]), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"))
