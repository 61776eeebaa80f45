"""Operators on addresses, words and phrases, compared with plain Python on small made-up inputs."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import collocations, spelling, url_filter

ALPHABET = "abcdefghijklmnopqrstuvwxyzßàéüÉ×"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit_apart(w, word)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("symbols", [None, 2, 9])
def test_spelling_groups_equal_a_comparison_of_all_words(spark, symbols):
    pick = random.Random(11)
    words = {"".join(pick.choices(ALPHABET[:6] + "é×", k=pick.randint(5, 7))) for _ in range(150)}
    for word in list(words):  # neighbours, and neighbours of neighbours
        for _ in range(3):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "é", "a", "ab"]) + word[at + pick.randint(0, 1):]
            words.add(word or "a")
    counts = {w: pick.choice([3, 3, 4, 8, 9, 17, 40, 90, 200]) for w in words}
    counted = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, near int")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_groups(counted, symbols=symbols).collect()}
    assert found == plain_groups(counts)
    assert any(root not in (word, form) for word, (form, root, *_) in found.items())


def test_chains_of_forms_lead_to_one_root(spark):
    chain = ["abcde" + "x" * i for i in range(12)]
    counted = spark.createDataFrame([(w, 3 * 2 ** (12 - i)) for i, w in enumerate(chain)], "word string, n long")
    assert {r["root"] for r in spelling.spelling_groups(counted).collect()} == {"abcde"}
    assert spelling.spelling_groups(counted.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_groups(counted, times=1)


def test_vocabulary_counts_letter_runs(spark):
    texts = [None, "", "123 --", "Größe GRÖSSE größe,größe\nnáive", "École École école " * 2, "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = Counter(run for t in texts for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    found = spelling.vocabulary(spelling.letter_runs(docs), 2, 1)
    assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in runs.items() if len(w) >= 2}


def plain_collocations(rows, least, top):
    """Every phrase counted on its own. ``rows`` holds (text, lang)."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        wanted = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p, c in wanted.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and c >= wanted[p[i:j]]}
        scores = []
        for p in wanted.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scores.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scores)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("budget, slice_words", [(2_000_000, 500_000), (60, 500_000), (300, 50)])
def test_collocations_equal_a_count_of_all_phrases(spark, monkeypatch, budget, slice_words):
    pick = random.Random(5)
    vocabulary = ["the", "a", "of", "The", "naïve", "new", "york", "\x01", "漢字", "a-b", " "] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    ends = [" ", " ", " ", " \t ", ". ", ",", "\n", "\r\n"]
    texts = ["".join(w + pick.choice(ends) for w in pick.choices(vocabulary, weights, k=pick.randint(1, 120))) for _ in range(60)]
    texts += [None, "", " . ", "new york city hall " * 40, "a " * 3000] + ["one passage that many texts share word for word"] * 30
    rows = [(t, pick.choice(["en", "de", None, ""])) for t in texts]
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, a int")
    if slice_words != collocations.SLICE_WORDS:  # workers import the module anew, so cut the slices here
        monkeypatch.setattr(collocations, "SLICE_WORDS", slice_words)
        import pandas as pd
        batch = pd.DataFrame({"lang": "en", "text": [(t or "").encode() for t in texts]})
        parts = [(words, repeated) for _, words, repeated in collocations.slices([batch])]
        whole = [w for t in texts for w in [*collocations.text_words((t or "").encode()), b"."]]
        assert [w for words, repeated in parts for w in words[:len(words) - repeated]] == whole and len(parts) > 50
    found = collocations.collocations(docs, least=4, top=50, budget=budget)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 4, 50)


def test_collocation_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame([("en", "x y", 4 * 10 ** 12)], "lang string, phrase string, a long")
    parts = spark.createDataFrame([("en", "x", 5 * 10 ** 12 + 1), ("en", "y", 7 * 10 ** 12 + 3)], "lang string, phrase string, a long")
    totals = spark.createDataFrame([("en", 9 * 10 ** 15 + 7)], "lang string, n long")
    expected = 1000 * 4 * 10 ** 12 * (9 * 10 ** 15 + 7) // ((5 * 10 ** 12 + 1) * (7 * 10 ** 12 + 3))
    assert collocations.scored(phrases, parts, totals).first()["score"] == expected


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0


# Made-up addresses.
ADDRESSES = [None, "", "no address", "://", "HTTPS://Shop.EXAMPLE.org/es/1?q=://x/y", "http://example.org", "http://org/",
             "ftp://a.example.org/en/17#top", "http://example.org/en/27", "http://notexample.org/es/", "http://x.com/de/\n2",
             "http://x.com:80/de/2", "http://x.net/%41?a=1&b", "http://é.com/fr/?"]


def test_rules_settle_addresses(spark):
    pages = spark.createDataFrame([(i, u, "old", 7) for i, u in enumerate(ADDRESSES)], "page_id long, url string, host string, RULE int")
    found = url_filter.judge_urls(pages, url_filter.PAGE_RULES).orderBy("page_id").collect()
    assert found[0].asDict().keys() == {"page_id", "url", "host", "path", "rule", "verdict", "block_score"}
    assert [(r["host"], r["path"]) for r in found] == [
        ("", ""), ("", ""), ("", ""), ("", ""), ("shop.example.org", "/es/1"), ("example.org", ""), ("org", "/"),
        ("a.example.org", "/en/17"), ("example.org", "/en/27"), ("notexample.org", "/es/"), ("x.com", "/de/\n2"),
        ("x.com:80", "/de/2"), ("x.net", "/%41"), ("é.com", "/fr/")]
    rules = [r["rule"] for r in found]
    assert rules == [None] * 4 + ["example.org/es/", None, "org/", "example.org/en/1", "org/", "org/", "com/de/", None, None, "com/fr/"]
    assert all(r["verdict"] == url_filter.PAGE_RULES[r["rule"]] for r in found if r["rule"])
    assert all(r["verdict"] in ("allow", "block") for r in found)
    assert url_filter.judge_urls(pages.limit(0), url_filter.PAGE_RULES).count() == 0
    for rules, verdict in (({}, "allow"), ({"org/": "block"}, "block"), ({"org/": "allow"}, "allow")):
        assert {r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()} == {verdict}


def test_trees_judge_addresses_without_a_rule(spark):
    pick = random.Random(2)
    junk = lambda: "http://%s.info/%s?%s" % ("".join(pick.choices("abcxyz0123456789-", k=24)), "/".join(pick.choices("0123456789", k=6)),
                                             "&".join(f"p{i}={pick.random()}" for i in range(5)))
    good = lambda: "https://%s.info/%s" % (pick.choice(["news", "garden", "museum", "library"]), pick.choice(["about", "opening-hours", "team/contact"]))
    rows = [(i, junk() if i % 2 else good(), i % 2) for i in range(1200)]
    # The first two thirds lie below one of two settled domains.
    rows = [(i, u.replace(".info", (".bad" if bad else ".fine") + ".info") if i < 800 else u, bad) for i, u, bad in rows]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int")
    found = url_filter.judge_urls(pages, {"bad.info/": "block", "fine.info/": "allow"}).where("page_id >= 800").collect()
    assert len(found) == 400 and all(r["rule"] is None for r in found)
    assert sum((r["verdict"] == "block") == bool(r["bad"]) for r in found) >= 380


def test_suffixes_travel_without_repeated_beginnings():
    names = np.array([b".", b"", b"a", b"b", b"c"], dtype=object)
    rows = np.array([[2, 3, 0, 0, 0], [2, 3, 4, 0, 0], [2, 4, 3, 3, 3], [3, 4, 0, 0, 0]], np.int32)
    text = collocations.packed(names, rows)
    assert text == b"a b . . .   c . .  c b b b b c . . ."
    codes = collocations.Codes()
    back = collocations.unpacked(text, codes)
    assert (np.array(list(codes), dtype=object)[back] == names[rows]).all()


def test_suffixes_are_deflated_before_they_are_grouped(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = spark.createDataFrame([("en", " ".join(pick.choices(words, k=20_000)).encode())], "lang string, text binary")
    frequent = collocations.frequent_filter(collocations.word_counts(texts), 1)
    rows = collocations.grouped_suffixes(texts, frequent, set(), 4).collect()
    sent = sum(len(r["suffixes"]) for r in rows)
    codes = collocations.Codes()
    plain = [zlib.decompress(r["suffixes"]) for r in rows]
    assert sum(len(collocations.unpacked(text, codes)) for text in plain) == sum(len(r["counts"]) for r in rows) > 19_000
    assert sent < 0.6 * sum(map(len, plain))
