"""Operators that compare or arrange many documents, on small made-up tables."""

import json
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import  shards, source_mix, tool_calls


def grams(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("counts", [[5, 3, 2], [7, 1, 1, 1], [1, 1], [100, 1, 37], [0, 4]])
def test_no_source_is_a_block_ahead_or_behind(counts):
    places, length = source_mix.interleave(counts), sum(counts)
    assert sorted(x for p in places for x in p) == list(range(length))
    for n, own in zip(counts, places):
        assert all(abs(sum(x < t for x in own) - t * n / length) < 1 for t in range(length + 1))


def test_mix_keeps_all_documents_and_the_weights(spark):
    sources = ["big"] * 900 + ["small"] * 300 + [None] * 30
    frame = spark.createDataFrame([(k, s, -k) for k, s in enumerate(sources)], "doc_id long, source string, n_ int")
    mixed = source_mix.mix_sources(frame, {"big": 2.0, "small": 1.0, None: 0.5}, block_docs=10).orderBy("mix_block", "mix_place").collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(len(sources)))
    blocks = defaultdict(set)
    for r in mixed:
        blocks[r["mix_block"]].add(r["source"])
    assert all(len(s) == 1 for s in blocks.values()) and sorted(blocks) == list(range(123))
    first = [next(iter(blocks[k])) for k in range(21)]
    assert [first.count(s) for s in ("big", "small", None)] == [12, 6, 3]
    assert source_mix.in_mixed_order(frame).columns == frame.columns
    assert source_mix.mix_sources(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        source_mix.mix_sources(frame, {"big": 0.0})


@pytest.mark.parametrize("blocks, weights", [
    ([30_011, 2_000, 2, 7], [3.0, 1.0, 0.001, 1.0]), ([156_000, 78_000], [2.0, 1.0]), ([40_000, 20], [0.9995, 0.0005]),
    ([2910, *[270] * 19], [2910 ** 0.5, *[270 ** 0.5] * 19])])
def test_long_schedules_place_every_block_once_and_keep_the_weights(blocks, weights):
    places = source_mix.interleave(blocks, weights)
    assert [len(p) for p in places] == blocks and sorted(x for p in places for x in p) == list(range(sum(blocks)))
    total = sum(weights)
    until = min(n * total / w for n, w in zip(blocks, weights))  # the first source is used up here
    for w, own in zip(weights, places):
        for i, place in enumerate(own):
            if place + 1 <= until:  # just before and just after each block
                assert i - place * w / total > -1 - 1e-6 and i + 1 - (place + 1) * w / total < 1 + 1e-6


def test_shards_are_even_and_keep_copies_together(spark):
    pick = random.Random(8)
    texts = ["same text"] * 60 + [None, "", ""] + ["é" * pick.randint(1, 400) + str(k) for k in range(500)]
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, group_ int")
    rows = shards.shard_documents(frame, 8).collect()
    assert len(rows) == len(texts) and all(r["size"] == len((r["text"] or "").encode()) + 16 for r in rows)
    slots, loads, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
        places[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(loads) == 8
    assert max(loads.values()) - min(loads.values()) < 100 and all(len(p) == 1 for p in places.values())
    assert shards.shard_documents(frame.limit(0), 8).count() == 0


def test_each_shard_read_by_slot_follows_the_target_weights(spark):
    # Weights are the square roots of 6400 and 1600, so every third document is from the small source until it is used up.
    frame = spark.range(8000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
                                     F.when(F.col("id") % 5 == 0, "small").otherwise("big").alias("source"))
    stages = dict(corpus_pipeline.STAGES)
    dealt = stages["sharded"](spark, stages["mixed_sources"](spark, frame, ""), "")
    assert dealt.columns == [*frame.columns, "size", "shard", "slot"]
    found = defaultdict(list)
    for r in dealt.orderBy("shard", "slot").collect():
        found[r["shard"]].append(r["source"])
    assert len(found) == 40 and sum(map(len, found.values())) == 8000
    small = [sum(s == "small" for s in own[:100]) for own in found.values()]
    assert all(18 <= n <= 50 for n in small) and 31 <= sum(small) / 40 <= 36
    assert all("small" not in own[150:] for own in found.values())


def test_small_groups_are_dealt_in_bundles(spark, monkeypatch):
    monkeypatch.setattr(shards, "GRAIN", 2)
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    loads = [r[1] for r in shards.shard_documents(frame, 4).groupBy("shard").sum("size").collect()]
    assert len(loads) == 4 and max(loads) - min(loads) < 200


def test_odd_arguments_and_schemas_give_a_problem():
    # Made-up arguments and schemas.
    whole = '{"type": "object", "properties": {"n": {"type": "integer"}}}'
    cases = [('{"n": 1%s}' % ("0" * 400), whole, None), ('{"n": 1.5}', whole, "arguments do not fit the schema"), ('{"n": 2.0}', whole, None),
             ('{"n": %s1%s}' % ("[" * 1500, "]" * 1500), whole, "arguments are not JSON"), ('{"n": NaN}', whole, "arguments are not JSON"),
             ('{"n": 1}', "{no schema", "the tool's schema cannot be read"), ('{"n": 1}', '{"properties": 3}', "the tool's schema cannot be read"),
             (None, whole, "arguments are not JSON"), ('{"n": 1}', None, "unknown tool")]
    found = tool_calls.check_arguments(pd.Series([c[0] for c in cases]), pd.Series([c[1] for c in cases]))
    assert [p if isinstance(p, str) else None for p in found["problem"]] == [c[2] for c in cases]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # A made-up conversation with tool calls.
    schema = json.dumps({"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}},
                         "additionalProperties": False})
    ref = lambda c: json.dumps({"q": {"$result": c}})
    calls = [(1, 1, "b", "find", ref("a")), (1, 1, "a", "find", '{"q": "x",  "n": 2}'), (1, 1, "c", "find", ref("b")),
             (1, 1, "d", "find", '{"n": 2}'), (1, 1, "e", "find", '{"q": 3}'), (1, 1, "f", "other", "{}"), (1, 1, "g", "find", "{"),
             (1, 1, "h", "find", ref("i")), (1, 1, "i", "find", ref("h")), (1, 1, "j", "find", '{"q": "é"}'),
             (2, 0, "a", "find", '{"q": "y"}'), (None, 0, "a", "find", '{"q": "z"}'), (1, 1, "a", "find", '{"q": "x",  "n": 2}')]
    results = [(1, c, f"result {c}") for c in "abcdefghi"] + [(2, "a", None), (5, "a", "nobody asked")]
    messages = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, 0, None, "yo")]
    rows = tool_calls.format_conversations(
        spark.createDataFrame(messages, "conv_id long, turn int, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("find", schema)], "name string, schema string")).collect()
    asked = {r["call_id"]: r for r in rows if r["conv_id"] == 1 and r["part"] == 0 and r["call_id"]}
    assert len(asked) == 10 and [asked[c]["level"] for c in "abc"] == [0, 1, 2]
    problems = {c: r["problem"] for c, r in asked.items() if r["problem"]}
    assert problems == {"d": "arguments do not fit the schema", "e": "arguments do not fit the schema", "f": "unknown tool",
                        "g": "arguments are not JSON", "h": "needs cannot be met", "i": "needs cannot be met", "j": "no result"}
    assert asked["a"]["message"] == ('{"role":"assistant","tool_calls":[{"function":{"arguments":"{\\"n\\":2,\\"q\\":\\"x\\"}",'
                                     '"name":"find"},"id":"a","type":"function"}]}')
    for r in rows:
        assert tool_calls.canonical(json.loads(r["message"])) == r["message"]
    answers = {(r["conv_id"], r["call_id"]): json.loads(r["message"]) for r in rows if r["part"] == 1}
    assert answers[1, "b"] == {"role": "tool", "content": "result b", "tool_call_id": "b"} and answers[2, "a"]["content"] == ""
    assert [r["problem"] for r in rows if r["conv_id"] is None] == ["no identifier"]


@pytest.mark.parametrize("with_turn", [True, False])
def test_every_call_and_result_stays_when_identifiers_repeat(spark, with_turn):
    # A made-up conversation that numbers its calls anew in each turn.
    ref = '{"q":{"$result":"1"}}'
    calls = [(1, 1, "1", "find", '{"q":"a"}'), (1, 3, "1", "find", ref), (1, 3, "2", "find", ref), (1, 5, "1", "find", "{broken")]
    results = [(1, 1, "1", "z"), (1, 3, "1", "y"), (1, 3, "2", "x"), (1, 5, "1", "w"), (1, 5, "9", "v"), (1, 5, None, "u")]
    given = spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string")
    rows = tool_calls.format_conversations(
        spark.createDataFrame([], "conv_id long, turn int, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        given if with_turn else given.drop("turn"),
        spark.createDataFrame([("find", "{}")], "name string, schema string")).collect()
    asked = {(r["turn"], r["call_id"]): json.loads(r["message"])["tool_calls"][0]["function"]["arguments"] for r in rows if r["part"] == 0}
    assert asked == {(t, c): a for _, t, c, _, a in calls}
    told = {json.loads(r["message"])["content"]: (r["turn"], r["call_id"], r["problem"]) for r in rows if r["part"] == 1}
    loose = 5 if with_turn else None
    assert told == {"z": (1, "1", None), "y": (3, "1", None), "x": (3, "2", None), "w": (5, "1", "arguments are not JSON"),
                    "v": (loose, "9", "no call"), "u": (loose, None, "no identifier")}
    assert {(r["turn"], r["call_id"]): r["level"] for r in rows if r["part"] == 0} == {
        (1, "1"): 0, (3, "1"): 1, (3, "2"): 2, (5, "1"): 0}
