"""Apportionment against dealing seat by seat; targets and takings of made-up sources."""

import random
from collections import defaultdict

import pytest

from ringlens.llm import mixing


def dealt(weights, seats):
    won = dict.fromkeys(weights, 0)
    for _ in range(seats):
        best = max(sorted(weights), key=lambda p: weights[p] / (2 * won[p] + 1))
        won[best] += 1
    return won


def test_quotas_equal_dealing_seat_by_seat(spark):
    rng = random.Random(4)
    groups = {g: ({p: rng.choice([1, 2, 5, 5, 40, 3000]) * (p + 1) for p in range(rng.randrange(1, 12))}, rng.randrange(0, 900)) for g in range(25)}
    rows = [(g, p, w, seats) for g, (weights, seats) in groups.items() for p, w in weights.items()] + [(99, 0, 0, 5)]
    found = mixing.apportion(spark.createDataFrame(rows, "g long, p long, w long, n long"), ["g"], "p", "w", "n").collect()
    assert {(r["g"], r["p"]): r["quota"] for r in found} == {(g, p): n for g, (w, s) in groups.items() for p, n in dealt(w, s).items()} | {(99, 0): 0}


def test_targets_are_capped_and_the_excess_is_shared(spark):
    rows = [("a", 10, 1), ("b", 1000, 2), ("c", 100, 3), (None, 5000, 1), ("z", 0, 2)]
    found = {r["source"]: r["target"] for r in mixing.targets(spark.createDataFrame(rows, "source string, source_size long, weight int")).collect()}
    assert found == pytest.approx({"a": 30, "c": 300, "b": 3000, "z": 0, None: 2780})


@pytest.mark.parametrize("shard_words", [1_000_000, 900])
def test_takings_meet_the_targets(spark, monkeypatch, shard_words):
    monkeypatch.setattr(mixing, "SHARD_WORDS", shard_words)
    rng = random.Random(6)
    rows = [(i, rng.choice(["big"] * 6 + ["small", "tiny", None]), " ".join(["w"] * rng.choice([0, 1, 30, 200, 900]))) for i in range(400)]
    rows += [(7, "big", "one two"), (7, "big", "one two"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", mixing.word_count(mixing.F.col("text")))
    mixed = mixing.mix(docs, mixing.targets(mixing.cycled_weights(docs)))
    found = mixed.collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mixed.collect()))
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["size"] == len((r["text"] or "").split())
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    for source, words in taken.items():
        assert abs(words - target[source]) <= max(0.05 * target[source], 2 * mixing.BLOCK_WORDS)
    # columns that share a name with those of the mix come through unchanged
    named = docs.drop("size").selectExpr("*", "doc_id AS size", "'t' AS target", "3 AS copies", "'x' AS id", "struct(doc_id) AS take")
    texts = mixing.mixed_texts(named)
    assert texts.columns == named.columns
    rows = texts.collect()
    assert sum(len(r["text"].split()) for r in rows) == sum(taken.values())
    assert all((r["size"], r["target"], r["copies"], r["id"]) == (r["doc_id"], "t", 3, "x") for r in rows)


def test_repeated_rows_keep_their_number(spark):
    one, two, three = (" ".join([w] * 40) for w in ("one", "two", "three"))
    rows = [(1, "a", one)] * 5 + [(2, "a", two), (None, "a", three), (0, "a", three)]
    texts = mixing.mixed_texts(spark.createDataFrame(rows + [(3, "a", None)], "doc_id long, source string, text string"))
    assert sorted(map(str, texts.collect())) == sorted(map(str, spark.createDataFrame(rows, texts.schema).collect()))


@pytest.mark.parametrize("target", [200, 300, 500, 600])
def test_small_sources_meet_targets_beyond_their_size(spark, target):
    docs = spark.createDataFrame([(i, "small" if i < 4 else "big", 50) for i in range(104)], "doc_id long, source string, size long")
    sources = spark.createDataFrame([("small", 200, float(target)), ("big", 5000, 5000.0)], "source string, source_size long, target double")
    taken = sum(r["taken"] for r in mixing.mix(docs, sources).collect() if r["source"] == "small")
    assert abs(taken - target) <= mixing.BLOCK_WORDS / 2


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix(docs, mixing.targets(mixing.cycled_weights(docs))).count() == 0
