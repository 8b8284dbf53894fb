"""Benchmark matches against a plain search for every window."""

import random
import re

from samples import documents, words

from ringlens.llm import contamination as operator

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def cut(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    wanted = {}
    for item_id, text in items:
        w = cut(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            wanted.setdefault(tuple(w[i : i + 10]), set()).add(item_id)
    lengths = {len(w) for w in wanted}
    out = []
    for doc_id, text in docs:
        w, hit, found = cut(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in wanted:
                    hit |= set(range(i, i + n))
                    found |= wanted[tuple(w[i : i + n])]
        out.append((doc_id, len(w), len(hit), sorted(x for x in found if x is not None)))
    return sorted(out, key=str)


def run(spark, docs, items):
    found = operator.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    return found.collect()


def test_hits_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    items = [(f"i{n}", " ".join(words(rng, rng.randrange(1, 40), 60))) for n in range(30)] + [("i3", "w1, W2 w3."), (None, "one two"), ("none", None), ("dot", "...")]
    docs = documents(families=2)
    for n in range(40):
        parts = [" ".join(words(rng, 30, 60)), rng.choice(items)[1] or "", rng.choice(items)[1] or ""]
        docs.append((1000 + n, ", ".join(parts).upper() if n % 3 else " ".join(parts[::-1])))
    docs.append((1000, docs[-1][1]))
    plain = expected(docs, items)
    for block in (5000, 7):
        monkeypatch.setattr(operator, "BLOCK", block)
        assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in run(spark, docs, items)), key=str) == plain


def test_a_task_prepares_each_block_once(spark, monkeypatch):
    made = []

    class Counted(operator._Queries):
        def __init__(self, texts):
            made.append(len(texts))
            super().__init__(texts)

    monkeypatch.setattr(operator, "BLOCK", 10)
    monkeypatch.setattr(operator, "_Queries", Counted)
    steps = []
    frame = type(spark.range(1))
    whole = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, f, schema: (steps.append((df, f)), whole(df, f, schema))[1])
    index = operator.build_index(spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string").repartition(2))
    items = spark.createDataFrame([(f"i{n}", f"a b c{n}") for n in range(30)], "item_id string, text string")
    operator.find_matches(index.union(index), items)
    # the task's function, run here over all rows as one task
    pairs, search = steps[-1]
    list(search(iter(pairs.toArrow().to_batches(max_chunksize=1))))
    assert sum(made) == 30 and len(made) <= 3


def test_a_passage_with_inserted_words_is_a_near_match(spark):
    passage = [f"p{i}" for i in range(10)]
    docs = [(1, " ".join(passage[:5] + ["very", "much"] + passage[5:])), (2, " ".join(passage[:9])), (3, " ".join(passage))]
    found = {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in run(spark, docs, [("a", " ".join(passage))])}
    assert found == {1: (0, ["a"]), 2: (0, []), 3: (10, ["a"])}


def test_empty_tables(spark):
    assert run(spark, [], [("a", "some words")]) == []
    assert [r["n_hit"] for r in run(spark, [(1, "some words")], [])] == [0]
