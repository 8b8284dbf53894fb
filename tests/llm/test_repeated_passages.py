"""Removed words against a plain search for every window."""

import random
import re

import pytest
from samples import documents, words

from ringlens.llm import repeated_passages as operator

SCHEMA = "doc_id long, text string"


def expected(rows):
    cut = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in cut:
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in cut:
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(9)
    passages = [" ".join(words(rng, n, 9000)) for n in (49, 50, 51, 70, 200)]
    rows = documents(families=4)
    for n in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(words(rng, rng.randrange(1, 60), 9000)) for _ in range(5)]
        rows.append((500 + 7 * n % 81, "\n".join(parts)))
    rows += [(900, rows[-1][1]), (900, rows[-1][1]), (900, passages[4]), (901, "a " * 200), (902, "a " * 120)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("group_bytes,common", [(4_000_000, 1 << 17), (3000, 1 << 17), (3000, 8)])
def test_removed_words_equal_a_plain_search(spark, monkeypatch, group_bytes, common):
    monkeypatch.setattr(operator, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(operator, "COMMON", common)
    rows = made_up_rows()
    found = operator.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == expected(rows)
    assert all(sum(x["last"] - x["first"] + 1 for x in r["removed"]) == r["n_removed"] for r in found)


def test_windows_are_told_apart_by_every_byte_of_their_hashes(spark, monkeypatch):
    whole = operator.windows

    def alike(hashes, first, n):
        at, keys = whole(hashes, first, n)
        return at, keys << operator.np.uint64(48) if n == operator.WINDOW else keys

    monkeypatch.setattr(operator, "windows", alike)
    monkeypatch.setattr(operator, "GROUP_BYTES", 1)
    shared = " ".join(f"s{i}" for i in range(45))
    rows = [(d, " ".join([f"a{d}"] * 10 + [shared] + [f"b{d}"] * 10)) for d in range(4)]
    found = operator.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["n_removed"] for r in found] == [0] * 4


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(60))
    found = operator.remove_repeats(spark.createDataFrame([(None, text), (3, text), (4, text), (5, None)], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (3, 0), (4, 60), (5, 0)]
    assert operator.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
