"""Near-duplicate groups against all pairs of full shingle sets."""

import re

import numpy as np
import pytest
from samples import documents

from ringlens.llm import near_duplicates as operator
from ringlens.llm.components import components

SCHEMA = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("block", [1000, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(operator, "BLOCK", block)
    rows = documents()
    found = operator.near_duplicates(spark.createDataFrame(rows, SCHEMA)).drop("body").collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(rows)


def test_look_alikes_without_links_leave_their_family(spark):
    """Pages of one template, each with its own third, and two linked pairs among them."""
    template = np.arange(1, 201)
    own = {k: np.arange(1000 * k, 1000 * k + 100) for k in range(1, 61)}
    pages = {k: np.concatenate([template, own[k]]) for k in own}
    pages[61] = np.concatenate([template, own[1][:80], np.arange(70000, 70020)])
    pages[62] = np.concatenate([template[:180], own[2][:60]])
    sets = spark.createDataFrame([(k, bytearray(np.sort(p).astype(np.uint64).tobytes())) for k, p in pages.items()], "key long, shingles binary")
    members = sets.selectExpr("1L AS family", "key AS component", "key")
    found = operator._split_families(members, sets).collect()
    assert {(r.family, r.key) for r in found} == {(1, 1), (1, 61), (2, 2), (2, 62)}


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    text = "these are seven words in one text"
    rows = [(5, text), (5, text), (2, text), (None, text), (7, "short"), (7, None)]
    found = operator.near_duplicates(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS key", "1 AS minima")).drop("body").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 3, 2, False), (5, 3, 2, False), (2, 3, 2, True), (None, 3, None, True), (7, 1, 7, True), (7, 0, 7, True)], key=str
    )
    assert operator.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (101, 100), (100, 100)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in (100, 101, 102)}
