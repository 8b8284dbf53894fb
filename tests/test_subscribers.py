"""Habits, similar people, cross-checks and profile versions on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from golden import INC, OUT
from ringlens.operators import behaviour, similar_people

CALLS = "user_mobile STRING, call_other_number STRING, call_start_time STRING, call_address STRING, call_time BIGINT, call_type_name STRING"


def number(n):
    return f"137{n:08d}"


def calls_frame(spark, rows):
    return spark.createDataFrame([(number(u), o if isinstance(o, str) else number(o), at, None, d, k) for u, o, at, d, k in rows], CALLS)


def test_similar_sets_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    sets = {u: {rng.choice([rng.randrange(12), rng.randrange(60), rng.randrange(900)]) for _ in range(rng.choice([1, 2, 3, 5, 10, 15, 40]))} for u in range(140)}
    sets |= {200: set(range(1000, 1003)), 201: {1002, 1003, 1004}, 202: set(range(1000, 1005)), 203: {1003}, 204: set(sets[3])}
    rows = spark.createDataFrame([(number(u), number(c)) for u, s in sets.items() for c in s], "user_mobile STRING, contact STRING")
    for least in (0.2, 1 / 3, 0.75, 1.0):
        want = {(number(a), number(b), len(x & y), len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items() if a < b and len(x & y) / len(x | y) >= least}
        assert {tuple(r) for r in similar_people.similar_sets(rows, least).collect()} == want
        assert least != 0.2 or (number(200), number(201), 1, 0.2) in want


def test_popular_contacts_bring_no_pairs_together(spark):
    """Everybody calls one number; the rest of their contacts is their own."""
    rows = [(number(u), number(c)) for u in range(60) for c in [9999, *range(100 * u + 10_000, 100 * u + 10_009)]]
    sets = spark.createDataFrame(rows, "user_mobile STRING, contact STRING")
    assert similar_people._prefixes(sets, 0.2).count() == 0
    assert similar_people.similar_sets(sets).count() == 0


def test_cross_check(spark):
    day = "2024-01-05 "
    rows = [
        (1, 2, day + "10:00:59", 60, OUT), (1, 2, day + "10:01:00", 60, OUT),  # one call of 2 confirms both, across a border of slots
        (2, 1, day + "10:00:59", 5, OUT), (2, 3, "2024-01-01 00:00:00", 0, OUT), (2, 3, "2024-01-09 00:00:00", 0, INC),
        (1, 2, day + "12:00:00", 60, OUT), (2, 1, day + "12:00:02", 60, INC),  # two seconds apart
        (1, 2, "2024-01-09 00:00:01", 60, INC), (1, 4, day + "09:00:00", 60, INC),  # after the last report of 2; 4 reports nothing
        (1, 2, "2024-02-30 10:00:00", 60, OUT), (2, 1, "2024-02-30 10:00:00", 60, OUT),
    ]
    got = {r["user_mobile"]: tuple(r)[1:] for r in behaviour.cross_check(calls_frame(spark, rows)).collect()}
    assert got == {number(1): (5, 3, 2, 2 / 3), number(2): (2, 2, 1, 0.5)}


def test_calling_behaviour(spark):
    rows = [
        (1, 2, "2024-02-28 05:59:59", 9, OUT), (1, 2, "2024-02-28 06:00:00", 9, INC), (1, 2, "2024-03-01 00:00:00", 9, None),
        (1, 3, "2024-03-02 23:59:59", 9, OUT), (1, 3, "2023-02-29 10:00:00", 9, OUT), (1, 3, "2024-03-09 24:00:00", 9, OUT), (1, 3, None, 9, OUT),
        (2, 1, "2024-03-01 12:00:00", 9, INC), (3, 1, "n/a", 9, INC), (4, "95533", "2024-03-01 12:00:00", 9, INC),
    ]
    got = {r["user_mobile"]: tuple(r)[1:] for r in behaviour.calling_behaviour(calls_frame(spark, rows)).collect()}
    assert got == {number(1): (4, 2, 0.5, 0.5, 0.75, 3, 2), number(2): (1, 1, 0.0, 0.0, 1.0, 1, 0)}


def test_incoming_bursts(spark):
    rows = [
        (1, "95533", "2024-03-01 23:00:00", 0, INC), (1, 7, "2024-03-02 22:59:59", 1, INC), (1, 7, "2024-03-02 23:00:00", 1, INC),
        (1, 8, "2024-03-09 01:00:00", 1, INC), (1, 8, "2024-03-09 02:00:00", 1, INC), (1, 1, "2024-03-09 03:00:00", 1, INC),
        (1, 9, "2024-03-09 03:00:00", 1, OUT), (1, "", "2024-03-09 03:00:00", 1, INC), (2, 1, "2024-03-01 12:00:00", 9, OUT),
    ]
    got = behaviour.incoming_bursts(calls_frame(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(number(1), 5, "2024-03-01 23:00:00", 2, 2)]
