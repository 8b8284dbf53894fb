"""Groups, closed circles, two-step exposure and the risk model on small made-up graphs."""

import random

import numpy as np
import pytest

from ringlens.operators import circles, graph, groups, risk_model

EDGES = "src STRING, dst STRING, calltime_sum BIGINT, calltime_cnt BIGINT"


def number(n):
    return f"137{n:08d}"


def edges_frame(spark, pairs):
    return spark.createDataFrame([(number(a), number(b), 60 * n, n) for a, b, n in pairs], EDGES)


def random_graph(seed, nodes=70, n=260):
    rng = random.Random(seed)
    pairs = {tuple(sorted(rng.sample(range(nodes), 2))) for _ in range(n)} | {(0, k) for k in range(1, nodes, 2)}
    return sorted(pairs), [rng.randrange(1, 30) for _ in pairs]


def test_a_long_chain_and_a_hub_give_the_right_groups(spark):
    rng = random.Random(5)
    chain, star = list(range(100, 500)), [(700, k) for k in range(701, 900)]
    mixed = rng.sample(range(1000, 1300), 300)  # a chain whose numbers come in no order
    ties = [*zip(chain, chain[1:]), *star, *zip(mixed, mixed[1:]), (2000, 2001)]
    pairs = spark.createDataFrame([(number(max(t)), number(min(t))) for t in rng.sample(ties, len(ties))], "a STRING, b STRING")
    watch = spark.createDataFrame([(number(n),) for n in (150, 150, 160, 2001, 5)], "user_mobile STRING")
    got = {tuple(r) for r in groups.contact_groups(pairs, watch).collect()}
    assert got == {(number(n), number(min(g)), len(g), k) for g, k in ((chain, 2), (range(700, 900), 0), (mixed, 0), ((2000, 2001), 1)) for n in g}


def test_only_frequent_ties_between_other_numbers_than_hubs_count(spark):
    pairs = [(1, 2, 6), (2, 1, 4), (2, 3, 9), (3, 4, 10), (4, 5, 50), (5, 6, 50)]
    ties = groups.frequent_ties(graph.undirected_edges(edges_frame(spark, pairs)), 10, (number(5),))
    assert sorted(map(tuple, ties.collect())) == [(number(2), number(1)), (number(4), number(3))]
    assert groups.components(ties.where("false")).count() == 0


def dense_scores(x, y):
    """Newton's method on all rows at once."""
    std = x.std(0, ddof=1)
    z = np.where(std > 0, (x - x.mean(0)) / np.where(std > 0, std, 1), 0)
    z = np.hstack([z, np.ones((len(z), 1))])
    w, ridge = np.zeros(z.shape[1]), np.diag([2 * risk_model.PENALTY] * x.shape[1] + [0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T * (p * (1 - p)) @ z / len(z) + ridge, z.T @ (p - y) / len(z) + ridge @ w)
    return 1 / (1 + np.exp(-z @ w))
