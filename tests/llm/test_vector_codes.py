"""Codes, errors and codebooks against plain k-means over all distances."""

import math
import random

import numpy as np
import pytest

from ringlens.llm import vector_codes as operator

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    w = len(kept[0][1]) // parts
    cut = {i: [v[p * w : p * w + w] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def codes():
        return {i: [min(range(len(books[p])), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(parts)] for i, v in cut.items()}

    for _ in range(rounds):
        found = codes()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p] == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    found = codes()
    return {i: (bytes(c), sum(far(cut[i][p], books[p][c[p]]) for p in range(parts))) for i, c in found.items()}, books


def made_up_rows(n=400, width=12):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i * 7 % 1009, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)], i % 3) for i in range(n)]
    rows += [(2000 + i, rows[5][1], None) for i in range(60)]  # one vector many times
    rows += [(-1, None, 0), (-2, [0.1] * 11 + [None], 0), (-3, [float("nan")] * 12, 0), (-4, [float("inf")] * 12, 0), (3000, [0.0] * 12, 1), (3001, [9e4] * 12, 1)]
    rng.shuffle(rows)
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]


@pytest.mark.parametrize("parts,entries,rounds", [(4, 16, 2), (3, 7, 9), (12, 1, 1)])
def test_codes_equal_plain_k_means(spark, parts, entries, rounds):
    rows = made_up_rows()
    codes, books = operator.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=parts, entries=entries, rounds=rounds)
    want, want_books = expected(rows, parts, entries, rounds)
    found = codes.collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found} == want
    assert books.tolist() == want_books
    near = next(r for r in found if r["vec_id"] == 3000)
    assert np.square(operator.restore(near["code"], books) * 256).sum() == near["error"]
    if rounds > 5:  # bounds from earlier rounds still spare a search
        assert np.mean([s < rounds for r in found for s in r["stamp"]]) > 0.3


def test_few_vectors_odd_lengths_and_empty_tables(spark):
    rows = [(1, [0.5] * 5, 1), (1, [0.5] * 5, 1), (None, [0.25] * 5, 2), (2, [0.5] * 3, 1), (3, [], 1)]
    codes, books = operator.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert [r["error"] for r in codes.collect()] == [0, 0, 0] and books.shape == (2, 3, 3)
    codes, books = operator.compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
