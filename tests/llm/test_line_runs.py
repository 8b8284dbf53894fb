"""Kept lines against a plain count of every line, and the runs' levels."""

import random
from collections import defaultdict

import pytest
from samples import documents

from ringlens.llm import line_runs as operator
from ringlens.session import fresh_path

SCHEMA = "doc_id long, text string"
SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(rows, least=3):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < least or i == max(holders[key(x)])]
        out.append((i or 0, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    shared = ["Licensed under the Example Terms", "ÄRGER mit Größe und Übermaß 漢字", "nineteen characters", "exactly 20 character", "x" * 40 + " footer", "two documents hold it"]
    rows = documents(families=3)
    for n in range(90):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str.lower, str.title, str])(rng.choice(shared[:5])) + rng.choice(["", "\r", "  "]) if rng.random() < 0.6 else f"own line {rng.random()} of {n}" for _ in range(rng.randrange(1, 12))]
        rows.append((2000 + n, "\n".join(lines)))
    rows += [(3000, shared[5]), (3001, shared[5] + "\n" + shared[5]), (3002, "\n"), (3003, "\n".join([shared[0]] * 20_000 + ["own"])), (3004, shared[0])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batches", [1, 9])
def test_kept_lines_equal_a_plain_count(spark, batches):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "'x' AS key", "1 AS body", "2 AS batch")
    found = operator.remove_shared_lines(docs, batches=batches).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    line = "a line that everybody holds"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, line), (3, None)]
    found = operator.remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r["n_dropped"] for r in found) == 0
    found = operator.remove_shared_lines(spark.createDataFrame(rows + [(1, "other\n" + line), (4, line)], SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in found) == [(0, line), (0, line), (1, ""), (1, ""), (1, "other"), (2, ""), (3, ""), (4, line)]
    assert operator.remove_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_merged_by_level_and_leave_out_settled_lines(spark):
    folder = fresh_path(spark, "runs-test")
    for batch in range(9, -1, -1):
        ids = [3 * batch, 3 * batch + 1, 3 * batch + 2]
        rows = [(i, 7) for i in ids] + [(i, 100 + i) for i in ids]  # key 7 is in every document
        operator.add_batch(spark.createDataFrame(rows, "doc_id long, key long"), folder)
    version, runs = operator._runs(spark, folder)
    assert version == 10 and [level for _, level in runs] == [1, 1, 0, 0]
    assert [tuple(r) for r in operator.shared_lines(spark, folder).collect()] == [(7, 3, 29)]
    entries = spark.read.parquet(*(path for path, _ in runs))
    assert entries.where("key = 7").count() == 1 and entries.count() == 31
