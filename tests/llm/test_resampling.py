"""Checksums against zlib, and drawn documents against a plain calculation."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from samples import documents, words

from ringlens.llm import resampling as operator

SCHEMA = "doc_id long, text string"


def test_span_checksums_equal_zlib():
    rng = random.Random(4)
    data = np.frombuffer(rng.randbytes(9000), np.uint8)
    lengths = [*range(1, 140), 191, 192, 193, 4000, 8999]
    starts = np.array([rng.randrange(len(data) - n + 1) for n in lengths])
    ends = starts + np.array(lengths)
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert operator.span_checksums(data, starts, ends).tolist() == want


def plain(rows, target, percent, least, seed, longest, buckets):
    def cut(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def slots(text):
        w = cut(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [x for _, x in rows]), (t, target)):
        for text in texts:
            for b in slots(text):
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    out = []
    for i, text in rows:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in slots(text))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(cut(text)), len(slots(text)), weight, score, None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for k, row in enumerate(able[: percent * len(able) // 100]):
        row[5] = k + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest,buckets,percent", [(1, 10_000, 10), (3, 97, 50)])
def test_draw_equals_a_plain_calculation(spark, longest, buckets, percent):
    rng = random.Random(2)
    rows = documents(families=6) + [(9000, "y" * 70_001 + " " + "Ünï漢字 " * 40), (9001, "end\tstart--x " * 30), (9002, "!? " * 50)]
    target = [" ".join(words(rng, 80, 5000)) for _ in range(9)] + [None, "", "x y"]
    found = operator.resample(
        spark.createDataFrame(rows, SCHEMA).repartition(4).selectExpr("*", "1 AS weight", "'a' AS rank"),
        spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, 2024, longest, buckets,
    )
    assert sorted(map(tuple, found.collect())) == plain(rows, target, percent, 20, 2024, longest, buckets)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    target = spark.createDataFrame([], "text string")
    found = operator.resample(spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], SCHEMA), target, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert len({r["score"] for r in found if r["doc_id"] == 1}) == 1
    assert operator.resample(spark.createDataFrame([], SCHEMA), target).count() == 0
