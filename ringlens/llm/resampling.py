"""Importance resampling: draw the documents that most resemble a target.

Runs of words are hashed to buckets by CRC-32. A bucket's gain compares how often
the target and the corpus fill it; a document weighs the sum of its gains. Seeded
Gumbel noise is added to the weights, so that taking the highest scores draws
documents without replacement, with odds that follow the weights.

The checksums of all word runs of a batch come from a few array steps. A CRC is
linear: it is the exclusive or of one contribution for each byte, which depends
on the byte and on its distance from the end only, and of a constant for the
length. The contributions lie in a table, and `bitwise_xor.reduceat` joins those
of each span. Spans longer than the table are folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.llm.tables import stored
from ringlens.llm.words import ALPHANUMERIC, Words, cut_words, groups, per_text
from ringlens.operators.ranking import global_rank

#: Distances from the end that the table covers; longer spans are cut into blocks of this size.
BLOCK = 64
BUCKETS = 10_000
SPACE = 32

WEIGHED = "doc_id long, n_words long, n_features long, weight long"


def _position_table() -> np.ndarray:
    """What each byte adds to a checksum, at index 256 * distance from the end + byte."""
    ends = [bytes(d) for d in range(BLOCK)]
    table = [[zlib.crc32(bytes([b]) + end) ^ zlib.crc32(b"\0" + end) for b in range(256)] for end in ends]
    return np.array(table, np.uint32).ravel()


_TABLE = _position_table()
_LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Contributions of each span of 1 to BLOCK bytes; spans may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    length = ends - starts
    first = np.cumsum(length) - length
    within = np.arange(int(length.sum())) - np.repeat(first, length)
    byte = data[np.repeat(starts, length) + within].astype(np.int64)
    distance = np.repeat(length - 1, length) - within
    return np.bitwise_xor.reduceat(_TABLE[distance * 256 + byte], first)


def _pushed(state: np.ndarray) -> np.ndarray:
    """A state of contributions after BLOCK more bytes: its four bytes count as the first four of the block."""
    out = np.zeros_like(state)
    for k in range(4):
        out ^= _TABLE[(BLOCK - 1 - k) * 256 + ((state >> np.uint32(8 * k)) & np.uint32(255)).astype(np.int64)]
    return out


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of data[start:end] for each span; no span is empty."""
    length = ends - starts
    out = np.zeros(len(starts), np.uint32)
    short = length <= BLOCK
    out[short] = _joined(data, starts[short], ends[short]) ^ _LENGTHS[length[short]]
    long = np.flatnonzero(~short)
    long = long[np.argsort(-length[long], kind="stable")]
    if len(long):
        blocks = -(-length[long] // BLOCK)
        end = starts[long] + length[long] - (blocks - 1) * BLOCK  # the first block may be shorter
        state = _joined(data, starts[long], end)
        for k in range(1, int(blocks[0])):
            still = int(np.searchsorted(-blocks, -k))  # spans with more than k blocks come first
            at = end[:still] + (k - 1) * BLOCK
            state[:still] = _pushed(state[:still]) ^ _joined(data, at, at + BLOCK)
        sizes, which = np.unique(length[long], return_inverse=True)
        out[long] = state ^ np.array([zlib.crc32(bytes(int(n))) for n in sizes], np.uint32)[which]
    return out


def features(words: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to `longest` words joined by one space, and the text it is from."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.starts, 1)
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # one byte between the words of a text stays, as the space
    after = np.zeros(len(words.data), bool)
    gap = words.ends[words.ends < len(words.data)]
    after[gap] = ~inside[gap]
    kept = inside | after
    place = np.concatenate([[0], np.cumsum(kept)])
    data = np.where(inside, words.data, SPACE).astype(np.uint8)[kept]
    starts, ends = place[words.starts], place[words.ends]
    owner = np.repeat(np.arange(len(words)), np.diff(words.first))
    found, owners = [], []
    for n in range(1, longest + 1):
        at = np.arange(max(len(starts) - n + 1, 0))
        at = at[owner[at] == owner[at + n - 1]]
        found.append(span_checksums(data, starts[at], ends[at + n - 1]) % np.uint32(buckets))
        owners.append(owner[at])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in groups(batches):
            found, _ = features(cut_words(batch.column("text"), ALPHANUMERIC, lower=True), longest, buckets)
            total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over that in the corpus, rounded down."""
    all_target, all_corpus = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for t, s in zip(target.tolist(), corpus.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the gains, of each row of docs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = cut_words(batch.column("text"), ALPHANUMERIC, lower=True)
            found, owner = features(words, longest, len(gain))
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(words) + 1))
            columns = [np.diff(words.first), np.diff(bounds), per_text(gain[found[order]], bounds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], [c.split()[0] for c in WEIGHED.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, WEIGHED)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, longest: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of each row of docs.

    docs: doc_id and text; target: text; other columns are ignored. Of the
    documents with at least min_words words, the `percent` with the highest scores
    are drawn and ranked from 1, ties by the smaller doc_id; all others have a null
    rank. Null and empty texts have no features and weigh 0. Repeated rows are
    drawn like separate documents, with equal scores. A null doc_id is scored as
    an empty one and comes last among ties.
    """
    weighed = weigh(docs, gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets)), longest)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "scores")
    open_ones = scored.where(F.col("n_words") >= min_words)
    drawn = percent * open_ones.count() // 100
    ranked = global_rank(open_ones, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
