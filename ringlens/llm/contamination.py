"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of about a megabyte of text: for every term,
the sorted positions at which it occurs. The index is a stored table, so further
benchmarks can be searched without reading the texts again. Benchmark items are
cut into windows of ten words and held against all segments in blocks. Within a
segment each window starts from the posting list of its rarest term; the lists
of its other terms, shifted by their offsets, are intersected with it one by
one, from rare to common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.llm.tables import stored
from ringlens.llm.words import ALPHANUMERIC, cut_words, groups, windows

#: Words per window; shorter items are one window.
WINDOW = 10
#: A near match holds all terms of a window this close to its rarest one.
NEAR = 15
#: Benchmark items per block.
BLOCK = 5000

INDEX = "segment long, doc_ids array<long>, ends array<long>, terms binary, counts binary, positions binary"
HITS = "segment long, place int, item_id string, first long, last long, exact boolean"


def build_index(docs: DataFrame) -> DataFrame:
    """The stored positional index of docs (doc_id, text); null texts have no words.

    One row per segment: its documents with the position after each one's last
    word, its distinct terms (64-bit hashes, sorted), how often each occurs, and
    all positions, term by term.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in groups(batches):
            words = cut_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([words.first[1:]], pa.list_(pa.int64())), pa.array([terms.tobytes()]),
                    pa.array([counts.astype(np.uint32).tobytes()]), pa.array([order.astype(np.uint32).tobytes()]),
                ],
                [c.split()[0] for c in INDEX.split(", ")],
            )
            segment += 1

    return stored(docs.select("doc_id", "text").mapInArrow(rows, INDEX), "postings")


class _Queries:
    """Windows of a block of items: item, first word and length of each, over the hashes of all words.

    It takes about five times the items' text, so a task can keep every block it meets.
    """

    def __init__(self, texts: list[str | None]):
        words = cut_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        hashes, count = words.hashes(), np.diff(words.first)
        at, _ = windows(hashes, words.first, WINDOW)
        short = np.flatnonzero((count > 0) & (count < WINDOW))
        at = np.concatenate([at, words.first[:-1][short]])
        self.item = np.searchsorted(words.first, at, side="right") - 1
        self.length = np.minimum(count[self.item], WINDOW)
        self.first = at
        self.words = np.concatenate([hashes, np.zeros(WINDOW, np.uint64)])


def _matches(q: _Queries, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """(window, anchor position, exact) of each near or exact match in a segment."""
    total = max(int(ends[-1]), 1) if len(ends) else 1
    lists = np.concatenate([[0], np.cumsum(counts.astype(np.int64))])
    #: all posting lists as one sorted array
    postings = np.repeat(np.arange(len(terms)) * total, counts) + positions
    # each word is looked up once, whatever the number of windows that hold it
    place = np.minimum(np.searchsorted(terms, q.words), max(len(terms) - 1, 0))
    held = (terms[place] == q.words) if len(terms) else np.zeros(len(q.words), bool)
    word = q.first[:, None] + np.arange(WINDOW)
    term, known = place[word], held[word]
    used = np.arange(WINDOW) < q.length[:, None]
    frequency = np.where(used, np.where(known, lists[term + 1] - lists[term], 0) if len(terms) else 0, np.iinfo(np.int64).max)
    rare = np.argsort(frequency, axis=1, kind="stable")
    window = np.flatnonzero((known | ~used).all(axis=1))
    offset = rare[window, 0]
    many = frequency[window, offset]
    nth = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
    anchor = positions[np.repeat(lists[term[window, offset]], many) + nth].astype(np.int64)
    window, offset = np.repeat(window, many), np.repeat(offset, many)
    document = np.searchsorted(ends, anchor, side="right")
    begins = np.concatenate([[0], ends])
    low, high = np.maximum(anchor - NEAR, begins[document]), np.minimum(anchor + NEAR, ends[document] - 1)
    exact = (anchor - offset >= begins[document]) & (anchor - offset + q.length[window] <= ends[document])
    for k in range(1, WINDOW):
        if not len(window):
            break
        j = rare[window, k]
        real = k < q.length[window]
        base = term[window, j].astype(np.int64) * total
        near = np.minimum(np.searchsorted(postings, base + low), len(postings) - 1)
        there = base + anchor - offset + j
        shifted = np.minimum(np.searchsorted(postings, there), len(postings) - 1)
        keep = ~real | ((postings[near] >= base + low) & (postings[near] <= base + high))
        exact = exact & (~real | (postings[shifted] == there))
        window, offset, anchor, low, high, exact = (x[keep] for x in (window, offset, anchor, low, high, exact))
    return window, np.where(exact, anchor - offset, anchor), exact


def find_matches(index: DataFrame, items: DataFrame) -> DataFrame:
    """Exact and near matches of items (item_id, text) in an index.

    One row per stretch of words: segment, place (the document's number in the
    segment), item_id as text, first and last word positions in the segment, and
    exact. Exact stretches join overlapping windows of one item; a near match is
    given by the place of the window's rarest term.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, tuple[_Queries, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] not in blocks:
                    blocks[row["block"]] = _Queries([x["text"] for x in row["items"]]), np.array([x["item_id"] for x in row["items"]], object)
                q, names = blocks[row["block"]]
                ends = np.array(row["ends"], np.int64)
                arrays = [np.frombuffer(row[c], t) for c, t in (("terms", np.uint64), ("counts", np.uint32), ("positions", np.uint32))]
                window, start, exact = _matches(q, ends, *arrays)
                length = np.where(exact, q.length[window], 1)
                item = q.item[window]
                order = np.lexsort((start, item, exact))
                item, start, exact, end = item[order], start[order], exact[order], (start + length)[order]
                place = np.searchsorted(ends, start, side="right")
                new = np.ones(len(item), bool)
                new[1:] = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (place[1:] != place[:-1]) | (start[1:] > end[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(new))[: len(head)] - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(head), row["segment"])), pa.array(place[head].astype(np.int32)), pa.array(names[item[head]], pa.string()),
                        pa.array(start[head]), pa.array(end[tail] - 1), pa.array(exact[head]),
                    ],
                    [c.split()[0] for c in HITS.split(", ")],
                )

    count = max(-(-items.count() // BLOCK), 1)
    block = F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(count)).alias("block")
    item = F.struct(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = stored(items.groupBy(block).agg(F.collect_list(item).alias("items")), "item-blocks")
    # the stated items against all segments, block by block; Spark broadcasts the
    # blocks if their files are small, and otherwise deals them out to tasks
    return index.crossJoin(blocks).mapInArrow(rows, HITS)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): how much of it occurs in benchmark items.

    n_words; n_hit, the words inside an exact window of any item; items, the
    sorted ids of items with such windows; near_items, those with near matches.
    Documents without words and an empty benchmark give no hits. Items that
    repeat an id count once; those without an id count for n_hit only.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["segment"]] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.diff(np.array([0, *row["ends"]], np.int64))),
                    ],
                    ["segment", "place", "doc_id", "n_words"],
                )

    index = build_index(docs)
    hits = stored(find_matches(index, items), "matches")
    key = ["segment", "place"]
    # union of the stretches: each adds what lies beyond the ends of those before it
    before = "max(last) OVER (PARTITION BY segment, place ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(F.expr(before), F.lit(-1))))
    exact = hits.where("exact").withColumn("fresh", fresh).groupBy(key).agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    near = hits.groupBy(key).agg(F.sort_array(F.collect_set("item_id")).alias("near_items"))
    found = near.join(exact, key, "left")
    texts = index.select("segment", "doc_ids", "ends").mapInArrow(counted, "segment long, place int, doc_id long, n_words long")
    none = F.array().cast("array<string>")
    return texts.join(found, key, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )
