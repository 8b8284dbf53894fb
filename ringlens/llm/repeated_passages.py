"""Removal of passages that an earlier document already holds.

Every run of 50 words is hashed (Rabin-Karp: one polynomial hash per window, from
shared prefix sums). A window is removed where the same words start in a
document with a smaller id; overlapping removed windows merge into intervals.

To compare all windows without sending each as a row of its own, windows travel
in runs: a window's anchor is the smallest hash among its 8-word grams, so equal
windows have equal anchors and neighbours mostly share one. Grams that are
common in the corpus rank last as anchors. A passage found in a third of all
documents therefore gathers only its own windows, and copies of those are
settled within each group of documents before anything is sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.llm.words import SPACED, cut_words, groups, mix, windows

WINDOW = 50
GRAM = 8
#: Text bytes per group of documents within which copies are settled first.
GROUP_BYTES = 4_000_000
#: A gram slot is common if it holds over 1 / COMMON of all grams: fewer than COMMON slots are.
COMMON = 1 << 17
SLOTS = 1 << 20
_LAST = np.uint64(1 << 63)


def common_slots(docs: DataFrame) -> np.ndarray:
    """Slots (hash modulo SLOTS) of common grams, sorted; at most COMMON values.

    They decide only where windows meet, never what is removed.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in groups(batches):
            words = cut_words(batch.column("text"), SPACED)
            _, grams = windows(words.hashes(), words.first, GRAM)
            counts += np.bincount((grams % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        total = int(counts.sum())
        slots = np.flatnonzero(counts > max(total / COMMON / 4, 8))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(counts[slots], total))], ["slot", "n"])

    counted = docs.select("text").mapInArrow(rows, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col("slot") < 0, F.col("n")))
    limit = (counted.agg(total).first()[0] or 0) / COMMON
    return np.array(sorted(r[0] for r in counted.where((F.col("slot") >= 0) & (F.col("n") > max(limit, 32))).collect()), np.int64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _later(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Whether an equal key occurs with a smaller doc_id."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    out = np.empty(len(keys), bool)
    smallest = np.minimum.reduceat(doc_ids[order], heads)
    out[order] = doc_ids[order] > np.repeat(smallest, np.diff(np.append(heads, len(keys))))
    return out


def _stretches(at: np.ndarray, *marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of consecutive positions with equal marks."""
    new = np.append(True, at[1:] != at[:-1] + 1)
    for mark in marks:
        new[1:] |= mark[1:] != mark[:-1]
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(at)) - 1


RUNS = "anchor long, doc_id long, body long, start long, hashes binary"
REMOVED = "doc_id long, body long, first long, last long"


def _runs(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Windows in runs with one anchor; a null anchor marks windows found to be repeated already."""
    is_common = np.zeros(SLOTS, bool)
    is_common[common] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, size=GROUP_BYTES):
            words = cut_words(batch.column("text"), SPACED)
            hashes = words.hashes()
            at, keys = windows(hashes, words.first, WINDOW)
            if not len(at):
                continue
            whole = np.array([0, len(hashes)])
            _, grams = windows(hashes, whole, GRAM)
            rank = (grams >> np.uint64(1)) | np.where(is_common[(grams % np.uint64(SLOTS)).astype(np.int64)], _LAST, np.uint64(0))
            anchor = _lowest(rank, WINDOW - GRAM + 1)[at]
            owner = np.searchsorted(words.first, at, side="right") - 1
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            known = _later(keys, doc_ids[owner])
            first, last = _stretches(at, owner, known, np.where(known, np.uint64(0), anchor))
            data = [b"" if known[a] else keys[a : b + 1].tobytes() for a, b in zip(first, last)]
            start = at[first] - words.first[owner[first]]
            length = pa.array(np.where(known[first], last - first + 1, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[first].astype(np.int64), mask=known[first]), pa.array(doc_ids[owner[first]]),
                    batch.column("body").take(pa.array(owner[first])), pa.array(start), pa.array(data), length,
                ],
                ["anchor", "doc_id", "body", "start", "hashes", "length"],
            )

    return docs.mapInArrow(rows, f"{RUNS}, length long")


def _met(batches: Iterator[pa.RecordBatch], size: int = 20_000) -> Iterator[pa.Table]:
    """Rows sorted by anchor, in tables that hold all rows of their anchors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if sum(b.num_rows for b in held) + cut >= size and (cut or anchors[0] != held[-1].column("anchor")[-1].as_py()):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word intervals of windows that a document with a smaller id holds too."""
    for table in _met(batches):
        data = table.column("hashes").to_pylist()
        size = np.array([len(x) // 8 for x in data])
        run = np.repeat(np.arange(len(size)), size)
        key = np.frombuffer(b"".join(data), np.uint64) ^ mix(table.column("anchor").to_numpy().astype(np.uint64))[run]
        doc_ids, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        at = start[run] + np.arange(len(run)) - (np.cumsum(size) - size)[run]
        hit = np.flatnonzero(_later(key, doc_ids[run]))
        if not len(hit):
            continue
        first, last = _stretches(at[hit], run[hit])
        owner = run[hit][first]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[owner]), table.column("body").combine_chunks().take(pa.array(owner)),
                pa.array(at[hit][first]), pa.array(at[hit][last] + WINDOW - 1),
            ],
            [c.split()[0] for c in REMOVED.split(", ")],
        )


def repeated_intervals(docs: DataFrame) -> DataFrame:
    """(doc_id, body, first, last): word intervals to remove; body is the hash of the text."""
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("body"), "text")
    runs = _runs(named, common_slots(named))
    # both kinds of rows come from one pass: settled ones go on as they are
    sent = runs.withColumn("place", F.coalesce("anchor", F.xxhash64("doc_id", "start"))).repartition("place").sortWithinPartitions("anchor")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled: list[pa.RecordBatch] = []

        def open_ones() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = batch.column("anchor").null_count  # nulls come first
                if done:
                    settled.append(batch.slice(0, done))
                yield batch.slice(done)

        for out in _repeated(open_ones()):
            yield out
        for part in settled:
            start = part.column("start").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("body"), pa.array(start), pa.array(start + part.column("length").to_numpy() + WINDOW - 2)],
                [c.split()[0] for c in REMOVED.split(", ")],
            )

    return sent.mapInArrow(rows, REMOVED)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): n_words, n_removed, removed and kept_text.

    removed lists the maximal intervals (first and last word, from 0); kept_text
    joins the other words with single spaces. Rows without a doc_id neither lose
    words nor cause removals, and equal texts under one doc_id all stay. Texts of
    under 50 words stay whole; a null text has no words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = cut_words(batch.column("text"), SPACED)
            out: tuple[list, ...] = ([], [], [], [])
            for i, cuts in enumerate(batch.column("cuts").to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                gone = np.zeros(b - a + 1, np.int32)
                for cut in cuts or ():
                    gone[cut["first"]] += 1
                    gone[cut["last"] + 1] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                kept = [words.data[s:e].tobytes() for s, e in zip(words.starts[a:b][~gone], words.ends[a:b][~gone])]
                for column, value in zip(out, (int(b - a), int(gone.sum()), [{"first": int(s), "last": int(e) - 1} for s, e in edge.reshape(-1, 2)], b" ".join(kept).decode())):
                    column.append(value)
            spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            columns = [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], spans), pa.array(out[3], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    cuts = repeated_intervals(docs).groupBy("doc_id", "body").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("body"), "text").join(cuts, ["doc_id", "body"], "left")
    return texts.select("doc_id", "text", "cuts").mapInArrow(
        rows, "doc_id long, n_words long, n_removed long, removed array<struct<first:long,last:long>>, kept_text string"
    )
