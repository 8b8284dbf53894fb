"""Quality rules: repetition counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed byte n-grams are counted, one from documents that
people marked as good (the target) and one from the whole corpus. A document's
score is the mean over its n-grams of log(target probability / corpus
probability): near 0 or above for text like the target, clearly below for
junk. Every document is compared with the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.llm.words import SPACED, Words, cut_words, groups, mix, per_text, range_hashes, text_bytes, windows

#: n-grams are runs of four bytes, hashed to 2^SLOT_BITS slots.
NGRAM = 4
SLOT_BITS = 16
#: At most this many marked documents form the target, chosen by a hash of their id.
TARGET_DOCS = 100_000
#: Documents whose mean log ratio is lower are rejected.
MIN_SCORE = -0.5
#: Base rules: fewest words, and the largest share of words in repeated 3-word runs.
MIN_WORDS = 50
MAX_REPEATED = 0.5

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NEW_LINE = 10

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def _slots(data: np.ndarray) -> np.ndarray:
    """Slot of the n-gram that starts at each byte (the last three have none)."""
    if len(data) < NGRAM:
        return np.zeros(0, np.uint16)
    wide = data.astype(np.uint32)
    gram = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16)) | (wide[3:] << np.uint32(24))
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)).astype(np.uint16)


def _gram_bounds(text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last n-gram of each text."""
    return text_at[:-1], np.maximum(text_at[1:] - (NGRAM - 1), text_at[:-1])


def ngram_counts(docs: DataFrame, target_ids: np.ndarray) -> DataFrame:
    """Per slot: n-grams in the target documents and in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << SLOT_BITS), np.int64)
        for batch in groups(batches):
            data, text_at = text_bytes(batch.column("text"))
            slots = _slots(data)
            start, end = _gram_bounds(text_at)
            inside = np.zeros(len(slots) + 1, np.int8)
            full = end > start
            inside[start[full]] += 1
            np.subtract.at(inside, end[full], 1)
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            trusted = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), target_ids) & full
            chosen = np.zeros(len(slots) + 1, np.int8)
            chosen[start[trusted]] += 1
            np.subtract.at(chosen, end[trusted], 1)
            chosen = np.cumsum(chosen[:-1], dtype=np.int8).astype(bool)
            total[0] += np.bincount(slots[chosen], minlength=1 << SLOT_BITS)
            total[1] += np.bincount(slots[inside], minlength=1 << SLOT_BITS)
        seen = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], ["slot", "target", "corpus"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "slot long, target long, corpus long")
    return counted.groupBy("slot").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))


def log_ratios(docs: DataFrame, labels: DataFrame, target_docs: int = TARGET_DOCS) -> np.ndarray:
    """log(target / corpus probability) of each slot, with add-one smoothing.

    Without any marked document all ratios are 0, so the score rejects nothing.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    ids = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs).collect()
    counts = np.ones((2, 1 << SLOT_BITS))
    for row in ngram_counts(docs, np.array([r[0] for r in ids], np.int64)).collect():
        counts[:, row["slot"]] += row["target"], row["corpus"]
    if counts[0].sum() == counts.shape[1]:
        return np.zeros(1 << SLOT_BITS)
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def _repeats(key: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(key)
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _duplicate_lines(words: Words) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line of the text."""
    cuts = np.flatnonzero(words.data == _NEW_LINE)
    starts = np.unique(np.concatenate([words.text_at[:-1], cuts + 1]))
    starts = starts[starts < len(words.data)]
    if not len(starts):
        return np.zeros(len(words), np.int64)
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == _NEW_LINE)
    owner = np.searchsorted(words.text_at, starts, side="right") - 1
    held = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    key = range_hashes(words.data.astype(np.uint64) + np.uint64(1), starts[held], ends[held])
    owner = owner[held]
    _, first = np.unique(key ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    lines, distinct = np.bincount(owner, minlength=len(words)), np.bincount(owner[first], minlength=len(words))
    return lines - distinct


def measure(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The columns of docs with the counts and the score of each whole text.

    n_words: words between white space; word_chars: their code points;
    n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words within 3-word runs that the
    text holds twice or more. A null text counts as empty; texts under four
    bytes score 0. Columns of docs with the name of a measure are replaced.
    """
    ratios = ratios.astype(np.float32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = cut_words(batch.column("text"), SPACED)
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            in_words = np.where(words.ends > words.starts, points[words.ends] - points[words.starts], 0)
            at, key = windows(words.hashes(), words.first, 3)
            owner = np.searchsorted(words.first, at, side="right") - 1
            at = at[_repeats(key ^ mix(owner.astype(np.uint64) + np.uint64(1)))]
            repeated = np.zeros(len(words.starts) + 3, bool)
            for k in range(3):
                repeated[at + k] = True
            score = ratios[_slots(words.data)]
            start, end = _gram_bounds(words.text_at)
            sums = np.concatenate([[0.0], np.cumsum(score, dtype=np.float64)])
            top = len(score)
            total = sums[np.minimum(end, top)] - sums[np.minimum(start, top)]
            measures = [
                np.diff(words.first), per_text(in_words, words.first), per_text(_SYMBOLS[words.data], words.text_at),
                _duplicate_lines(words), per_text(repeated[: len(words.starts)], words.first), total / np.maximum(end - start, 1),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, measures)], names)

    new = [c.split()[0] for c in MEASURES.split(", ")]
    kept = [c for c in docs.columns if c.lower() not in new]
    names = kept + new
    schema = docs.select(*(F.col(f"`{c}`") for c in kept)).schema
    for field in MEASURES.split(", "):
        schema = schema.add(*field.split())
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(rows, schema)


def judge(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """docs with their measures, base_failed and kept.

    docs: doc_id, text and any others; labels: doc_id, quality (1 is good).
    base_failed: under 50 words, or over half of the words lie in repeated
    3-word runs. kept: not base_failed, and score at least min_score.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        measure(docs.drop("base_failed", "kept"), log_ratios(docs, labels))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )
