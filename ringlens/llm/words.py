"""Words, shingles and windows of whole Arrow batches of texts, as numpy arrays.

Texts are cut and hashed as UTF-8 bytes in a few vectorised passes instead of a
Python loop over words. All hashes are 64-bit polynomial hashes: equal word
sequences always get equal hashes, and different ones collide with a chance of
about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are processed in groups of about this many bytes, so memory stays
#: bounded; one text is never divided.
GROUP_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.arange(256)
#: Bytes that belong to words: all but space and the controls 9 to 13.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes that belong to words: ASCII letters and digits, and all beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the table grows by doubling."""
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range; depends on the content only."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    total = (sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts]
    return mix(total + (ends - starts).astype(np.uint64))


class Words:
    """The words of a group of texts.

    data: the texts' bytes (lower-cased if asked); text_at: byte offset of each
    text, plus the end; starts, ends: byte range of each word; first: index of
    each text's first word, plus the number of words.
    """

    def __init__(self, data: np.ndarray, text_at: np.ndarray, member: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.text_at = text_at
        inside = np.zeros(len(data) + 2, np.bool_)
        inside[1:-1] = member[data]
        change = inside[1:] != inside[:-1]
        # a word ends where its text ends, even if the next text starts with a word
        cut = text_at[1:-1]
        cut = np.unique(cut[(cut > 0) & (cut < len(data))])
        cut = cut[inside[cut] & inside[cut + 1]]
        at = np.flatnonzero(change)
        if len(cut):
            at = np.sort(np.concatenate([at, cut, cut]))
        self.starts, self.ends = at[0::2], at[1::2]
        self.first = np.searchsorted(self.starts, text_at)

    def __len__(self) -> int:
        return len(self.first) - 1

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        return range_hashes(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and each text's offset; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def groups(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows, in order, in pieces of about `size` text bytes or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def cut_words(texts: pa.Array, member: np.ndarray = SPACED, lower: bool = False) -> Words:
    return Words(*text_bytes(texts), member, lower)


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index and hash of every run of n words that lies within one text."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    total = int(count.sum())
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(total) + np.repeat(first[:-1] - (np.cumsum(count) - count), count)
    return at, range_hashes(hashes, at, at + n)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i+1]] for each i; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
