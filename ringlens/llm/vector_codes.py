"""Compression of vectors to short codes, by k-means over parts of the vectors.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook. Codebooks are trained in rounds over all
vectors: assign every part, then move every entry to the mean of its parts.

Most assignments stay as they are from round to round, and bounds prove it without
a search. Each part keeps a lower bound of its distance to all entries but its own,
stamped with the round that measured it. The past codebooks are kept, so the bound
shrinks only by how far entries truly are from where they were in that round (the
norm of the sum of their moves, not the sum of their norms). Only where the part's
own entry may not be nearer than the bound are all distances measured again.

All components are whole numbers, so codes and errors don't depend on how the
vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.llm.tables import stored

#: Components are stored in steps of 1 / SCALE.
SCALE = 256
#: Vectors that one step works on.
ROWS = 1000
#: Share of a distance that rounding may cost at most.
MARGIN = 1e-6

STATE = {"code": "binary", "stamp": "binary", "bound": "binary", "error": "long"}


def prepared(vectors: DataFrame, column: str = "embedding", parts: int = 16) -> DataFrame:
    """The usable rows of vectors, with `vector`, their components as whole numbers.

    Rows are left out whose vector is null or empty, or has a null or non-finite
    component, or another length than the one with the smallest vec_id. Zeros
    fill up the last part. Components are held within bounds (beyond half a
    million for 64 of them) that keep squared distances within 64 bits.
    """
    x = F.col(column)
    sound = vectors.where((F.size(x) > 0) & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    first = sound.select("vec_id", F.size(x).alias("n")).orderBy(F.col("vec_id").asc_nulls_last(), "n").first()
    width = first["n"] if first else parts
    most = isqrt((1 << 62) // width) // 2
    whole = F.transform(x, lambda c: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(c.cast("double") * SCALE))).cast("int"))
    filled = F.concat(whole, F.array_repeat(F.lit(0), -width % parts))
    return sound.where(F.size(x) == width).select("vec_id", "label", filled.alias("vector"))


def _packed(values: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    width = values.dtype.itemsize * values.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _unpacked(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, parts)


def drifts(history: np.ndarray) -> np.ndarray:
    """By past round, part and entry: the longest way that any other entry is from where it was in that round."""
    moved = np.sqrt(((history[-1] - history) ** 2).sum(-1).astype(np.float64))
    if moved.shape[-1] == 1:
        return np.zeros_like(moved)
    order = np.sort(moved, -1)
    top, second = order[..., -1:], order[..., -2:-1]
    return np.where(np.arange(moved.shape[-1]) == moved.argmax(-1)[..., None], second, top)


def assign(x: np.ndarray, code: np.ndarray, stamp: np.ndarray, bound: np.ndarray, history: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Bring code, stamp and bound of the vectors x (vector, part, position) up to date; returns their squared errors."""
    now, error = len(history) - 1, np.zeros(len(x), np.int64)
    for part, entries in enumerate(history[-1]):
        held, of = x[:, part], code[:, part]
        own = ((held - entries[of]) ** 2).sum(1)
        least = bound[:, part] - drift[stamp[:, part], part, of] * (1 + MARGIN)
        again = np.flatnonzero(np.sqrt(own.astype(np.float64)) * (1 + MARGIN) >= least)
        if len(again):
            far = ((held[again, None] - entries) ** 2).sum(2)
            nearest, rows = far.argmin(1), np.arange(len(again))
            code[again, part], stamp[again, part], own[again] = nearest, now, far[rows, nearest]
            far[rows, nearest] = np.iinfo(np.int64).max
            bound[again, part] = np.sqrt(far.min(1).astype(np.float64)) * (1 - MARGIN)
        error += own
    return error


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    parts, width, drift = history.shape[1], history.shape[3], drifts(history)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                x = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
                code, stamp, bound = (_unpacked(batch.column(c), kind, parts).copy() for c, kind in (("code", np.uint8), ("stamp", np.uint8), ("bound", np.float32)))
                error = assign(x, code, stamp, bound, history, drift)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), _packed(code), _packed(stamp), _packed(bound), pa.array(error)], names)

    kept = ["vec_id", "label", "vector"]
    names = kept + list(STATE)
    return state.select(names).mapInArrow(rows, state.select(names).schema)


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            code = _unpacked(batch.column("code"), np.uint8, parts)
            for part in range(parts):
                np.add.at(total[part], code[:, part], x[:, part])
                n[part] += np.bincount(code[:, part], minlength=entries)
        used = np.flatnonzero(np.repeat(n.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used]), pa.array(n.ravel()[used // width])], ["slot", "total", "n"])

    sums = state.select("vector", "code").mapInArrow(rows, "slot long, total long, n long")
    moved = codebooks.copy().ravel()
    for row in sums.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():  # one row per component of an entry
        moved[row["slot"]] = row["total"] // row["n"]
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, column: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (vec_id, label and the vector column), and the codebooks.

    The codes table has vec_id, label, code (one byte per part, the number of its
    entry), error (the squared distance to the entries, in steps of 1 / SCALE) and
    the state of the bounds. The codebooks have the axes part, entry, position.
    They start as the vectors with the smallest vec_ids. Of equally near entries
    the first counts. Repeated rows are vectors like others; see `prepared` for
    those left out. Without any usable vector there are neither codes nor entries.
    """
    if not 0 < entries <= 256 or not 0 <= rounds < 256:
        raise ValueError("codes and stamps hold one byte: at most 256 entries and 255 rounds")
    zeros = {"code": bytes(parts), "stamp": bytes(parts), "bound": bytes(4 * parts)}
    state = stored(prepared(vectors, column, parts), "vectors").withColumns({**{k: F.lit(v) for k, v in zeros.items()}, "error": F.lit(0).cast("long")})
    first = [r["vector"] for r in state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    if not first:
        return state, np.zeros((parts, 0, 0), np.int64)
    history = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)[None]
    for _ in range(rounds):
        state = stored(_assigned(state, history), "vector-codes")
        history = np.concatenate([history, _means(state, history[-1])[None]])
    return stored(_assigned(state, history), "vector-codes"), history[-1]


def restore(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return codebooks[np.arange(len(code)), list(code)].ravel() / SCALE
