"""Token files: whole documents as token ids in compressed, checksummed blocks.

A token file is a folder of Parquet files. Each row is one block: its shard and
number (shards hold ascending ranges of doc_id, blocks ascend within them), the
number of ids before it in the shard, the doc_ids and lengths of its documents,
and the ids themselves as bytes of the range coder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlens.llm.range_coder import decode, encode
from ringlens.llm.words import groups, text_bytes

#: A block is closed once it holds this many ids; one document is never divided.
BLOCK_IDS = 1 << 21
#: Pieces of text whose ids each worker remembers.
REMEMBERED = 1_000_000

LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
#: Neither part of contractions nor of the names of special ids, such as <|endoftext|>.
MARKS = np.isin(np.arange(256), list(b'\n!"#$%&()*,.:;?'))

FILE = "shard int, block int, before long, doc_ids array<long>, lengths array<long>, ids binary"


class TextEncoder:
    """Ids of many texts with one tokenizer of the tokenizers library.

    Byte-level tokenizers never join a space with the characters before it, nor a
    letter with a punctuation mark or line end after it. Texts are cut at these
    places (if a visible character follows the space), and every distinct piece
    is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        data, text_at = text_bytes(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        before, after = data[:-1], data[1:]
        # beyond ASCII, bytes C2 and E1 to E3 may begin other kinds of white space
        visible = (after > 32) & (after != 127) & (after != 0xC2) & ((after < 0xE1) | (after > 0xE3))
        cut = np.append((before == 32) & visible, [False, True])
        cut[1:-1] |= LETTERS[before] & MARKS[after]
        cut[text_at] = True
        cuts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._known
        new = [p for p in distinct if p not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = distinct
        for piece, found in zip(new, self._tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            known[piece] = np.array(found.ids, np.uint32).tobytes()
        _, ends, ids = pa.array([known[p] for p in distinct], pa.large_binary()).take(pieces.indices).buffers()
        ends = np.frombuffer(ends, np.int64, len(cuts)) // 4
        return np.split(np.frombuffer(ids, np.uint32, ends[-1]), ends[np.searchsorted(cuts, text_at[1:-1])])


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process, so that its later tasks know the pieces of earlier ones."""
    return TextEncoder(tokenizer_file)


def token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The blocks of docs (doc_id, text), in ascending doc_id order; stored as Parquet, they are a token file.

    end_id follows the ids of each text; a null text has only that. Rows without a
    doc_id come first; rows that share one are ordered by their text. The
    tokenizer file must be readable on every executor.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        shard, block, before, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            columns = [[shard], [block], [before], [doc_ids], [[len(p) for p in parts]], [encode(ids.astype(np.int64))]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in FILE.split(", ")])

        for batch in groups(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(batch.column("text"))):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield closed()
                    block, before, held, doc_ids, parts = block + 1, before + held, 0, [], []
        if parts:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(rows, FILE)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write docs as a new token file at path."""
    token_blocks(docs, tokenizer_file, end_id).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document of a token file.

    start counts the ids of all documents before it; ids holds little-endian
    unsigned 32-bit integers. A damaged block raises an error.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["ids"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(FILE).parquet(path)
    # one row per shard
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(sizes.select("shard", earlier.alias("shard_start")), "shard")
    placed = placed.select("doc_ids", "lengths", "ids", (F.col("shard_start") + F.col("before")).alias("start"))
    return placed.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids binary")
