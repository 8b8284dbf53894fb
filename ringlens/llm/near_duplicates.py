"""Near-duplicate documents by MinHash.

Two documents are linked when their sets of five-word shingles overlap by 75%
or more (intersection over union). The stages:

1. Every text becomes a shingle set and the minima of 128 universal hash
   functions over it. Documents with equal sets form one class.
2. The minima are cut into 32 bands of four. Classes that agree on a band share
   a bucket; a linked pair misses all buckets with a chance of 5 in a million.
3. In each bucket every class is compared with the bucket's smallest one: first
   by its minima, then by the full sets. Confirmed links give components.
4. Buckets that still hold several components can hide links between other
   members. These are grouped into families. A family too large for one block
   is first split by its rarest shingles: two linked classes must share one of
   them, so look-alikes that differ in a quarter of their text part here.
   All classes of a family that lie in different components are then compared
   on their full sets, in blocks of bounded size. Only links are written, never
   the compared pairs.
5. Components over all links give each document's group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlens.llm.components import components
from ringlens.llm.tables import stored
from ringlens.llm.words import SPACED, cut_words, groups, mix, range_hashes, windows

SHINGLE = 5
#: Least intersection over union of a link, in percent.
SIMILAR = 75
BANDS, ROWS = 32, 4
#: Pairs whose minima agree on a smaller share are not links: 0.75 less over six
#: standard deviations of the estimate.
LEAST_AGREEMENT = 0.5
#: Classes of a family per block; two blocks are compared in one task.
BLOCK = 1000

_random = np.random.default_rng(20240101)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of one to four words has one shingle, the whole sequence; a null or
    wordless text has none.
    """
    words = cut_words(texts, SPACED, lower=True)
    hashes = words.hashes()
    at, keys = windows(hashes, words.first, SHINGLE)
    bounds = np.searchsorted(at, words.first)
    whole = range_hashes(hashes, words.first[:-1], words.first[1:])
    count = np.diff(words.first)
    return [
        np.unique(keys[bounds[i] : bounds[i + 1]]) if count[i] >= SHINGLE else whole[i : i + min(int(count[i]), 1)]
        for i in range(len(words))
    ]


def minima(shingles: np.ndarray, step: int = 512) -> np.ndarray:
    """Smallest value of each universal hash function over a set of shingles."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), step):
        np.minimum(low, (_FACTORS[:, None] * shingles[i : i + step] + _SHIFTS[:, None]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def _set_key(shingles: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, body, n_shingles, key, minima) per row of docs; key is null without words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("body"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array([minima(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "body", "n_shingles", "key", "minima"],
            )

    texts = docs.select("doc_id", F.xxhash64("text").alias("body"), "text")
    return texts.mapInArrow(rows, "doc_id long, body long, n_shingles long, key long, minima binary")


def buckets(classes: DataFrame) -> DataFrame:
    """(bucket, key): one row per band of each class."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            bucket = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(low), 1))
            for i in range(ROWS):
                bucket = mix(bucket * np.uint64(31) + low[:, :, i])
            keys = np.repeat(batch.column("key").to_numpy(zero_copy_only=False), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(bucket.reshape(-1).astype(np.int64)), pa.array(keys)], ["bucket", "key"])

    return classes.select("key", "minima").mapInArrow(rows, "bucket long, key long")


def _with_shingles(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(key, minima, shingles) of the chosen classes (doc_id, key, minima), from one document each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            sets = shingle_sets(batch.column("text"))
            # documents that share an id can have other texts: only the class itself counts
            same = [i for i, (s, k) in enumerate(zip(sets, batch.column("key").to_pylist())) if _set_key(s) == k]
            part = batch.take(pa.array(same, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("minima"), pa.array([sets[i].tobytes() for i in same], pa.binary())], ["key", "minima", "shingles"]
            )

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("key", "minima", "text")
    return texts.mapInArrow(rows, "key long, minima binary, shingles binary").dropDuplicates(["key"])


def _linked(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    return 100 * shared >= SIMILAR * (a + b - shared)


def _confirmed(pairs: DataFrame) -> DataFrame:
    """The pairs (u, v) with their minima and shingles that are links."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                low = [np.frombuffer(batch.column(c)[i].as_buffer(), np.uint32) for c in ("u_minima", "v_minima")]
                if (low[0] == low[1]).mean() < LEAST_AGREEMENT:
                    continue
                a, b = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint64) for c in ("u_shingles", "v_shingles"))
                if _linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)):
                    keep.append(i)
            yield batch.select(["u", "v"]).take(pa.array(keep, pa.int64()))

    return pairs.mapInArrow(rows, "u long, v long")


def _links_between(table: pa.Table) -> pa.Table:
    """Links that join different components among the classes of two blocks.

    Each class outside the largest component is held against all others at
    once: its shingles are marked, and the marks of every set are summed.
    """
    keys = table.column("key").to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
    group = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
    size = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.concatenate([[0], np.cumsum(size)])
    marks = np.zeros(int(ids.max()) + 1, np.int32)
    found = []
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        others = np.flatnonzero(group != group[i])
        if not len(others):
            break
        mine = ids[at[i] : at[i + 1]]
        marks[mine] = 1
        shared = np.add.reduceat(marks[ids], at[:-1])[others]
        marks[mine] = 0
        for j in others[_linked(shared, size[i], size[others])]:
            if group[j] != group[i]:
                found.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return pa.table({"u": pa.array([a for a, _ in found], pa.int64()), "v": pa.array([b for _, b in found], pa.int64())})


def _shingle_rows(sets: DataFrame, step: int = 100_000) -> DataFrame:
    """(family, component, key, n, shingle): one row per shingle of each class, n being its number of shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shingles = np.frombuffer(batch.column("shingles")[i].as_buffer(), np.int64)
                for at in range(0, len(shingles), step):
                    part = shingles[at : at + step]
                    of = batch.slice(i, 1).select(["family", "component", "key"]).take(pa.array(np.zeros(len(part), np.int64)))
                    yield pa.RecordBatch.from_arrays([*of.columns, pa.array(np.full(len(part), len(shingles))), pa.array(part)], [*of.schema.names, "n", "shingle"])

    return sets.select("family", "component", "key", "shingles").mapInArrow(rows, "family long, component long, key long, n long, shingle long")


def _split_families(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The classes (family, component, key) that can still have links, in smaller families.

    Put the shingles of every set in one order, rarest in the family first. The
    first shingle that two linked sets share then stands early in both: no later
    than all but 6/7 of the smaller set, and all but 3/4 of the larger one.
    Classes that share no such shingle with another component have no link.
    """
    place = ["family", "shingle"]
    spread = F.min("component") < F.max("component")
    rows = stored(_shingle_rows(members.join(sets.select("key", "shingles"), "key")), "family-shingles")
    shared = stored(rows.groupBy(*place).agg(F.count("*").alias("held"), spread.alias("spread")).where("spread").drop("spread"), "shared-shingles")
    # shingles of one component alone come first in the order; they are counted, not sent
    ordered = Window.partitionBy("key").orderBy("held", "shingle")
    behind = F.col("n") - F.count("*").over(Window.partitionBy("key")) + F.row_number().over(ordered) - 1
    early = (
        rows.join(shared, place).withColumn("before", behind)
        .where("4 * before <= n")
        .select(*place, "component", "key", F.expr("7 * before <= n").alias("first"))
    )
    early = stored(early, "early-shingles")
    met = stored(early.groupBy(*place).agg(F.min("component").alias("low"), (spread & F.bool_or("first")).alias("open")).where("open").drop("open"), "meetings")
    still = stored(early.join(met, place).select("component", "key", "low").distinct(), "split-classes")
    return _families(still)


def _families(met: DataFrame) -> DataFrame:
    """(family, component, key) of classes (component, key, low) that met the component low."""
    families = components(met.select(F.col("component").alias("u"), F.col("low").alias("v")))
    named = families.select(F.col("node").alias("component"), F.col("component").alias("family"))
    return stored(met.select("component", "key").distinct().join(named, "component").select("family", "component", "key"), "families")


def _links_in_families(bands: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the components that still meet in a bucket."""
    placed = (
        bands.join(known.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    )
    spans = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = _families(stored(placed.join(spans.select("bucket", "low"), "bucket").select("key", "component", "low").distinct(), "open-classes"))
    large = stored(members.groupBy("family").count().where(F.col("count") > BLOCK).select("family"), "large-families")
    if not large.isEmpty():
        members = members.join(large, "family", "left_anti").unionByName(_split_families(members.join(large, "family"), sets))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    sized = members.join(stored(members.groupBy("family").agg(F.count("*").alias("size")), "family-sizes"), "family").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = (
        sized.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "component", "key")
        .join(sets.select("key", "shingles"), "key")
    )
    return dealt.groupBy("family", "a", "b").applyInArrow(_links_between, "u long, v long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, body, n_shingles, component_id, kept) per row of docs (doc_id, text).

    component_id is the smallest doc_id among the documents that links reach
    from this one, itself included; kept marks that document. body is xxhash64 of
    the text, which tells rows apart that share an id. Documents without
    words and rows without a doc_id are linked with nothing. Rows that repeat a
    doc_id and its text are kept or dropped together.
    """
    signed = stored(signatures(docs.where("doc_id IS NOT NULL")), "signatures")
    classes = signed.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("minima").alias("minima"))
    bands = stored(buckets(classes), "bands")
    leaders = bands.groupBy("bucket").agg(F.min("key").alias("leader"), F.count("*").alias("size")).where("size > 1").select("bucket", "leader")
    shared = bands.join(leaders, "bucket")
    pairs = stored(shared.where("key <> leader").select(F.col("leader").alias("u"), F.col("key").alias("v")).distinct(), "pairs")
    wanted = pairs.select(F.col("u").alias("key")).union(pairs.select("v")).distinct()
    sets = stored(_with_shingles(docs, classes.join(wanted, "key")), "shingle-sets")
    u, v = (sets.select(F.col("key").alias(x), F.col("minima").alias(f"{x}_minima"), F.col("shingles").alias(f"{x}_shingles")) for x in "uv")
    links = stored(_confirmed(pairs.join(v, "v").join(u, "u")), "links")
    more = _links_in_families(shared.select("bucket", "key"), components(links), sets)
    found = components(links.unionByName(more))
    placed = signed.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    placed = stored(placed.select("doc_id", "body", "n_shingles", "component"), "placed")
    firsts = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(firsts, "component", "left").select("doc_id", "body", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    unnamed = signatures(docs.where("doc_id IS NULL")).select("doc_id", "body", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.unionByName(unnamed).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
