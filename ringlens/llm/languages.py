"""Language identification by Bayesian fusion of evidence.

Texts are scored by one multinomial over hashed byte trigrams per language, learnt
from texts whose language is known. That likelihood is combined with the
language declared in the markup, with the country suffix of the address, and with
a prior for the host. Host priors are shares of languages seen on the host,
smoothed towards those of its domain, and these towards the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ringlens.llm.tables import stored
from ringlens.llm.words import groups, text_bytes

SLOT_BITS = 14
#: While learning, a task holds counts of this many languages before it passes them on.
HELD = 200
#: Scores that a task works out at once: texts times languages.
SCORES = 4_000_000
#: Neighbouring trigrams are not independent: a text weighs as much as this many at most.
EVIDENCE = 40.0
#: How often markup and country suffixes name the right language.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.8
#: Pages that a domain, or the whole corpus, counts for in the prior below it.
SMOOTHING = 10.0
#: Main language of country suffixes.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl"}


def _slots(data: np.ndarray) -> np.ndarray:
    wide = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    gram = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def learn(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages of texts (text, lang) and the log probability of each slot in them.

    The model takes 64 KB per language, whatever the number of texts.
    """

    def passed_on(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, total in held.items():
            slot = np.union1d(np.flatnonzero(total), [0])  # languages without trigrams have a row too
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slot)), pa.array(slot), pa.array(total[slot])], ["lang", "slot", "n"])
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in groups(batches):
            data, text_at = text_bytes(batch.column("text"))
            slots = _slots(data) if len(data) > 2 else np.zeros(0, np.int64)
            texts_of = defaultdict(list)
            for a, b, language in zip(text_at, text_at[1:], batch.column("lang").to_pylist()):
                texts_of[language].append(slots[a : max(b - 2, a)])
            for language, mine in texts_of.items():
                if language not in held:
                    if len(held) == HELD:
                        yield from passed_on(held)
                    held[language] = np.zeros(1 << SLOT_BITS, np.int64)
                held[language] += np.bincount(np.concatenate(mine), minlength=1 << SLOT_BITS)
        yield from passed_on(held)

    def weigh(found: pa.Table) -> pa.Table:
        counts = np.full(1 << SLOT_BITS, 0.5)
        counts[found.column("slot").to_numpy()] += found.column("n").to_numpy()
        return pa.table({"lang": found.column("lang")[:1], "weights": pa.array([np.log(counts / counts.sum()).astype(np.float32).tobytes()], pa.binary())})

    counted = texts.where("lang IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, slot long, n long")
    learnt = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).groupBy("lang").applyInArrow(weigh, "lang string, weights binary")
    rows = sorted(learnt.collect(), key=lambda r: r["lang"])
    model = np.zeros((len(rows), 1 << SLOT_BITS), np.float32)
    for i, r in enumerate(rows):
        model[i] = np.frombuffer(r["weights"], np.float32)
    return [r["lang"] for r in rows], model


def text_scores(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """rows without text, with `scores`: the log likelihood of each language, at most EVIDENCE trigrams strong."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(SCORES // len(model), 1)
        for batch in (group.slice(at, step) for group in groups(batches) for at in range(0, group.num_rows, step)):
            data, text_at = text_bytes(batch.column("text"))
            slots = _slots(data) if len(data) > 2 else np.zeros(0, np.int64)
            start, end = np.minimum(text_at[:-1], len(slots)), np.clip(text_at[1:] - 2, text_at[:-1], None)
            end = np.minimum(end, len(slots))
            size = end - start
            scores = np.zeros((batch.num_rows, len(model)))
            for i, table in enumerate(model):
                sums = np.concatenate([[0.0], np.cumsum(table[slots], dtype=np.float64)])
                scores[:, i] = (sums[end] - sums[start]) / np.maximum(size, 1) * np.minimum(size, EVIDENCE)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(model)), pa.array(scores.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "scores"])

    kept = [c for c in rows.columns if c not in ("text", "scores")]
    return rows.select(*kept, "text").mapInArrow(score, rows.select(*kept).schema.add("scores", ArrayType(DoubleType())))


def visible_text(html: Column) -> Column:
    """The text of a page without markup, scripts, styles and comments.

    What is not closed runs to the end of the page, which also keeps a page from
    being searched to its end again and again.
    """
    return F.regexp_replace(html, r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<!--.*?(?:-->|\z)|</?[a-z!?][^>]*+(?:>|\z)", " ")


def declared_language(html: Column) -> Column:
    """Main part of the lang attribute of the html element, in lower case, or null."""
    found = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^<>]*?\slang\s*+=\s*+["']?([a-z]+)""", 1))
    return F.when(found != "", found)


def _named(languages: Column, name: Column, right: float, n: int) -> Column:
    """Log likelihood of a stated language under each language; neutral if it is missing or unknown."""
    other = np.log((1 - right) / max(n - 1, 1))
    stated = F.transform(languages, lambda x: F.when(x == name, float(np.log(right))).otherwise(float(other)))
    return F.when(F.array_contains(languages, name), stated).otherwise(F.array_repeat(F.lit(0.0), n))


def identify(rows: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """rows without text, with `language` and its `probability`.

    rows: text, declared (a language or null), host (or null) and any others. The
    country suffix is the host's last part; its domain the last two. Empty texts
    are judged by the other evidence, and without any by the whole corpus.
    """
    n = len(languages)
    if not n:
        return rows.drop("text").withColumn("language", F.lit(None).cast("string")).withColumn("probability", F.lit(None).cast("double"))
    names = F.array(*map(F.lit, languages))
    suffixes = F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair))
    scored = text_scores(rows, model).withColumn("_domain", F.substring_index("host", ".", -2))
    suffix = F.element_at(suffixes, F.substring_index("host", ".", -1))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    evidence = add(add(F.col("scores"), _named(names, F.col("declared"), DECLARED_RIGHT, n)), _named(names, suffix, SUFFIX_RIGHT, n))
    scored = stored(scored.withColumn("scores", evidence), "language-scores")
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    seen = stored(scored.groupBy("_domain", "host", best.alias("best")).agg(F.count("*").alias("n")), "host-languages")

    def shares(of: DataFrame, key: list[str], above: Column) -> Column:
        """Per language: its count plus SMOOTHING times the share above, as a share."""
        found = of.groupBy(*key, "best").agg(F.sum("n").alias("n"), F.first(above).alias("above"))
        found = found.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("found"), F.first("above").alias("above"))
        counts = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0)))
        listed = found.select(*key, counts.alias("counts"), "above")
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x) + SMOOTHING
        return listed.select(*key, F.zip_with("counts", "above", lambda c, p: (c + SMOOTHING * p) / total).alias("prior"))

    flat = F.array_repeat(F.lit(1.0 / n), n)
    whole = shares(seen, [], flat).withColumnRenamed("prior", "above")
    whole = F.lit(np.array(whole.first()["above"] or [1.0 / n] * n))
    domains = shares(seen.where("_domain IS NOT NULL"), ["_domain"], whole).withColumnRenamed("prior", "_above")
    # stored before it is joined, so that the rows of a popular host can be split
    hosts = stored(shares(seen.where("host IS NOT NULL").join(domains, "_domain"), ["host"], F.col("_above")), "host-priors")
    fused = scored.join(hosts, "host", "left").withColumn("scores", F.zip_with("scores", F.coalesce("prior", whole), lambda s, p: s + F.log(p)))
    top = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - top))
    kept = [c for c in rows.columns if c not in ("text", "language", "probability")]
    return fused.select(*kept, F.element_at(names, F.array_position("scores", top).cast("int")).alias("language"), (1 / odds).alias("probability"))
