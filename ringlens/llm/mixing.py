"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words. Blocks are allocated to sources by
highest quotients, then to the shards of each source, so every shard gets an
integer quota. The documents of a shard lie in seeded random order on one line of
words; the quota is filled with whole passes over the line and one run of
neighbouring words from a seeded place. Only the first and last document of
that run can be taken in part.

All steps are DataFrame expressions. A shard holds about SHARD_WORDS words, so a
source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringlens.llm.tables import stored

BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
#: No document is taken more often than this.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """parties with `quota`: their group's seats, dealt by the quotients weight / (2k + 1).

    Every party's seats are known to within a few from its share, so only the
    quotients near the cut are ranked: about four per party, however many seats
    there are. Equal quotients go to the party that sorts first. Parties
    without weight get nothing.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    w = F.greatest(F.col(weight).cast("double"), F.lit(0.0))
    share = F.coalesce(F.try_divide(w, F.sum(w).over(whole)), F.lit(0.0))
    doubt = F.sum((w > 0).cast("long")).over(whole) / 2
    seat = F.col(seats)
    bounded = parties.withColumn("_sure", F.greatest(F.lit(0), F.floor(share * (seat - doubt) - 0.5)).cast("long")).withColumn(
        "_most", F.greatest(F.lit(0), F.ceil(share * (seat + doubt) + 0.5)).cast("long")
    )
    tried = bounded.where(w > 0).withColumn("_left", seat - F.sum("_sure").over(whole)).withColumn("_k", F.explode(F.sequence("_sure", "_most")))
    rank = F.row_number().over(whole.orderBy((w / (2 * F.col("_k") + 1)).desc(), F.col(party).asc_nulls_last(), "_k"))
    won = tried.withColumn("_rank", rank).groupBy(*group, party).agg(
        F.first("_sure").alias("_sure"), F.sum((F.col("_rank") <= F.col("_left")).cast("long")).alias("_won")
    )
    same = F.lit(True)
    for c in [*group, party]:
        same = same & F.col(f"p.{c}").eqNullSafe(F.col(f"q.{c}"))
    return parties.alias("p").join(won.alias("q"), same, "left").select("p.*", F.coalesce(F.col("q._sure") + F.col("q._won"), F.lit(0)).alias("quota"))


def targets(sources: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """sources (source, source_size, weight) with `target`, in words.

    Together the targets are `share` of all words, in proportion to the weights;
    what would exceed max_repeats times a source's size is shared among the others
    in the same way. One row per source, so its windows are small.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0))
    full = sources.withColumn("_full", cap * F.sum("weight").over(onward) <= left * F.col("weight"))
    rest = total - F.coalesce(F.sum(F.when(F.col("_full"), cap)).over(everything), F.lit(0))
    level = F.try_divide(rest, F.sum(F.when(~F.col("_full"), F.col("weight"))).over(everything))
    return full.withColumn("target", F.when(F.col("_full"), cap).otherwise(F.col("weight") * level).cast("double")).drop("_full")


def mix(docs: DataFrame, sources: DataFrame, seed: int = 0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """docs (doc_id, source, size and any others) with their part in the mix.

    sources: source, source_size (the sum of sizes) and target, one row each;
    null is a source like any other. Added columns: source_size, target, copies
    (times the whole document is taken), part_start and part_words (the stretch
    of its words taken once more) and taken, the words taken in all. Reruns give
    the same rows; repeated rows are placed side by side and taken independently.
    """
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("long")
    quotas = apportion(sources.withColumn("_blocks", blocks), [], "source", "target", "_blocks").select(
        F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("_seats"), F.ceil(F.col("source_size") / SHARD_WORDS).alias("_shards")
    )
    placed = docs.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.coalesce(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest("_shards", F.lit(1))), F.lit(0))
    )
    shards = placed.groupBy("_source", "_shard").agg(F.sum("size").alias("_words"), F.first("_seats").alias("_seats"))
    shards = apportion(shards, ["_source"], "_shard", "_words", "_seats")
    length = F.col("_words")
    quota = F.least(F.col("quota") * BLOCK_WORDS, length * max_repeats)
    run = F.when(length > 0, quota % length).otherwise(0)
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), length - run + 1)
    shards = shards.select(
        F.col("_source").alias("_s"), F.col("_shard").alias("_h"), F.coalesce(F.floor(F.try_divide(quota, length)), F.lit(0)).alias("copies"),
        start.alias("_from"), (start + run).alias("_to"),
    ).withColumn("copies", F.col("copies").cast("long"))
    placed = placed.join(shards, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))
    line = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    first = F.greatest("_from", F.col("_end") - F.col("size"))
    words = F.greatest(F.lit(0), F.least("_to", "_end") - first)
    return (
        placed.withColumn("_end", end)
        .withColumn("part_words", words.cast("long"))
        .withColumn("part_start", F.when(F.col("part_words") > 0, first - F.col("_end") + F.col("size")).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part_words"))
        .select(*(F.col(f"`{c}`") for c in docs.columns), "source_size", "target", "copies", "part_start", "part_words", "taken")
    )


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, source_size, weight) of docs; sources in order weigh 1, 2, ..., cycle, 1, ..."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1)


def _pieces(text: Column, take: Column) -> Column:
    """The texts that a mix takes from one document: whole copies, then the part."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(words, take["part_start"].cast("int") + 1, take["part_words"].cast("int")), "")
    part = F.when(take["part_words"] == take["size"], text).otherwise(cut)
    copies = F.array_repeat(text, take["copies"].cast("int"))
    return F.when(take["part_words"] > 0, F.concat(copies, F.array(part))).otherwise(copies)


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """docs (doc_id, source, text and any others) as often as their source's target takes them.

    The sources weigh 1, 2, 3, 1, ... in order. One row per whole copy, and per
    part with its text cut to it; all other columns come unchanged. Documents
    without words add nothing to a mix and have no row; null is a source like any
    other. Repeated rows are taken independently.

    The mix itself works on ids and sizes. The texts meet it once, by their id and
    a hash of the whole row, so only rows that are equal in every column share
    their takings; each of them then gets one.
    """
    id, row = F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    sized = stored(docs.select("doc_id", "source", row, id, word_count(F.col("text")).alias("size")), "sizes")
    taken = mix(sized, targets(cycled_weights(sized)), seed).where("taken > 0")
    takes = taken.groupBy("id", "row").agg(F.collect_list(F.struct("size", "copies", "part_start", "part_words")).alias("takes"))
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), id, row).join(takes, ["id", "row"])
    # equal rows lie side by side after the join; one may have no takings of its own
    place = F.row_number().over(Window.partitionBy("id", "row").orderBy("row"))
    found = found.withColumn("take", F.get("takes", place - 1)).where("take IS NOT NULL")
    texts = found.select("doc", F.explode(_pieces(F.col("doc.text"), F.col("take"))).alias("text"))
    return texts.select(*(F.col("text" if c == "text" else f"doc.`{c}`") for c in docs.columns))
