"""Subscribers who talk with largely the same people: an exact set-similarity join.

The similarity of two contact sets is the size of their intersection over that
of their union (Jaccard).  Comparing all subscribers would be quadratic, so
sets meet through few of their members (prefix filtering, after Chaudhuri et al.
2006 and Bayardo et al. 2007).  Every set is ordered from its rarest contact to
its most frequent one.  Two sets that share a large enough part must then share
a contact within the first members of each, so its most frequent contacts,
which very many people have, bring nobody together.  The pairs found are confirmed on
full sets, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringlens.sources.sinks import stored

# Keeps 0.2 * 15 = 3.0000000000000004 from counting as more than 3.
_ROUNDING = 1e-9


def contact_sets(human: DataFrame, hubs: tuple[str, ...]) -> DataFrame:
    """Distinct (user_mobile, contact) of human calls, without the hubs."""
    return (human.where(~F.col("call_other_number").isin(*hubs))
            .select("user_mobile", F.col("call_other_number").alias("contact")).distinct())


def _needed(a_size: Column, b_size: Column, least: float) -> Column:
    """How many members two sets of these sizes must share."""
    return F.ceil((a_size + b_size) * F.lit(least / (1 + least)) - _ROUNDING)


def _prefixes(sets: DataFrame, least: float) -> DataFrame:
    """The members through which each set can meet a similar one.

    Adds ``size``, the set's size; ``rank``, the member's place from the rarest;
    and ``rest``, how many members lie beyond the prefix.
    """
    known = stored(sets.groupBy("contact").agg(F.count(F.lit(1)).alias("people")), "contact-counts")
    ranked = stored(sets.join(known, "contact"), "counted-contacts")
    sizes = stored(sets.groupBy("user_mobile").agg(F.count(F.lit(1)).alias("size")), "set-sizes")
    order = Window.partitionBy("user_mobile").orderBy("people", "contact")
    rest = F.ceil(F.col("size") * F.lit(least) - _ROUNDING) - 1
    return (ranked.withColumn("rank", F.row_number().over(order)).join(sizes, "user_mobile")
            .withColumn("rest", rest)
            # A contact that nobody else has takes its place but meets no one.
            .where((F.col("rank") <= F.col("size") - F.col("rest")) & (F.col("people") > 1))
            .drop("people"))


def similar_sets(sets: DataFrame, least: float = 0.2) -> DataFrame:
    """All pairs a < b of users whose contact sets have a similarity of at least ``least``.

    ``sets`` holds distinct (user_mobile, contact) rows.  Returns a, b, n_shared
    and similarity.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity lies above 0 and up to 1")
    sets = stored(sets, "contact-sets")
    prefix = stored(_prefixes(sets, least), "prefixes")
    a, b = prefix.alias("a"), prefix.alias("b")
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    # What both may still share from this member on, were all the rest equal.
    ahead = F.least(F.col("a.size") - F.col("a.rank"), F.col("b.size") - F.col("b.rank")) + 1
    before = F.least("a.rank", "b.rank") - 1
    needed = _needed(F.col("a.size"), F.col("b.size"), least)
    met = (a.join(b, (F.col("a.contact") == F.col("b.contact")) & (F.col("a.user_mobile") < F.col("b.user_mobile"))
                  & (small >= large * F.lit(least) - _ROUNDING) & (ahead + before >= needed))
           .groupBy(F.col("a.user_mobile").alias("a"), F.col("b.user_mobile").alias("b"),
                    F.col("a.size").alias("a_size"), F.col("b.size").alias("b_size"))
           .agg(F.count(F.lit(1)).alias("met"), F.greatest(F.first("a.rest"), F.first("b.rest")).alias("unseen")))
    # Shared members outside one of the prefixes were not counted yet.
    likely = stored(met.where(F.col("met") + F.col("unseen") >= _needed(F.col("a_size"), F.col("b_size"), least)), "likely-pairs")
    members = likely.join(sets.select(F.col("user_mobile").alias("a"), "contact"), "a")
    shared = (members.join(sets.select(F.col("user_mobile").alias("b"), "contact"), ["b", "contact"], "left_semi")
              .groupBy("a", "b", "a_size", "b_size").agg(F.count(F.lit(1)).alias("n_shared")))
    similarity = F.col("n_shared") / (F.col("a_size") + F.col("b_size") - F.col("n_shared"))
    return (shared.withColumn("similarity", similarity).where(F.col("similarity") >= least)
            .select("a", "b", "n_shared", "similarity"))
