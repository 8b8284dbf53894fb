"""Who lies beyond a number's direct contacts: two-step exposure and closed circles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.sources.sinks import stored


def two_hop_exposure(flagged: DataFrame, hubs: tuple[str, ...]) -> DataFrame:
    """Per number, the watchlisted numbers that one intermediate contact leads to.

    ``flagged`` is the symmetric edge table with its watchlist flag.  Paths start
    from the few edges into watchlisted numbers, so an intermediate's contacts
    meet its overdue contacts only, not each other.  Hubs are barred as
    intermediates, since everybody calls them.  ``two_hop_only_num`` leaves out
    numbers that are direct contacts as well.
    """
    edges = stored(flagged.select("src", "dst", "flagged"), "flagged-edges")
    overdue = edges.where("flagged").select(F.col("src").alias("via"), F.col("dst").alias("overdue"))
    overdue = stored(overdue.where(~F.col("via").isin(*hubs)), "overdue-contacts")
    reached = (edges.join(overdue, edges["dst"] == overdue["via"]).where(F.col("src") != F.col("overdue"))
               .select("src", "overdue").distinct())
    # Direct contacts add themselves to the same pair, where it exists.
    direct = edges.where("flagged").select("src", F.col("dst").alias("overdue"), F.lit(False).alias("reached"))
    pairs = (reached.withColumn("reached", F.lit(True)).unionByName(direct).groupBy("src", "overdue")
             .agg(F.bool_or("reached").alias("reached"), F.bool_and("reached").alias("only")))
    everybody = edges.select("src", F.lit(False).alias("reached"), F.lit(False).alias("only"))
    return (pairs.select("src", "reached", "only").unionByName(everybody)
            .groupBy(F.col("src").alias("user_mobile"))
            .agg(F.count_if("reached").alias("two_hop_num"), F.count_if("only").alias("two_hop_only_num")))


def contact_closeness(undirected: DataFrame) -> DataFrame:
    """Per number, how many pairs of its contacts talk with each other.

    Every closed triangle is found once, from its corner with the fewest
    contacts: each pair points from the number with fewer contacts to the one
    with more, and only numbers that one corner points to are paired.  However
    many contacts a number has, it points to at most the square root of twice
    the number of edges, so hubs cost no more than others.
    """
    pairs = stored(undirected.select("a", "b"), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("user_mobile"))
    degrees = stored(ends.groupBy("user_mobile").agg(F.count(F.lit(1)).alias("n_contacts")), "degrees")

    def ranked(end: str) -> DataFrame:
        return degrees.select(F.col("user_mobile").alias(end), F.struct(F.col("n_contacts").alias("n"), "user_mobile").alias(f"{end}_rank"))

    arrows = pairs.join(ranked("a"), "a").join(ranked("b"), "b").select(
        F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high"))
    arrows = stored(arrows.select(F.col("low.user_mobile").alias("src"), F.col("high.user_mobile").alias("dst"), F.col("high.n").alias("n")), "arrows")
    x, y = arrows.alias("x"), arrows.alias("y")
    wedges = x.join(y, (F.col("x.src") == F.col("y.src")) & (F.struct("x.n", "x.dst") < F.struct("y.n", "y.dst")))
    wedges = wedges.select(F.col("x.src").alias("corner"), F.col("x.dst").alias("src"), F.col("y.dst").alias("dst"))
    closed = wedges.join(arrows.select("src", "dst"), ["src", "dst"])
    corners = (closed.select(F.explode(F.array("corner", "src", "dst")).alias("user_mobile"))
               .groupBy("user_mobile").agg(F.count(F.lit(1)).alias("n_acquainted")))
    n = F.col("n_contacts")
    found = F.coalesce(F.col("n_acquainted"), F.lit(0))
    return degrees.join(corners, "user_mobile", "left").select(
        "user_mobile", "n_contacts", found.alias("n_acquainted"),
        F.try_divide(found, n * (n - 1) / 2).alias("closeness"))


def compare_builds(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every directed pair of two edge tables, with both totals and what changed.

    Repeated pairs of the old table are summed.  ``status`` is added, removed,
    same or changed; the totals of a build that lacks the pair are NULL.
    """
    def totals(edges: DataFrame, name: str) -> DataFrame:
        return edges.select("src", "dst", F.col("calltime_sum").alias(f"{name}_sum"), F.col("calltime_cnt").alias(f"{name}_cnt"))

    old = old.groupBy("src", "dst").agg(F.sum("calltime_sum").alias("calltime_sum"), F.sum("calltime_cnt").alias("calltime_cnt"))
    both = totals(old, "old").join(totals(new, "new"), ["src", "dst"], "full")
    same = (F.col("old_sum") == F.col("new_sum")) & (F.col("old_cnt") == F.col("new_cnt"))
    status = (F.when(F.col("old_cnt").isNull(), "added").when(F.col("new_cnt").isNull(), "removed")
              .when(same, "same").otherwise("changed"))
    return both.select("src", "dst", status.alias("status"), "old_sum", "old_cnt", "new_sum", "new_cnt")
