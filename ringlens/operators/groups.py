"""Groups of numbers tied by frequent calls: connected components of the call graph.

Every number points to a smaller or equal one of its group, at first to itself.
In each round a number, and the one it points to, move on to the smallest number
that any neighbour reaches in two steps; so chains halve from round to round
(after Shiloach and Vishkin, 1982, in the form of Zhang, Azad and Hu, 2020).  When
nothing moves, all point to the smallest number of their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.sources.sinks import stored


def frequent_ties(undirected: DataFrame, min_calls: int, hubs: tuple[str, ...]) -> DataFrame:
    """Pairs (a, b) with at least ``min_calls`` calls, neither of them a hub."""
    return (undirected.where((F.col("calltime_cnt") >= min_calls) & ~F.col("a").isin(*hubs) & ~F.col("b").isin(*hubs))
            .select("a", "b"))


def components(pairs: DataFrame) -> DataFrame:
    """(number, group_id) of every number in a pair (a, b); group_id is the group's smallest number."""
    edges = stored(pairs.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                                 F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))), "ties")
    points = stored(edges.select("u").distinct().select("u", F.col("u").alias("to")), "groups")
    while True:
        second = points.select(F.col("u").alias("to"), F.col("to").alias("far"))
        steps = stored(points.join(second, "to").select("u", "to", "far"), "group-steps")
        reach = edges.join(steps.select(F.col("u").alias("v"), "far"), "v").groupBy("u").agg(F.min("far").alias("near"))
        # Of what a number, its neighbours and the number it points to reach, the smallest wins.
        offers = steps.join(stored(reach, "group-reach"), "u").select(F.inline(F.array(
            F.struct("u", F.least("far", "near").alias("to")),
            F.struct(F.col("to").alias("u"), F.col("near").alias("to")))))
        moved = stored(offers.groupBy("u").agg(F.min("to").alias("to")), "groups")
        changed = moved.join(points, ["u", "to"], "left_anti")
        if changed.isEmpty():
            return moved.select(F.col("u").alias("number"), F.col("to").alias("group_id"))
        points = moved


def contact_groups(ties: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per number with a tie (a, b): its group, the group's size and overdue members."""
    members = components(ties).withColumnRenamed("number", "user_mobile")
    listed = watchlist.select("user_mobile").distinct().withColumn("overdue", F.lit(1))
    sizes = members.join(listed, "user_mobile", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.count("overdue").alias("overdue_members"))
    return (members.join(stored(sizes, "group-sizes"), "group_id")
            .select("user_mobile", "group_id", "group_size", "overdue_members"))
