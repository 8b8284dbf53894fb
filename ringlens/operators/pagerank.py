"""Weighted PageRank over row-normalised transition weights.

Power iteration after Page et al. (1999), with the personalisation left
uniform: pr(v) = (1 - d) / N + d * sum over edges (u, v) of pr(u) * w(u, v).

Only ranks move between rounds.  The edges are written once, bucketed by
``src``, so the rank vector is brought to them.  Numbers that own a large share
of all edges would overfill their bucket: their edges are kept apart, spread over
all tasks, and their ranks are broadcast.  At most ``HUBS`` numbers can own that
share, whatever the size of the graph.  Contributions are summed by ``dst``
before they are shuffled.  That sum only helps where a task sees several edges
into the same number, so buckets are few and large: their count follows the
edges, not the session's shuffle partitions.  Each round's ranks are
checkpointed to the shared state folder, so a lost executor repeats single tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.session import fresh_path
from ringlens.sources.sinks import stored

#: A number is a hub if it owns more than 1 / HUBS of all edges: fewer than HUBS do.
HUBS = 10_000
#: Numbers with fewer edges than this are never hubs, however small the graph.
LEAST_HUB = 1_000
#: Edges in one bucket, which one task joins and sums: some 100 MB of its memory.
BUCKET_EDGES = 1_000_000
#: At least so many buckets, for several tasks to share a small graph.
LEAST_BUCKETS = 8


def weighted_pagerank(weights: DataFrame, weight_col: str = "w_biased",
                      damping: float = 0.85, tolerance: float = 1e-5,
                      max_rounds: int = 300, check_every: int = 4) -> DataFrame:
    """Rank every source number of ``weights`` (columns src, dst, weight).

    Iteration stops when the largest change of any rank, relative to the
    rank, over the last ``check_every`` rounds falls below ``tolerance``.
    Rows with a NULL weight carry no rank.  Ranks that have not settled after
    ``max_rounds`` raise an error.
    """
    spark, d = weights.sparkSession, float(damping)
    table = stored(weights.select("src", "dst", F.col(weight_col).alias("w")), "weights")
    degrees = stored(table.groupBy("src").agg(F.count("*").alias("degree")), "degrees")
    n, total = degrees.agg(F.count("*"), F.sum("degree")).first()
    if n == 0:
        return degrees.select(F.col("src").alias("user_mobile"), F.lit(None).cast("double").alias("pr"))
    # fewer than HUBS rows, so they and their ranks can be broadcast
    is_hub = F.col("degree") > max(total / HUBS, LEAST_HUB)
    vertices = degrees.select(F.col("src").alias("user_mobile"), is_hub.alias("hub"))
    hubs = F.broadcast(degrees.where(is_hub).select("src"))
    # Only edges into a ranked number carry rank; for symmetric weights that
    # is every edge.
    edges = table.where("w IS NOT NULL").join(degrees.select(F.col("src").alias("dst")), "dst", "left_semi")
    of_hubs = stored(edges.join(hubs, "src", "left_semi"), "hub-edges")
    name = f"rank_edges_{uuid.uuid4().hex}"
    buckets = max(total // BUCKET_EDGES + 1, LEAST_BUCKETS)
    (edges.join(hubs, "src", "left_anti").repartition(buckets, "src")
     .write.bucketBy(buckets, "src").sortBy("src").option("path", fresh_path(spark, "rank-edges")).saveAsTable(name))
    try:
        return _settled(spark.table(name), of_hubs, vertices, buckets, n, d, tolerance, max_rounds, check_every)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the entry in the catalog; files stay in the state folder


def next_ranks(edges: DataFrame, of_hubs: DataFrame, rank: DataFrame, buckets: int, base: float, d: float) -> DataFrame:
    """One round over rank (user_mobile, hub, pr): the base rank and what neighbours pass on."""
    ranks = rank.select(F.col("user_mobile").alias("src"), "hub", "pr")
    # Dealt like the buckets, so that the join leaves the edges where they are.
    passed = (edges.join(ranks.where("NOT hub").drop("hub").repartition(buckets, "src"), "src")
              .unionByName(of_hubs.join(F.broadcast(ranks.where("hub").drop("hub")), "src")))
    # A zero for every number keeps those that nothing reaches.
    zeros = rank.select(F.col("user_mobile").alias("dst"), "hub", F.lit(0.0).alias("c"))
    return (passed.select("dst", (F.col("pr") * F.col("w")).alias("c")).unionByName(zeros, allowMissingColumns=True)
            .groupBy(F.col("dst").alias("user_mobile"))
            .agg(F.max("hub").alias("hub"), (F.lit(base) + F.lit(d) * F.sum("c")).alias("pr")))


def _settled(edges: DataFrame, of_hubs: DataFrame, vertices: DataFrame, buckets: int, n: int, d: float,
             tolerance: float, max_rounds: int, check_every: int) -> DataFrame:
    rank = previous = vertices.withColumn("pr", F.lit(1.0 / n))
    for step in range(1, max_rounds + 1):
        rank = next_ranks(edges, of_hubs, rank, buckets, (1.0 - d) / n, d).checkpoint(eager=True)
        if step % check_every == 0:
            change = (rank.join(previous.select("user_mobile", F.col("pr").alias("old")), "user_mobile")
                      .agg(F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr"))).first()[0])
            previous = rank
            if change is not None and change < tolerance:
                return rank.drop("hub")
    raise RuntimeError(f"ranks have not settled after {max_rounds} rounds")
