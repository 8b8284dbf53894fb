"""The directed call graph and its derived forms.

A call between two subscribers is in both their reports.  Totals are first
taken per observing owner (``observer_edges``); for each directed pair the
view with more calls, then more seconds, supplies both totals
(``call_edges``).  Views are never added, and never matched call by call.

Every aggregation here is a keyed hash or sort aggregate with a map-side
partial step, so hub numbers (a masked number many people call, a shared test
account) are combined on each map task before the shuffle.  Vertex statistics
come from one aggregation over both ends of each edge instead of three
aggregations and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.functions.text import starts_with_char

VERTEX_STAT_COLUMNS = ["user_mobile", "calltime_sum", "call_cnt", "callingtime_sum",
                       "calling_cnt", "calledtime_sum", "called_cnt"]


def observer_edges(oriented: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Duration and count per directed pair, as each observer reports them."""
    return (oriented.groupBy(*(by or []), "src", "dst", "observer")
            .agg(F.sum("call_time").alias("calltime_sum"),
                 F.count(F.lit(1)).alias("calltime_cnt")))


def call_edges(observed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One edge per directed pair: the observer view with the larger count,
    then the larger duration."""
    keys = [*(by or []), "src", "dst"]
    best = F.max(F.struct(F.col("calltime_cnt").alias("cnt"),
                          F.col("calltime_sum").alias("total"))).alias("v")
    return (observed.groupBy(*keys).agg(best)
            .select(*keys, F.col("v.total").alias("calltime_sum"),
                    F.col("v.cnt").alias("calltime_cnt")))


def doubly_observed_edges(observed: DataFrame) -> DataFrame:
    """Directed pairs reported by more than one owner, with the observer count."""
    return (observed.groupBy("src", "dst")
            .agg(F.count_distinct("observer").alias("n"))
            .where(F.col("n") > 1))


def vertex_stats(edges: DataFrame) -> DataFrame:
    """Per number on an edge: total, outgoing and incoming duration and count.

    A direction with no edge is NULL, not 0; a self-loop counts at both ends.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("user_mobile"), F.lit(True).alias("out"),
                 F.col("calltime_sum").alias("s"), F.col("calltime_cnt").alias("c")),
        F.struct(F.col("dst").alias("user_mobile"), F.lit(False).alias("out"),
                 F.col("calltime_sum").alias("s"), F.col("calltime_cnt").alias("c")),
    )))
    out, inc = F.col("out"), ~F.col("out")
    return (ends.groupBy("user_mobile")
            .agg(F.sum("s").alias("calltime_sum"), F.sum("c").alias("call_cnt"),
                 F.sum(F.when(out, F.col("s"))).alias("callingtime_sum"),
                 F.sum(F.when(out, F.col("c"))).alias("calling_cnt"),
                 F.sum(F.when(inc, F.col("s"))).alias("calledtime_sum"),
                 F.sum(F.when(inc, F.col("c"))).alias("called_cnt")))


def build_vertices(stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach profiles to vertex statistics; numbers with no profile get NULLs.

    Both sides have one row per number, so the join has no skew; an owner
    without an edge does not appear.
    """
    from ringlens.operators.profiles import PROFILE_OUTPUT
    return stats.join(profiles.select(*PROFILE_OUTPUT), "user_mobile", "left") \
        .select(*VERTEX_STAT_COLUMNS, *PROFILE_OUTPUT[1:])


def undirected_edges(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per unordered pair (a > b): totals summed over both directions.

    Self-loops are dropped.
    """
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(*(by or []), F.greatest("src", "dst").alias("a"),
                     F.least("src", "dst").alias("b"))
            .agg(F.sum("calltime_sum").alias("calltime_sum"),
                 F.sum("calltime_cnt").alias("calltime_cnt")))


def symmetric_edges(undirected: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each undirected pair in both directions with the same totals."""
    return undirected.select(*(by or []), F.inline(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"),
                 "calltime_sum", "calltime_cnt"),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"),
                 "calltime_sum", "calltime_cnt"),
    )))


def adjacency(sym: DataFrame) -> DataFrame:
    """Each number's neighbour list, sorted by neighbour number.

    The list of a hub is as long as its degree; it is an output for
    inspection, and the scoring path never builds it.
    """
    return (sym.groupBy("src")
            .agg(F.sort_array(F.collect_list(F.struct("dst", "calltime_sum", "calltime_cnt")))
                 .alias("neighbours"))
            .select("src", "neighbours", F.size("neighbours").cast("bigint").alias("n")))


def edges_by_prefix(edges: DataFrame, prefix: str = "1370") -> DataFrame:
    """Edges whose calling number starts with ``prefix`` (exact text)."""
    return edges.where(starts_with_char("src", prefix))


def edges_to_number(edges: DataFrame, number: str) -> DataFrame:
    """Incoming edges of one number, self-loops included."""
    return edges.where(F.col("dst") == number)


def subscribers_only(vertices: DataFrame) -> DataFrame:
    """Vertices of numbers that uploaded a report."""
    return vertices.where(F.coalesce(F.col("file_people"), F.lit(False)))


def vertex_ids(vertices: DataFrame) -> DataFrame:
    """The vertex key as a one-column ``id`` table."""
    return vertices.select(F.col("user_mobile").alias("id"))
