"""Jobs over the exported call graph (edge and vertex CSV lines) and watchlists.

The scoring chain is:

    edge lines -> parse_edge_lines -> undirected_edges -> symmetric_edges
               -> flag_neighbours (with the watchlist) -> weights / exposure
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringlens.operators import graph, ranking, risk
from ringlens.operators.pagerank import weighted_pagerank as pagerank
from ringlens.session import fresh_path
from ringlens.sources import exports, sinks
from ringlens.sources.tables import edge_exports, overdue_lists, vertex_exports
from ringlens.sources.watchlist import load_watchlist as watchlist_of
from ringlens.schemas import EXPOSURE_SCHEMA

# The shared test account; the default number whose incoming edges are listed.
TEST_ACCOUNT = "17000000000"

TOP_EXPOSED = 200
HANDOFF_SIZE = 100_000
CUTOFF_ROWS = 10


def exported_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_edge_lines(edge_exports(spark, data_dir))


def exported_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.scan_csv_typed(vertex_exports(spark, data_dir))


def symmetric_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.symmetric_edges(graph.undirected_edges(exported_edges(spark, data_dir)))


def flagged_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.flag_neighbours(symmetric_graph(spark, data_dir), load_watchlist(spark, data_dir))


def exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.overdue_exposure(flagged_graph(spark, data_dir))


# ---- readers -------------------------------------------------------------

def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exported_edges(spark, data_dir)


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return exported_vertices(spark, data_dir)


def scan_csv_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.scan_csv_positional(vertex_exports(spark, data_dir))


def load_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist_of(overdue_lists(spark, data_dir))


def compact_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge export lines as one text file and read them back."""
    return sinks.write_lines(edge_exports(spark, data_dir), fresh_path(spark, "edge-lines"))


# ---- edge and vertex views -----------------------------------------------

def edges_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "1370") -> DataFrame:
    return graph.edges_by_prefix(exported_edges(spark, data_dir), prefix)


def edges_to_number(spark: SparkSession, data_dir: str, number: str = TEST_ACCOUNT) -> DataFrame:
    return graph.edges_to_number(exported_edges(spark, data_dir), number)


def subscribers_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.subscribers_only(exported_vertices(spark, data_dir))


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_ids(exported_vertices(spark, data_dir))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.undirected_edges(exported_edges(spark, data_dir))


def symmetric_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return symmetric_graph(spark, data_dir)


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency(symmetric_graph(spark, data_dir))


def vertex_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_stats(exported_edges(spark, data_dir))


# ---- watchlist scoring ---------------------------------------------------

def flagged_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.flagged_subscribers(exported_vertices(spark, data_dir),
                                    load_watchlist(spark, data_dir))


def flag_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_graph(spark, data_dir)


def log_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.log_weights(symmetric_graph(spark, data_dir))


def linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.linear_weights(symmetric_graph(spark, data_dir))


def build_transition_weights(spark: SparkSession, data_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Watchlist-biased transition weights, written as a Parquet table.

    The table is written to ``out_path`` (a fresh folder under the shared
    state folder by default) and returned as read back.
    """
    weights = risk.biased_weights(flagged_graph(spark, data_dir))
    path = out_path or fresh_path(spark, "weights")
    sinks.save_table(weights, path)
    return sinks.load_table(spark, path)


def score_overdue_exposure(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None, show: bool = False) -> DataFrame:
    """Exposure of every number, saved typed and reloaded unchanged.

    Writes ``exposure.parquet`` and the top 200 by exposure (ties by number)
    as ``top_exposed.parquet`` under ``out_dir`` (a fresh folder under the
    shared state folder by default); with ``show`` the top 200 are also
    printed.  Returns the reloaded exposure table.
    """
    out = out_dir or fresh_path(spark, "exposure")
    sinks.save_table(exposure(spark, data_dir), f"{out}/exposure.parquet")
    scored = sinks.load_table(spark, f"{out}/exposure.parquet", EXPOSURE_SCHEMA)
    top = ranking.top_k(scored, ranking.exposure_order(), TOP_EXPOSED)
    sinks.save_table(top, f"{out}/top_exposed.parquet")
    if show:
        sinks.load_table(spark, f"{out}/top_exposed.parquet").orderBy("rank").show(TOP_EXPOSED, False)
    return scored


def watchlisted_neighbour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.overdue_exposure(flagged_graph(spark, data_dir), listed_means_only=True)


def top_exposed(spark: SparkSession, data_dir: str, k: int = TOP_EXPOSED) -> DataFrame:
    return ranking.top_k(exposure(spark, data_dir), ranking.exposure_order(), k)


def top_exposed_ids(spark: SparkSession, data_dir: str, k: int = HANDOFF_SIZE) -> DataFrame:
    return ranking.ranked_top(exposure(spark, data_dir), ranking.exposure_order(), k) \
        .select("user_mobile")


def top_cutoff(spark: SparkSession, data_dir: str, k: int = HANDOFF_SIZE,
               n: int = CUTOFF_ROWS) -> DataFrame:
    return ranking.rank_window(exposure(spark, data_dir), ranking.exposure_order(), k, n) \
        .select("user_mobile", "over_num", "rank")


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = risk.biased_weights(flagged_graph(spark, data_dir))
    return pagerank(weights)
