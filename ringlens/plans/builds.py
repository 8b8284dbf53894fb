"""Build jobs: from raw report lines to written graph and subscriber tables.

A build parses the lines once into a narrow staging table (owner, flags,
profile fields, call records, and the raw text only of rejected lines) on
shared storage, because three outputs branch from it: the quarantine, the
edges and the vertices.  Typed tables are written as Parquet
and re-read, which cuts lineage; the headerless CSV exports are written from
those re-read tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ringlens.functions.text import not_blank
from ringlens.operators import audit, calls, graph, profiles, ranking, risk
from ringlens.schemas import PROFILE_FIELDS
from ringlens.session import fresh_path
from ringlens.sources import reports as rep
from ringlens.sources import sinks
from ringlens.sources.tables import of_month, overdue_lists, report_lines, scan_lines
from ringlens.sources.watchlist import load_watchlist

DEFAULT_MONTH = "2024-03"


@dataclass
class GraphBuild:
    """What a graph build wrote, and the counts it observed on the way."""

    out_dir: str
    edges: DataFrame
    vertices: DataFrame
    counts: dict = field(default_factory=dict)


def stage_reports(lines: DataFrame) -> DataFrame:
    """Parsed reports narrowed to what the builds use.

    The raw line is kept only where some flag holds (for the quarantine), so
    the staged table is far smaller than the input text.
    """
    parsed = rep.parse_lines(lines)
    rejected = F.col("bad_json") | F.col("no_owner") | F.col("bad_calls")
    report = F.struct(
        *[F.col(f"report.{f}").alias(f) for f in PROFILE_FIELDS],
        F.struct(F.col("report.task_data.call_info").alias("call_info")).alias("task_data"),
    )
    return parsed.select("batch_file", "line_no", "report_hash", "user_mobile",
                         "bad_json", "no_owner", "bad_calls", report.alias("report"),
                         F.when(rejected, F.col("value")).alias("value"))


def _write_quarantine(staged: DataFrame, path: str) -> dict:
    """Store rejected lines once each, counting them by reason as they are written."""
    rejected = rep.quarantine(staged).dropDuplicates(["batch_file", "line_no"])
    seen = Observation("rejected_lines")
    reason = F.col("reason")
    rejected = rejected.observe(
        seen,
        F.count_if(reason.contains("bad_json")).alias("bad_json"),
        F.count_if(reason.contains("no_owner")).alias("no_owner"),
        F.count_if(reason.contains("bad_calls")).alias("bad_calls"))
    sinks.save_quarantine(rejected, path)
    return dict(seen.get)


def _edges_of(staged: DataFrame) -> DataFrame:
    deduped = calls.dedup_calls(calls.explode_calls(staged))
    oriented = calls.orient_calls(calls.human_calls(deduped))
    return graph.call_edges(graph.observer_edges(oriented))


def _build(spark: SparkSession, lines: DataFrame, out_dir: str, profile_table,
           edge_parts: int | None, vertex_parts: int | None) -> GraphBuild:
    staged = sinks.stored(stage_reports(lines), "staged-reports", long_rows=True)
    counts = _write_quarantine(staged, f"{out_dir}/quarantine")
    sinks.save_table(_edges_of(staged), f"{out_dir}/edges.parquet")
    edges = sinks.load_table(spark, f"{out_dir}/edges.parquet")
    vertices = graph.build_vertices(graph.vertex_stats(edges), profile_table(staged))
    sinks.save_table(vertices, f"{out_dir}/vertices.parquet")
    vertices = sinks.load_table(spark, f"{out_dir}/vertices.parquet")
    sinks.write_csv(edges, f"{out_dir}/edges.csv", edge_parts)
    sinks.write_csv(vertices, f"{out_dir}/vertices.csv", vertex_parts)
    # The three counts were observed while the quarantine was written.
    (spark.createDataFrame([counts], "bad_json BIGINT, no_owner BIGINT, bad_calls BIGINT")
     .write.json(f"{out_dir}/rejected_counts"))
    return GraphBuild(out_dir, edges, vertices, counts)


def build_graph(spark: SparkSession, lines: DataFrame, out_dir: str,
                edge_parts: int | None = None, vertex_parts: int | None = None) -> GraphBuild:
    """Full build over all lines: merged (most complete) profiles.

    The CSV exports get as many files as tasks write them, or as many as stated.
    """
    return _build(spark, lines, out_dir, profiles.merge_profiles, edge_parts, vertex_parts)


def build_month(spark: SparkSession, lines: DataFrame, out_dir: str,
                edge_parts: int | None = None) -> GraphBuild:
    """One month's build: first profiles, the vertex table in one part."""
    return _build(spark, lines, out_dir, profiles.first_profiles, edge_parts, 1)


def build_call_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     parts: int | None = None) -> DataFrame:
    """Directed call graph and vertex table from all report lines.

    Writes quarantine, edges and vertices under ``out_dir`` (a fresh folder
    under the shared state folder by default) and returns the vertices.
    """
    out = out_dir or fresh_path(spark, "call-graph")
    return build_graph(spark, report_lines(spark, data_dir), out, parts, parts).vertices


def build_month_graph(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                      out_dir: str | None = None) -> DataFrame:
    """The call graph of one month's upload files, first profiles attached."""
    out = out_dir or fresh_path(spark, f"month-graph-{month}")
    return build_month(spark, report_lines(spark, data_dir, month), out).vertices


def build_from_text(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                    out_dir: str | None = None) -> DataFrame:
    """Build both graphs from a folder of raw text uploads; return its report lines.

    Writes the graph of all files under ``all`` and that of one month's files
    under ``month`` in ``out_dir`` (a fresh folder under the shared state folder by
    default).  The lines come without blank ones, numbered as in their files.
    """
    out = out_dir or fresh_path(spark, "text-graphs")
    lines = scan_lines(spark, folder).where(not_blank("value"))
    build_graph(spark, lines, f"{out}/all")
    build_month(spark, of_month(lines, month), f"{out}/month")
    return lines


def subscriber_table(lines: DataFrame) -> DataFrame:
    """Per line that is a JSON object, the line's own profile and its owner's
    call statistics (count, total, mean, address histogram as JSON).

    Lines of owners with no deduplicated call are absent.
    """
    parsed = rep.parse_lines(lines)
    deduped = calls.dedup_calls(calls.explode_calls(parsed))
    stats = audit.subscriber_stats(deduped).join(audit.address_dict(
        audit.address_histogram(deduped.withColumn(
            "call_address", F.coalesce(F.col("call_address"), F.lit(""))))), "user_mobile")
    # Stored, so that the join can split an owner of very many lines.
    stats = sinks.stored(stats, "subscriber-stats")
    per_line = (parsed.where(~F.col("bad_json"))
                .select("batch_file", "line_no", F.col("user_mobile").alias("id"),
                        *rep.profile_columns())
                .dropDuplicates(["batch_file", "line_no"]))
    return (per_line.join(stats, per_line["id"] == stats["user_mobile"])
            .select("batch_file", "line_no", "id", *PROFILE_FIELDS[1:],
                    "call_count", "calltime_sum", "calltime_mean", "address_dict"))


def build_subscriber_table(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                           out_dir: str | None = None) -> DataFrame:
    """One month's subscriber table, written as Parquet and headerless CSV."""
    out = out_dir or fresh_path(spark, f"subscribers-{month}")
    sinks.save_table(subscriber_table(report_lines(spark, data_dir, month)),
                     f"{out}/subscribers.parquet")
    table = sinks.load_table(spark, f"{out}/subscribers.parquet")
    sinks.write_csv(table, f"{out}/subscribers.csv")
    return table


def overdue_contact_ranking(edges: DataFrame, watchlist: DataFrame, k: int = 200) -> DataFrame:
    """The k numbers with the most watchlisted neighbours in a call graph."""
    sym = graph.symmetric_edges(graph.undirected_edges(edges))
    scored = risk.overdue_exposure(risk.flag_neighbours(sym, watchlist))
    return ranking.top_k(scored, ranking.exposure_order(), k)


def rank_overdue_contacts(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """From raw report lines and watchlists to the top-k exposed numbers."""
    edges = _edges_of(rep.parse_lines(report_lines(spark, data_dir)))
    return overdue_contact_ranking(edges, load_watchlist(overdue_lists(spark, data_dir)), k)


def monthly_overdue_exposure(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Exposure of every number in each upload month's own call graph.

    Each month's lines are deduplicated, oriented and reconciled on their
    own, as in a monthly build; the month is one more grouping key of every
    aggregate, so all months are computed in the same pass.
    """
    parsed = rep.parse_lines(lines)
    month = ["month"]
    raw = calls.explode_calls(parsed).withColumn(
        "month", F.substring_index(F.col("batch_file"), "/", 1))
    deduped = calls.dedup_calls(raw, month)
    oriented = calls.orient_calls(calls.human_calls(deduped), month)
    edges = graph.call_edges(graph.observer_edges(oriented, month), month)
    sym = graph.symmetric_edges(graph.undirected_edges(edges, month), month)
    return risk.overdue_exposure(risk.flag_neighbours(sym, watchlist, month), by=month)


def exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload month and number: watchlisted neighbours and mean pair totals."""
    return monthly_overdue_exposure(report_lines(spark, data_dir),
                                    load_watchlist(overdue_lists(spark, data_dir)))
