"""Jobs over the raw carrier report lines of a data folder.

Each job takes ``(spark, data_dir)``, reads ``report_lines`` (and other tables
where needed) and returns a lazy DataFrame.  They share one chain:

    lines -> parse_lines -> explode_calls -> dedup_calls -> human_calls -> ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlens.functions.text import not_blank
from ringlens.operators import audit, calls, graph, profiles
from ringlens.sources import reports as rep
from ringlens.sources.tables import number_prefixes, report_lines

# Two subscribers who report calls to each other, for the pair timeline.
DEFAULT_PAIR = ("13400000000", "13700000000")


def parsed_reports(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return rep.parse_lines(report_lines(spark, data_dir, month))


def deduplicated_calls(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return calls.dedup_calls(calls.explode_calls(parsed_reports(spark, data_dir, month)))


def human_call_table(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return calls.human_calls(deduplicated_calls(spark, data_dir, month))


def call_edge_table(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """The edges table: reconciled observer views of oriented human calls."""
    oriented = calls.orient_calls(human_call_table(spark, data_dir, month))
    return graph.call_edges(graph.observer_edges(oriented))


# ---- parsing -------------------------------------------------------------

def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.parse_reports(report_lines(spark, data_dir))


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.scan_json_inferred(report_lines(spark, data_dir))


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.extract_profiles(parsed_reports(spark, data_dir))


def extract_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.extract_calls(parsed_reports(spark, data_dir))


def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.extract_accounts(parsed_reports(spark, data_dir))


def extract_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.extract_sms(parsed_reports(spark, data_dir))


# ---- profiles ------------------------------------------------------------

def first_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.first_profiles(parsed_reports(spark, data_dir))


def merge_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.merge_profiles(parsed_reports(spark, data_dir))


# ---- calls ---------------------------------------------------------------

def dedup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated_calls(spark, data_dir)


def human_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return human_call_table(spark, data_dir)


def digit_human_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.digit_human_calls(deduplicated_calls(spark, data_dir))


def self_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.self_calls(deduplicated_calls(spark, data_dir))


def non_mobile_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.non_mobile_calls(deduplicated_calls(spark, data_dir))


def bad_length_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.bad_length_calls(deduplicated_calls(spark, data_dir))


def unknown_type_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.unknown_type_calls(deduplicated_calls(spark, data_dir))


def orient_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.orient_calls(human_call_table(spark, data_dir))


def pair_timeline(spark: SparkSession, data_dir: str, a: str = DEFAULT_PAIR[0],
                  b: str = DEFAULT_PAIR[1]) -> DataFrame:
    return calls.pair_timeline(deduplicated_calls(spark, data_dir), a, b)


def preview_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.preview_calls(deduplicated_calls(spark, data_dir))


# ---- audits --------------------------------------------------------------

def number_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.number_shapes(deduplicated_calls(spark, data_dir))


def mobile_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.mobile_shapes(number_shapes(spark, data_dir))


def prefix_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.prefix_histogram(number_shapes(spark, data_dir))


def unknown_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unknown_type_count(deduplicated_calls(spark, data_dir))


def call_quality_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.call_quality_shares(deduplicated_calls(spark, data_dir))


def channel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.channel_completeness(extract_profiles(spark, data_dir))


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.payload_shapes(parsed_reports(spark, data_dir))


def upload_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.upload_volume(parsed_reports(spark, data_dir))


def subscriber_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.subscriber_stats(deduplicated_calls(spark, data_dir))


def address_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.address_histogram(deduplicated_calls(spark, data_dir))


def sms_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sms_peer_stats(extract_sms(spark, data_dir))


def non_mobile_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.non_mobile_class_counts(deduplicated_calls(spark, data_dir),
                                         number_prefixes(spark, data_dir))


def approx_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_contact_counts(human_call_table(spark, data_dir))


# ---- graph views ---------------------------------------------------------

def observer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.observer_edges(orient_calls(spark, data_dir))


def doubly_observed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.doubly_observed_edges(observer_edges(spark, data_dir))


# ---- whole-table summaries -----------------------------------------------

def _per_line(parsed: DataFrame, *more: Column) -> DataFrame:
    """One narrow row per distinct line: its flags, its owner and its raw calls.

    Raw calls are counted as the sizes of the usable lines' record lists, so
    calls are never exploded.  Blank lines have no flag but ``blank``.
    """
    records = F.flatten(F.transform(F.col("report.task_data.call_info"),
                                    lambda e: e["call_record"]))
    filled = F.coalesce(not_blank("value"), F.lit(False))
    owned_line = ~F.col("bad_json") & ~F.col("no_owner")
    return (parsed.select("batch_file", "line_no", *more,
                          (~not_blank("value")).alias("blank"),
                          (F.col("bad_json") & filled).alias("bad_json"), "no_owner", "bad_calls",
                          F.when(owned_line, F.col("user_mobile")).alias("owner"),
                          F.when(owned_line & ~F.col("bad_calls"), F.size(records))
                          .otherwise(F.lit(0)).alias("n"))
            .dropDuplicates(["batch_file", "line_no"]))


def _line_counts() -> list[Column]:
    """Aggregates over the rows of ``_per_line``."""
    return [F.count(F.lit(1)).alias("lines"),
            F.count_if("blank").alias("blank_lines"),
            *[F.count_if(flag).alias(flag) for flag in ("bad_json", "no_owner", "bad_calls")],
            F.count_distinct("owner").alias("owners"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_calls")]


def _call_summary(deduped: DataFrame) -> DataFrame:
    """One row: deduplicated calls and human calls, from one aggregation."""
    from ringlens.functions.phones import is_human_counterpart
    return deduped.agg(F.count(F.lit(1)).alias("dedup_calls"),
                       F.count_if(is_human_counterpart()).alias("human_calls"))


def report_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: damaged lines, and call counts at each cleaning stage.

    Two passes over the lines: one narrow aggregate over all of them, blank
    ones included, and one over deduplicated calls.
    """
    parsed = rep.parse_lines(report_lines(spark, data_dir), with_blank=True)
    calls_part = _call_summary(calls.dedup_calls(calls.explode_calls(parsed)))
    per_call = calls_part.select(F.struct(*calls_part.columns)).scalar()
    return _per_line(parsed).agg(*_line_counts()).select(
        "lines", "blank_lines", "bad_json", "no_owner", "bad_calls", "raw_calls",
        per_call["dedup_calls"].alias("dedup_calls"), per_call["human_calls"].alias("human_calls"),
        "owners")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the main built tables, one row per table name.

    Lines, profiles and raw calls come from one aggregate over distinct
    parsed lines; calls and human calls from one over deduplicated calls;
    edges and vertices from the edge table built on the same dedup.
    """
    parsed = parsed_reports(spark, data_dir)
    deduped = calls.dedup_calls(calls.explode_calls(parsed))
    edges = graph.call_edges(graph.observer_edges(calls.orient_calls(calls.human_calls(deduped))))
    per_line = _per_line(parsed).agg(*_line_counts()).selectExpr(
        "stack(3, 'lines', lines, 'profiles', owners, 'raw_calls', raw_calls) AS (name, n)")
    per_call = _call_summary(deduped).selectExpr(
        "stack(2, 'calls', dedup_calls, 'human_calls', human_calls) AS (name, n)")
    graph_counts = (edges.agg(F.count(F.lit(1)).alias("n")).select(F.lit("edges").alias("name"), "n")
                    .unionByName(graph.vertex_stats(edges).agg(F.count(F.lit(1)).alias("n"))
                                 .select(F.lit("vertices").alias("name"), "n")))
    return per_line.unionByName(per_call).unionByName(graph_counts)


def monthly_upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload month: damaged lines, owners, raw calls and late reports.

    The month is the folder part of ``batch_file``.  A report is late when
    its creation month (the first seven characters of ``created_time``) is
    before the month of the file it arrived in.  All counts come from one
    narrow aggregate over the parsed lines.
    """
    parsed = rep.parse_lines(report_lines(spark, data_dir), with_blank=True)
    month = F.substring_index(F.col("batch_file"), "/", 1)
    early = F.coalesce(F.substring(F.col("report.created_time"), 1, 7) < month, F.lit(False))
    late = ~F.col("bad_json") & ~F.col("no_owner") & early
    return (_per_line(parsed, month.alias("month"), late.alias("late"))
            .groupBy("month").agg(*_line_counts(), F.count_if("late").alias("late_reports"))
            .select("month", "lines", "blank_lines", "bad_json", "no_owner", "bad_calls",
                    "owners", "late_reports", "raw_calls"))
