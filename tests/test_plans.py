"""Physical plans stay JVM-side, pair nothing with everything, and parse once."""

import os

import pytest

from ringlens.plans import exports, reports
from ringlens.sources import tables

LAZY_JOBS = [
    (module, name) for module, names in (
        (reports, ["parse_reports", "extract_calls", "dedup_calls", "human_calls", "merge_profiles",
                   "first_profiles", "upload_volume", "subscriber_stats", "payload_shapes",
                   "non_mobile_class_counts", "approx_contact_counts", "report_quality_audit",
                   "table_counts", "doubly_observed_edges", "pair_timeline", "preview_calls",
                   "extract_sms", "extract_accounts", "call_quality_shares"]),
        (exports, ["parse_edge_lines", "scan_csv_typed", "symmetric_edges", "adjacency",
                   "vertex_stats", "flag_neighbours", "log_weights", "watchlisted_neighbour_means",
                   "top_exposed", "flagged_subscribers"]),
    ) for name in names
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_python_and_no_pairing(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not [word for word in FORBIDDEN if word in plan]


def test_reports_are_parsed_once(spark, data_root):
    plan = _plan(reports.dedup_calls(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("from_json(") == 1


def test_month_filter_reaches_the_scan(spark, data_root):
    df = tables.report_lines(spark, os.path.join(data_root, "sf0.001"), "2024-03")
    assert "PushedFilters: [Or(EqualTo(batch_file,2024-03),StringStartsWith(batch_file,2024-03/))]" in _plan(df)


def test_exposure_scan_reads_only_the_edge_text(spark, data_root):
    plan = _plan(exports.exposure(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
