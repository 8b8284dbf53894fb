"""Damaged and unusual report lines, and empty inputs.

Every line here is made up for the tests.
"""

import datetime
import json
import os

import pytest

from ringlens.operators import calls, graph
from ringlens.plans import reports
from ringlens.sources import reports as rep
from ringlens.sources.watchlist import load_watchlist

OWNER = "13700000009"


def _lines(spark, values):
    rows = [("2024-03/upload-x.txt", i + 1, datetime.datetime(2024, 4, 1), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "batch_file STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, value STRING")


def _report(task_data, owner=OWNER, **profile):
    return json.dumps({"user_mobile": owner, **profile, "task_data": task_data}, ensure_ascii=False)


def _call(other="13800000008", start="2024-03-01 10:00:00", seconds="5", kind="主叫", **extra):
    return {"call_other_number": other, "call_start_time": start, "call_time": seconds,
            "call_type_name": kind, **extra}


FLAG_CASES = [
    ("empty call_info", _report({"call_info": []}), (False, False, True)),
    ("empty call_record", _report({"call_info": [{"call_record": []}]}), (False, False, False)),
    ("null call_record", _report({"call_info": [{"call_record": None}]}), (False, False, True)),
    ("task_data as text", _report("{\"call_info\": []}"), (False, False, True)),
    ("top-level array", "[" + _report({"call_info": []}) + "]", (True, False, False)),
    ("JSON null", "null", (True, False, False)),
    ("text after the object", _report({"call_info": [{"call_record": []}]}) + " x", (True, False, False)),
    ("single quotes", "{'user_mobile': '1'}", (True, False, False)),
    ("trailing JSON space", _report({"call_info": [{"call_record": []}]}) + " \t\r", (False, False, False)),
    ("empty owner", _report({"call_info": [{"call_record": [_call()]}]}, owner=""), (False, True, False)),
    ("owner with a space", _report({"call_info": [{"call_record": [_call()]}]}, owner=" 1"), (False, False, False)),
    ("n/a duration", _report({"call_info": [{"call_record": [_call(seconds="n/a")]}]}), (False, False, True)),
    ("fraction as text", _report({"call_info": [{"call_record": [_call(seconds="12.5")]}]}), (False, False, True)),
    ("fraction as number", _report({"call_info": [{"call_record": [_call(seconds=12.5)]}]}), (False, False, True)),
    ("integer as number", _report({"call_info": [{"call_record": [_call(seconds=12)]}]}), (False, False, False)),
    ("negative duration", _report({"call_info": [{"call_record": [_call(seconds="-3")]}]}), (False, False, False)),
]


@pytest.mark.parametrize("label,line,flags", FLAG_CASES, ids=[c[0] for c in FLAG_CASES])
def test_line_flags(spark, label, line, flags):
    got = rep.parse_reports(_lines(spark, [line])).collect()
    assert [(r.bad_json, r.no_owner, r.bad_calls) for r in got] == [flags]


def test_duplicate_call_inside_one_report_is_merged(spark):
    line = _report({"call_info": [{"call_record": [_call(seconds="5"), _call(seconds="9")]}]},
                   created_time="2024-03-02")
    deduped = calls.dedup_calls(calls.explode_calls(rep.parse_lines(_lines(spark, [line]))))
    assert [r.call_time for r in deduped.collect()] == [9]  # the later position wins


def test_null_parts_of_the_call_key_are_equal(spark):
    line = _report({"call_info": [{"call_record": [_call(other=None, start=None, seconds="1"),
                                                   _call(other=None, start=None, seconds="2")]}]})
    deduped = calls.dedup_calls(calls.explode_calls(rep.parse_lines(_lines(spark, [line]))))
    assert deduped.count() == 1


def test_null_created_time_loses(spark):
    dated = _report({"call_info": [{"call_record": [_call(seconds="7")]}]}, created_time="2024-01-01")
    undated = _report({"call_info": [{"call_record": [_call(seconds="8")]}]})
    deduped = calls.dedup_calls(calls.explode_calls(rep.parse_lines(_lines(spark, [undated, dated]))))
    assert [r.call_time for r in deduped.collect()] == [7]


def test_self_loops_leave_the_undirected_graph(spark):
    edges = spark.createDataFrame([("1", "1", 5, 1), ("1", "2", 3, 1), ("2", "1", 4, 2)],
                                  "src STRING, dst STRING, calltime_sum BIGINT, calltime_cnt BIGINT")
    got = {(r.a, r.b): (r.calltime_sum, r.calltime_cnt)
           for r in graph.undirected_edges(edges).collect()}
    assert got == {("2", "1"): (7, 3)}
    stats = {r.user_mobile: r.call_cnt for r in graph.vertex_stats(edges).collect()}
    assert stats == {"1": 5, "2": 3}  # the self-loop counts at both ends


def _lists(spark, docs):
    return spark.createDataFrame([(i, datetime.datetime(2024, 5, 1), d) for i, d in enumerate(docs)],
                                 "list_id BIGINT, received_at TIMESTAMP_NTZ, doc STRING")


def test_watchlist_values(spark):
    docs = ['{"a": "138", "b": " 138", "c": 139, "d": null}', '{"e": "138"}', "[1, 2]", '"x"']
    got = sorted(r.user_mobile for r in load_watchlist(_lists(spark, docs)).collect())
    assert got == [" 138", "138", "139"]


@pytest.fixture
def empty_folder(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for table in ("report_lines", "overdue_lists", "edge_exports", "vertex_exports", "number_prefixes"):
        df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
        df.limit(0).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    return scratch


def test_empty_input_summaries(spark, empty_folder):
    audit = reports.report_quality_audit(spark, empty_folder).collect()
    assert len(audit) == 1 and all(v == 0 for v in audit[0])
    counts = {r.name: r.n for r in reports.table_counts(spark, empty_folder).collect()}
    assert len(counts) == 7 and set(counts.values()) == {0}
    shares = reports.call_quality_shares(spark, empty_folder).collect()
    assert shares[0].n_calls == 0 and shares[0].share_self is None
    assert reports.unknown_type_count(spark, empty_folder).collect()[0].n == 0
    assert reports.dedup_calls(spark, empty_folder).count() == 0
    assert reports.monthly_upload_quality(spark, empty_folder).count() == 0
