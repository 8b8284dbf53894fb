"""Every job with reference SQL returns what the SQL returns, on two data folders.

``sf0.001`` is the smallest regular folder; ``odd`` holds nulls, repeated rows
and repeated keys.  DuckDB parses the raw lines independently of Spark, so
the parser is checked together with each job.
"""

import os

import pytest

import oracle
from ringlens.plans import (
    batches,
    batches_sql,
    builds,
    builds_sql,
    circles,
    circles_sql,
    exports,
    exports_sql,
    reports,
    reports_sql,
    subscribers,
    subscribers_sql,
)
from ringlens.streaming import alert_stream, alert_stream_sql, report_stream

ORDERED = {"prefix_histogram", "pair_timeline", "preview_calls"}


def _cases():
    cases = []
    for module, sql_module in ((reports, reports_sql), (exports, exports_sql),
                               (builds, builds_sql), (circles, circles_sql),
                               (subscribers, subscribers_sql), (alert_stream, alert_stream_sql),
                               (batches, batches_sql)):
        for const in sorted(dir(sql_module)):
            if const.endswith("_SQL"):
                name = const[:-4].lower()
                cases.append((name, getattr(module, name), getattr(sql_module, const)))
    cases.append(("merge_report_batches", batches.merge_report_batches,
                  reports_sql.MERGE_PROFILES_SQL))
    cases.append(("stream_report_calls", report_stream.stream_report_calls,
                  reports_sql.DEDUP_CALLS_SQL))
    return cases


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = oracle.rows_of_spark(job(spark, data_dir))
    want = oracle.rows_of_sql(oracle.duck(data_dir), sql)
    assert oracle.compare(got, want, ordered=name in ORDERED) is None


def test_every_sql_job_has_rows_somewhere(spark, data_root):
    """Guard against vacuous matches: the heavier folders give non-empty results."""
    data_dir = os.path.join(data_root, "sf0.01")
    con = oracle.duck(data_dir)
    empty = [name for name, _, sql in CASES
             if name != "pair_timeline" and not con.sql(sql).fetchall()]
    assert empty == []
