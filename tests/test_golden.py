"""The hand-worked case: seven lines, four owners, one watchlisted number."""

import pytest

from golden import A, B, C, D, M, lines_frame, watchlist_frame
from ringlens.operators import audit, calls, graph
from ringlens.plans.builds import overdue_contact_ranking
from ringlens.sources import reports as rep
from ringlens.sources.watchlist import load_watchlist


@pytest.fixture(scope="module")
def parsed(spark):
    return rep.parse_lines(lines_frame(spark))


@pytest.fixture(scope="module")
def deduped(parsed):
    return calls.dedup_calls(calls.explode_calls(parsed))


@pytest.fixture(scope="module")
def edges(deduped):
    return graph.call_edges(graph.observer_edges(calls.orient_calls(calls.human_calls(deduped))))


def test_flags(spark):
    flags = rep.parse_reports(lines_frame(spark)).collect()
    assert len(flags) == 6  # the whitespace-only line gives no row
    assert sum(r.bad_json for r in flags) == 1
    assert sum(r.no_owner for r in flags) == 1
    assert {r.line_no for r in flags if r.bad_calls} == {4, 7}


def test_call_counts(parsed, deduped):
    assert calls.extract_calls(parsed).count() == 12
    assert deduped.count() == 11
    assert calls.human_calls(deduped).count() == 8
    # The later report's copy (31 seconds) replaces the earlier one (30).
    kept = deduped.where(f"user_mobile = '{A}' AND call_other_number = '{B}' "
                         "AND call_start_time = '2017-04-02 10:00:00'").collect()
    assert [r.call_time for r in kept] == [31]


def test_upload_volume(parsed):
    got = {r.user_mobile: (r.n_calls, r.n_reports) for r in audit.upload_volume(parsed).collect()}
    assert got == {A: (9, 2), B: (3, 1), C: (0, 1)}


def test_subscriber_stats(deduped):
    got = {r.user_mobile: (r.call_count, r.calltime_sum)
           for r in audit.subscriber_stats(deduped).collect()}
    assert got == {A: (8, 181), B: (3, 128)}


def test_edges(edges):
    got = {(r.src, r.dst): (r.calltime_sum, r.calltime_cnt) for r in edges.collect()}
    assert got == {(A, B): (91, 2), (B, A): (42, 1), (C, A): (10, 1),
                   (D, A): (15, 1), (B, M): (25, 1)}


def test_doubly_observed(deduped):
    observed = graph.observer_edges(calls.orient_calls(calls.human_calls(deduped)))
    got = {(r.src, r.dst) for r in graph.doubly_observed_edges(observed).collect()}
    assert got == {(A, B), (B, A)}


def test_undirected(edges):
    got = {(r.a, r.b): (r.calltime_sum, r.calltime_cnt)
           for r in graph.undirected_edges(edges).collect()}
    assert got == {(B, A): (133, 3), (C, A): (10, 1), (D, A): (15, 1), (M, B): (25, 1)}


def test_ranking(spark, edges):
    top = overdue_contact_ranking(edges, load_watchlist(watchlist_frame(spark)), k=2).collect()
    assert [(r.user_mobile, r.over_num, r.rank) for r in top] == [(A, 1, 1), (B, 0, 2)]
