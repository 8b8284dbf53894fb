"""Laws the jobs must keep, and brute-force checks for jobs without exact SQL."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from golden import LINES, lines_frame
from ringlens.operators import calls, graph, pagerank, ranking
from ringlens.operators.pagerank import weighted_pagerank
from ringlens.plans import exports, reports
from ringlens.sources import reports as rep
from ringlens.sources.tables import report_lines


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_weights_sum_to_one(spark, small):
    w = exports.build_transition_weights(spark, small)
    sums = w.groupBy("src").agg(F.sum("w_base").alias("b"), F.sum("w_biased").alias("s")).collect()
    assert sums and all(abs(r.b - 1) < 1e-9 and abs(r.s - 1) < 1e-9 for r in sums)


def test_symmetric_edges_equal_their_mirror(spark, small):
    sym = exports.symmetric_edges(spark, small)
    mirror = sym.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                        "calltime_sum", "calltime_cnt")
    assert sym.exceptAll(mirror).count() == 0 and mirror.exceptAll(sym).count() == 0
    assert sym.where("src = dst").count() == 0
    assert sym.groupBy("src", "dst").count().where("count > 1").count() == 0


def test_vertex_counts_double_edge_counts(spark, small):
    edges = reports.call_edge_table(spark, small)
    stats = graph.vertex_stats(edges)
    total_edges = edges.agg(F.sum("calltime_cnt")).first()[0]
    assert stats.agg(F.sum("call_cnt")).first()[0] == 2 * total_edges
    assert stats.agg(F.sum("calling_cnt")).first()[0] == total_edges
    assert stats.agg(F.sum("called_cnt")).first()[0] == total_edges


def test_dedup_ignores_line_order_and_repeats(spark, data_root):
    lines = report_lines(spark, os.path.join(data_root, "odd"))
    base = calls.dedup_calls(calls.explode_calls(rep.parse_lines(lines)))
    shuffled = lines.unionByName(lines).repartition(5, F.rand(7))
    again = calls.dedup_calls(calls.explode_calls(rep.parse_lines(shuffled)))
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_reuploaded_report_changes_no_edge(spark):
    once = lines_frame(spark)
    # The same first report uploaded again in a later file.
    twice = once.unionByName(lines_frame(spark, LINES[:1], batch="2017-07/upload-9.txt"))

    def edges(lines):
        deduped = calls.dedup_calls(calls.explode_calls(rep.parse_lines(lines)))
        oriented = calls.orient_calls(calls.human_calls(deduped))
        return graph.call_edges(graph.observer_edges(oriented))
    a, b = edges(once), edges(twice)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_global_rank_is_exact_across_partitions(spark):
    df = (spark.range(0, 5000, numPartitions=7)
          .select(F.format_string("%05d", "id").alias("user_mobile"),
                  (F.col("id") % 13).alias("over_num")))
    ranked = ranking.global_rank(df, ranking.exposure_order()).collect()
    expected = sorted(((r.over_num, r.user_mobile) for r in ranked), key=lambda x: (-x[0], x[1]))
    got = sorted(ranked, key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, 5001))
    assert [(r.over_num, r.user_mobile) for r in got] == expected


@pytest.mark.parametrize("least_hub", [pagerank.LEAST_HUB, 5])
def test_pagerank_matches_dense_power_iteration(spark, small, monkeypatch, least_hub):
    monkeypatch.setattr(pagerank, "LEAST_HUB", least_hub)
    weights = exports.build_transition_weights(spark, small)
    got = {r.user_mobile: r.pr for r in weighted_pagerank(weights).collect()}
    rows = weights.collect()
    nodes = sorted({r.src for r in rows})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    p = np.zeros((n, n))
    for r in rows:
        if r.w_biased is not None:
            p[index[r.src], index[r.dst]] += r.w_biased
    # Solve pr = (1 - d) / n + d * P^T pr exactly.
    d = 0.85
    exact = np.linalg.solve(np.eye(n) - d * p.T, np.full(n, (1 - d) / n))
    assert abs(exact.sum() - 1) < 1e-9
    worst = max(abs(got[v] - exact[index[v]]) / exact[index[v]] for v in nodes)
    assert worst < 1e-4


def test_approximate_contacts_within_five_percent(spark, small):
    approx = {r.user_mobile: r.n_contacts_approx
              for r in reports.approx_contact_counts(spark, small).collect()}
    human = reports.human_calls(spark, small)
    exact = {r.user_mobile: r.n for r in
             human.groupBy("user_mobile").agg(F.count_distinct("call_other_number").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
