"""Writers and readers round-trip; batch folds and the stream converge on the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from golden import A, B, C, LINES, lines_frame
from ringlens.operators import calls
from ringlens.plans import batches, builds, exports
from ringlens.schemas import EXPOSURE_SCHEMA, VERTEX_SCHEMA
from ringlens.sources import exports as exp
from ringlens.sources import reports as rep
from ringlens.sources import sinks
from ringlens.sources.tables import report_lines, scan_lines
from ringlens.streaming import report_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exposure_saves_and_reloads_unchanged(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    scored = exports.exposure(spark, data_dir)
    reloaded = exports.score_overdue_exposure(spark, data_dir, out_dir=f"{scratch}/scores")
    assert reloaded.schema.simpleString() == spark.createDataFrame([], EXPOSURE_SCHEMA).schema.simpleString()
    assert _same(scored, reloaded)
    top = spark.read.parquet(f"{scratch}/scores/top_exposed.parquet").orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 200


def test_report_lines_are_read_in_small_pieces(spark, scratch):
    lines_frame(spark).repartition(4).write.parquet(f"{scratch}/report_lines.parquet")
    # Each file counts as 8 MB more than it has, so that small ones stand for large ones.
    settings = {"spark.sql.files.openCostInBytes": "8m", "spark.sql.files.minPartitionNum": "1"}
    before = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = report_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() == 2
        assert _same(lines, lines_frame(spark))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert spark.conf.getAll == before


def test_vertex_csv_round_trip(spark, data_root, scratch):
    build = builds.build_graph(spark, lines_frame(spark), f"{scratch}/graph", 2, 1)
    text = spark.read.text(f"{scratch}/graph/vertices.csv")
    assert _same(exp.scan_csv_typed(text), build.vertices)
    assert len([f for f in os.listdir(f"{scratch}/graph/vertices.csv") if f.startswith("part-")]) == 1
    assert build.counts == {"bad_json": 1, "no_owner": 1, "bad_calls": 2}
    written = spark.read.json(f"{scratch}/graph/rejected_counts").first().asDict()
    assert written == build.counts
    quarantined = spark.read.json(f"{scratch}/graph/quarantine")
    assert quarantined.count() == 3


def test_edge_csv_round_trip(spark, scratch):
    build = builds.build_graph(spark, lines_frame(spark), f"{scratch}/graph", 3, 1)
    reread = exp.parse_edge_lines(spark.read.text(f"{scratch}/graph/edges.csv"))
    assert _same(reread, build.edges)


def test_compact_parts_keeps_every_line(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "edge_exports.parquet"))
    sinks.write_lines(lines.repartition(4), f"{scratch}/parts", parts=4)
    merged = sinks.compact_parts(spark, f"{scratch}/parts", f"{scratch}/one")
    assert _same(merged, lines)
    assert len([f for f in os.listdir(f"{scratch}/one") if f.startswith("part-")]) == 1


def test_scan_csv_typed_never_drops_a_line(spark):
    # Made-up vertex lines: a quoted name with a comma, a bad integer, a short line.
    text = spark.createDataFrame(
        [('13700000001,10,2,,,10,2,"Ann, Jr",ID-1,src,N1,2017-05-01,T1,C1,true',),
         ("13700000002,n/a,2",), ("",)], "value STRING")
    rows = exp.scan_csv_typed(text).collect()
    assert len(rows) == 3
    assert rows[0].real_name == "Ann, Jr" and rows[0].file_people is True
    assert rows[0].callingtime_sum is None and rows[0].calledtime_sum == 10
    assert rows[1].calltime_sum is None and rows[1].call_cnt == 2 and rows[1].file_people is None
    assert len(VERTEX_SCHEMA.split(",")) == 15


def test_a_batch_adds_its_own_rows_only(spark, scratch):
    early = lines_frame(spark, LINES[:2], batch="2017-05/upload-0.txt")
    late = lines_frame(spark, LINES[2:], batch="2017-06/upload-0.txt")
    tables = batches.StandingTables(spark, scratch)
    tables.compact()
    assert tables.version() == 0 and tables.calls() is None and tables.quarantined() is None
    tables.apply(early, "2017-05")
    tables.apply(late, "2017-06")
    first, second = tables.runs()
    for run, lines in ((first, early), (second, late)):
        own = calls.dedup_calls(calls.explode_calls(rep.parse_lines(lines)))
        assert _same(batches.calls_view(spark.read.parquet(f"{run}/calls")), own)
    before = [t().collect() for t in (tables.profiles, tables.calls, tables.quarantined)]
    tables.compact()
    assert len(tables.runs()) == 1
    tables.apply(early, "2017-05")
    assert len(tables.runs()) == 2
    for table, rows in zip((tables.profiles, tables.calls, tables.quarantined), before):
        assert sorted(map(str, table().collect())) == sorted(map(str, rows))


def test_erased_people_stay_away(spark, scratch):
    early = lines_frame(spark, LINES[:2], batch="2017-05/upload-0.txt")
    late = lines_frame(spark, LINES[2:] + [f'{{"user_mobile":"{B}", broken'], batch="2017-06/upload-0.txt")
    tables = batches.StandingTables(spark, f"{scratch}/tables")
    tables.apply(early, "2017-05")
    tables.apply(late, "2017-06")
    before = tables.calls().collect(), tables.quarantined().count()
    tables.erase(["19999999999"])  # nobody's number
    assert sorted(map(str, tables.calls().collect())) == sorted(map(str, before[0]))
    assert tables.quarantined().count() == before[1]
    for again in range(3):
        if again < 2:
            tables.erase([B[2:]])  # as in a number written with a country code
        else:
            tables.apply(late, "2017-06")
        assert sorted(map(str, tables.calls().collect())) == sorted(str(r) for r in before[0] if B not in (r["user_mobile"], r["call_other_number"]))
        assert {r["user_mobile"] for r in tables.profiles().collect()} == {A, C}
        # besides the broken line, C's report with an unusable call names B
        assert tables.quarantined().count() == before[1] - 2
    with pytest.raises(ValueError):
        tables.erase([""])


def test_stream_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"
    first = lines_frame(spark, LINES[:3], batch="2017-05/upload-0.txt")
    second = lines_frame(spark, LINES[1:], batch="2017-06/upload-0.txt")
    first.write.parquet(f"{landing}/part=1")
    report_stream.run_report_stream(spark, landing, state, files_per_batch=1)
    # A stop, then more files arrive, including a repeat of already-seen reports.
    second.write.parquet(f"{landing}/part=2")
    report_stream.run_report_stream(spark, landing, state, files_per_batch=1)
    report_stream.run_report_stream(spark, landing, state, files_per_batch=1)
    everything = rep.parse_lines(first.unionByName(second))
    want = calls.dedup_calls(calls.explode_calls(everything))
    got = report_stream.current_calls(spark, state)
    assert _same(got.select(*want.columns), want)
    assert spark.read.json(f"{state}/quarantine").where(F.col("reason").isNotNull()).count() == 3


def test_text_upload_files_parse_like_the_table(spark, scratch):
    folder = os.path.join(scratch, "2017-06")
    os.makedirs(folder)
    with open(os.path.join(folder, "upload-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    lines = scan_lines(spark, os.path.join(scratch, "*", "*.txt"))
    assert lines.where(F.col("batch_file").endswith("2017-06/upload-0.txt")).count() == len(LINES)
    from_files = rep.parse_lines(lines)
    from_table = rep.parse_lines(lines_frame(spark))
    flags = ["bad_json", "no_owner", "bad_calls"]
    assert sorted(tuple(r) for r in from_files.select(*flags).collect()) == \
        sorted(tuple(r) for r in from_table.select(*flags).collect())
