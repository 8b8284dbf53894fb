"""Input rules at their edges, with expected results written by hand.

Every line here is made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from golden import LINES, lines_frame
from ringlens.operators import calls
from ringlens.plans import batches, builds
from ringlens.sources import exports, reports, sinks
from ringlens.sources.tables import report_lines, scan_lines
from ringlens.sources.watchlist import load_watchlist
from ringlens.streaming import report_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_one_json_object_is_a_report(spark):
    one = '{"user_mobile": "1"}'
    cases = {
        one: (False, "1"), f" {one}\t": (False, "1"), f"{one} {one}": (True, None), f"{one}, {one}": (True, None),
        one + " x}": (True, None), one + "]} {": (True, None), one + "]}": (True, None),
        one + '],"closed":1} x': (True, None), one + '],"closed":1}': (True, None),
        '{"user_mobile": "1", "x": NaN}': (True, None), "{'user_mobile': '1'}": (True, None), "[]": (True, None),
        '{"user_mobile": 12}': (False, "12"), '{"user_mobile": {"a": 1}}': (False, None), '{"user_mobile": ["1"]}': (False, None),
        '{"user_mobile": true}': (False, None), '{"user_mobile": "true"}': (False, "true"), '{"user_mobile": "{1"}': (False, "{1"),
        '{"user_mobile": "1", "task_data": [1]}': (False, "1"), '{"user_mobile": "1", "task_data": {"call_info": 5}}': (False, "1"),
    }
    lines = spark.createDataFrame([("2024-03/a", i, v) for i, v in enumerate(cases)], "batch_file STRING, line_no BIGINT, value STRING")
    got = {r.value: (r.bad_json, r.user_mobile) for r in reports.parse_lines(lines).collect()}
    assert got == cases


def test_watchlists_that_are_not_one_object_add_nothing(spark):
    docs = ["{'a': '1'}", '{"a": "2"} x', '{"a": "3"} {"a": "4"}', '{"a": "7"}],"closed":1} x', '{"a": "5", "b": "6"}', None]
    lists = spark.createDataFrame([(d,) for d in docs], "doc STRING")
    assert sorted(r[0] for r in load_watchlist(lists).collect()) == ["5", "6"]


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_integers_end_with_their_last_digit(spark, end):
    lines = spark.createDataFrame([("1,2,3,4",), ("1,2,3,4" + end,)], "value STRING")
    assert [tuple(r) for r in exports.parse_edge_lines(lines).collect()] == [("1", "2", 3, 4)]


def test_quotes_inside_quoted_fields(spark, scratch):
    lines = spark.createDataFrame([('1,"x ""y"", z",3',)], "value STRING")
    assert tuple(exports.scan_csv_positional(lines, 3).first()) == ("1", 'x "y", z', "3")
    names = spark.createDataFrame([('say "hi"', "b\\"), ('"', ",")], "_c0 STRING, _c1 STRING")
    sinks.write_csv(names, f"{scratch}/names")
    assert _same(exports.scan_csv_positional(spark.read.text(f"{scratch}/names"), 2), names)


def test_builds_from_text_files_equal_those_from_the_table(spark, scratch):
    for month, lines in (("2017-05", LINES[:3]), ("2017-06", LINES[3:])):
        os.makedirs(f"{scratch}/{month}")
        with open(f"{scratch}/{month}/upload-0.txt", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    table = lines_frame(spark, LINES[:3], batch="2017-05/upload-0.txt").unionByName(lines_frame(spark, LINES[3:], batch="2017-06/upload-0.txt"))
    files = scan_lines(spark, f"{scratch}/*/*.txt")
    assert _same(files, table.select(F.col("batch_file"), F.col("line_no"), F.col("value")))
    a, b = builds.build_graph(spark, files, f"{scratch}/a"), builds.build_graph(spark, table, f"{scratch}/b")
    assert _same(a.edges, b.edges) and _same(a.vertices, b.vertices) and a.counts == b.counts


def test_names_of_text_files_come_back_unchanged(spark, scratch):
    """Spaces, signs and letters that a path encodes, files at other depths, and one month's build."""
    names = ["2024-03/up load%.txt", "2024-03/a+b%20ä.txt", "2024-03/deep/er.txt", "2024-04/x.txt", "top.txt"]
    folder, out = f"{scratch}/all uploads+%41", f"{scratch}/out"
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(" \n" + "\n".join(LINES[:4]) + " \r\n\n")
    lines = builds.build_from_text(spark, folder, "2024-03", out)
    got = sorted((r["batch_file"], r["line_no"], r["value"]) for r in lines.collect())
    assert got == sorted((n, i + 2, v + " \r" * (i == 3)) for n in names for i, v in enumerate(LINES[:4]))
    one_month = builds.build_month(spark, lines.where(F.col("batch_file").startswith("2024-03/")), f"{scratch}/again")
    assert _same(spark.read.parquet(f"{out}/month/edges.parquet"), one_month.edges)
    assert _same(spark.read.parquet(f"{out}/all/edges.parquet"), one_month.edges)
    single = scan_lines(spark, f"{folder}/2024-03/up load%.txt")
    assert {r["batch_file"] for r in single.collect()} == {"up load%.txt"}


def test_line_numbers_of_files_read_in_splits(spark, scratch):
    os.makedirs(f"{scratch}/2017-05")
    with open(f"{scratch}/2017-05/long.txt", "w", encoding="utf-8") as f:
        f.writelines(f"line {i}\n" for i in range(1, 2001))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = scan_lines(spark, f"{scratch}/2017-05")
        assert lines.where(F.col("value") == F.concat(F.lit("line "), "line_no")).count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_without_a_month_folder_and_tables_of_several_files(spark, scratch):
    lines = lines_frame(spark, batch="upload-0.txt")
    lines.repartition(3).write.parquet(f"{scratch}/report_lines.parquet")
    want = calls.dedup_calls(calls.explode_calls(reports.parse_lines(lines)))
    assert _same(report_stream.stream_report_calls(spark, scratch), want)
    assert _same(batches.fold_batches(spark, lines, f"{scratch}/standing").calls(), want)
    assert report_lines(spark, scratch, "upload-0.txt").count() == lines.count()


def test_a_snapshot_between_stream_runs(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    first, second = lines_frame(spark, LINES[:3]), lines_frame(spark, LINES[2:], batch="2017-07/upload-0.txt")
    first.write.parquet(f"{landing}/part=1")
    report_stream.run_report_stream(spark, landing, state)
    report_stream.compact(spark, state)
    second.write.parquet(f"{landing}/part=2")
    report_stream.run_report_stream(spark, landing, state)
    want = calls.dedup_calls(calls.explode_calls(reports.parse_lines(first.unionByName(second))))
    assert _same(report_stream.current_calls(spark, state), want)
