"""Removal of lines that many documents share, by sorted runs of line hashes.

License lines, menus and footers stay only in the newest document, the one with
the largest doc_id, once enough documents hold them. What is known about lines
lies in a folder of runs: tables sorted by line hash, with the number of documents
that hold the line and the largest of their ids. Each batch of documents is
anti-joined with the runs, which leaves out lines that are settled already, and
adds the rest as a run of its own. FAN_IN runs of one level are merged into one of
the next level, so n batches leave some log(n) runs, and a line is rewritten about
as often.

Batches may come in any order. From the newest document down, a frequent line is
settled after the first batches and costs later ones nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlens.llm.tables import stored
from ringlens.session import fresh_path, path_exists

#: Lines with shorter keys, in code points, always stay.
MIN_CHARS = 20
#: Lines go from all but one document once this many hold them.
MIN_DOCS = 3
FAN_IN = 4
BATCHES = 8

RUN = "key long, docs long, last long"
LOG = "version long, runs array<struct<path:string,level:int>>"
_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, body, pos, key) of each line that may be removed.

    key hashes the line without white space at both ends and with A to Z in lower
    case; body is the hash of the text. Rows without a doc_id are left out.
    """
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
    line = F.btrim("line", F.lit(_SPACES))
    # lower() would change letters beyond ASCII too, but is much faster where there are none
    plain = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))
    return lines.where(F.length(line) >= MIN_CHARS).select("doc_id", "body", "pos", F.xxhash64(plain).alias("key"))


def _runs(spark: SparkSession, folder: str) -> tuple[int, list[tuple[str, int]]]:
    """The last version of a folder, and path and level of its runs, oldest first."""
    if not path_exists(spark, f"{folder}/log"):
        return 0, []
    newest = spark.read.schema(LOG).parquet(f"{folder}/log").orderBy(F.desc("version")).first()
    return newest["version"], [tuple(run) for run in newest["runs"]]


def _read(spark: SparkSession, runs: list[tuple[str, int]]) -> DataFrame:
    return spark.read.schema(RUN).parquet(*(path for path, _ in runs))


def _merged(entries: DataFrame) -> DataFrame:
    return entries.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def add_batch(keys: DataFrame, folder: str, min_docs: int = MIN_DOCS) -> None:
    """Add the lines of a batch (doc_id, key) to the runs in folder.

    Each document belongs to one batch, and a folder keeps one min_docs. A run
    counts once the log lists it, so a batch that was cut off can be added again.
    """
    spark = keys.sparkSession
    version, runs = _runs(spark, folder)
    own = keys.select("key", "doc_id").distinct().groupBy("key").agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("last"))
    if runs:
        settled = _read(spark, runs).where(F.col("docs") >= min_docs).alias("r")
        own = own.alias("b").join(settled, F.expr("b.key = r.key AND b.last <= r.last"), "left_anti")

    def write(run: DataFrame, level: int) -> tuple[str, int]:
        path = f"{folder}/{fresh_path(spark, f'level-{level}').rsplit('/', 1)[-1]}"
        run.sortWithinPartitions("key").write.parquet(path)
        return path, level

    runs.append(write(own, 0))
    while len(runs) >= FAN_IN and runs[-FAN_IN][1] == runs[-1][1]:
        runs[-FAN_IN:] = [write(_merged(_read(spark, runs[-FAN_IN:])), runs[-1][1] + 1)]
    spark.createDataFrame([(version + 1, runs)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def shared_lines(spark: SparkSession, folder: str, min_docs: int = MIN_DOCS) -> DataFrame:
    """(key, docs, last) of the lines that at least min_docs documents hold."""
    _, runs = _runs(spark, folder)
    return _merged(_read(spark, runs)).where(F.col("docs") >= min_docs)


def _without(lines: Column, gone: Column) -> Column:
    """lines without those at the positions of `gone`, an ascending list, joined again."""
    before = F.transform(gone, lambda p, i: F.concat(F.array_repeat(F.lit(False), p - F.coalesce(F.get(gone, i - 1), F.lit(-1)) - 1), F.array(F.lit(True))))
    # one mark per line up to the last removed one, so that the lines are walked through once
    return F.array_join(F.zip_with(lines, F.flatten(before), lambda line, mark: F.when(~F.coalesce(mark, F.lit(False)), line)), "\n")


def remove_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Per row of docs (doc_id, text): n_lines, n_dropped and kept_text.

    Lines that at least min_docs documents hold stay only in the one with the
    largest doc_id, there as often as they occur. Rows that repeat a doc_id count
    as one document. Rows without a doc_id neither lose lines nor count for
    others. Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    cuts = docs.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    batch = sum(((F.col("doc_id") > cut).cast("int") for cut in set(cuts)), F.lit(0))
    path = fresh_path(spark, "line-keys")
    line_keys(docs).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    keys = spark.read.schema("doc_id long, body long, pos int, key long, batch int").parquet(path)
    folder = fresh_path(spark, "line-runs")
    for k in range(len(set(cuts)), -1, -1):
        add_batch(keys.where(F.col("batch") == k), folder, min_docs)
    shared = stored(shared_lines(spark, folder, min_docs), "shared-lines")
    found = keys.alias("k").join(shared.alias("s"), F.expr("k.key = s.key AND k.doc_id < s.last"))
    gone = found.groupBy("k.doc_id", "k.body").agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    rows = docs.withColumn("body", F.xxhash64("text")).join(gone, ["doc_id", "body"], "left")
    lines = lines_of(F.col("text"))
    return rows.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(_without(lines, F.col("gone"))).alias("kept_text"),
    )
