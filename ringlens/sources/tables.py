"""Readers of the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlens.sources.sinks import in_small_pieces, stored

_LONGEST_PATH = 1 << 16

REPORT_LINES = "report_lines"
OVERDUE_LISTS = "overdue_lists"
EDGE_EXPORTS = "edge_exports"
VERTEX_EXPORTS = "vertex_exports"
NUMBER_PREFIXES = "number_prefixes"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def report_lines(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Raw carrier report lines: batch_file, line_no, received_at, value.

    ``month`` (``YYYY-MM``) keeps only the upload files of that month.
    """
    lines = in_small_pieces(spark, lambda s: read_table(s, data_dir, REPORT_LINES))
    return lines if month is None else of_month(lines, month)


def of_month(lines: DataFrame, month: str) -> DataFrame:
    """Lines whose file name is ``month`` up to its first slash, if it has one.

    The empty month also stands for lines without a file name.  The tests
    reach the Parquet scan as pushed-down predicates.
    """
    file = F.col("batch_file")
    named = (file == month) | file.startswith(f"{month}/")
    return lines.where(named if month else named | file.isNull())


def overdue_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OVERDUE_LISTS)


def edge_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EDGE_EXPORTS)


def vertex_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VERTEX_EXPORTS)


def number_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NUMBER_PREFIXES)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text upload files, at any depth below a folder, as report lines.

    Returns ``batch_file`` (the file's path below the folder, as
    ``YYYY-MM/name``), ``line_no`` (from 1 in each file) and ``value`` (the line
    without its line feed), the shape that every job on report lines expects.
    Blank lines are kept here; the parser drops them.  ``path`` may also be one
    file, or a glob, whose folder is the part before the first wildcard.

    Large files are read in splits, so the lines are counted per split first.
    That table has one row per split; the text is not shuffled where Spark finds
    it small enough to broadcast.
    """
    file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    # Without the scheme and host, which may be written in several ways.
    file = F.regexp_replace(file, r"\A[^:/]+:(//[^/]*)?", "")
    below = F.substring(file, len(_folder(spark, path)) + 2, _LONGEST_PATH)
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
             .select(below.alias("batch_file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_id"), "value"))
    splits = lines.groupBy("batch_file", "_start").agg(F.min("_id").alias("_first"),
                                                       F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("batch_file").orderBy("_start")
                               .rowsBetween(Window.unboundedPreceding, -1))
    shifts = stored(splits.select("batch_file", "_start",
                                  (F.coalesce(earlier, F.lit(0)) + 1 - F.col("_first")).alias("_shift")), "splits")
    return (lines.join(shifts, ["batch_file", "_start"])
            .select("batch_file", (F.col("_id") + F.col("_shift")).alias("line_no"), "value"))


def _folder(spark: SparkSession, path: str) -> str:
    """The absolute path of the folder from which the files under ``path`` are named."""
    parts = path.rstrip("/").split("/")
    wild = next((i for i, part in enumerate(parts) if set(part) & set("*?[{")), None)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts[:wild]))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = fs.makeQualified(folder)
    if wild is None and fs.isFile(folder):
        folder = folder.getParent()
    return folder.toUri().getPath().rstrip("/")
