"""Writers: headerless CSV tables, merged text parts, typed result files.

Parquet is the format between jobs: CSV drops the difference between NULL
and the empty string, trims spaces and cannot hold maps.  CSV is written only
where a headerless text export is the product.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringlens.session import fresh_path

# Report lines have tens of kilobytes each, some have megabytes, and Parquet packs
# them to a tenth.  By default one task would take a gigabyte of text and hold 4096
# lines at once.
LONG_ROWS_SCAN = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


def write_csv(df: DataFrame, path: str, parts: int | None = None,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV, in ``parts`` files when given.

    ``parts`` is a layout choice for small exports (one file for a month, a
    few for all data); leave it unset for large outputs so that every task
    writes its own part.  Fails if ``path`` exists unless ``mode`` says
    otherwise.
    """
    out = df if parts is None else df.repartition(parts)
    (out.write.mode(mode).option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"')
     .csv(path))


def stored(df: DataFrame, name: str, long_rows: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared state folder and read it back.

    Every executor sees those files, so a lost executor repeats single tasks
    only; the next plan knows the table's size and shuffles it like any scan.
    Tables with ``long_rows``, such as whole reports, are read in small pieces.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    if long_rows:
        return in_small_pieces(df.sparkSession, lambda s: s.read.schema(df.schema).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_pieces(spark: SparkSession, read: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """What ``read`` reads, a table or a stream of long rows, with ``LONG_ROWS_SCAN`` for it alone.

    A scan keeps the settings of the session that made it.  So it is made in a
    session of its own, with the caller's settings besides, and handed over as a
    view that both sessions see.
    """
    own = spark.newSession()
    inherited = own.conf.getAll
    changed = {k: v for k, v in spark.conf.getAll.items() if inherited.get(k) != v}
    for key, value in {**changed, **LONG_ROWS_SCAN}.items():
        own.conf.set(key, value)
    view = f"long_rows_{uuid.uuid4().hex}"
    read(own).createGlobalTempView(view)
    table = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    spark.catalog.dropGlobalTempView(view)
    return table


def compact_parts(spark: SparkSession, src: str, dst: str, parts: int = 1) -> DataFrame:
    """Merge the text part files under ``src`` into ``parts`` files at ``dst``.

    Lines are copied unchanged.  Returns the merged lines as read back.
    """
    spark.read.text(src).repartition(parts).write.text(dst)
    return spark.read.text(dst)


def write_lines(df: DataFrame, path: str, parts: int = 1, column: str = "value") -> DataFrame:
    """Write one text column as ``parts`` text files; returns it as read back."""
    df.select(column).repartition(parts).write.text(path)
    return df.sparkSession.read.text(path)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a typed table as Parquet."""
    df.write.mode(mode).parquet(path)


def load_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Reload a stored table, optionally checking it against a DDL schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def save_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rejected lines (owner, reason, line) as JSON lines for review.

    The lines carry names and identity codes, so they go to storage with the
    same access rules as the input, never to logs.
    """
    rejected.write.mode(mode).json(path)
