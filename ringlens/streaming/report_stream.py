"""Deduplicated calls kept current as report lines arrive.

The source is a folder of report-line files (Parquet with the report_lines
columns), read as a Structured Streaming file source, oldest files first.
Each micro-batch is parsed once and produces two outputs, both written to a
folder named by the batch's epoch:

* the quarantine of that batch's rejected lines;
* for every call key in the batch, the winning copy with its sort key.

A replayed epoch (after a crash between writing and committing) overwrites
its own folders, and the checkpoint makes every file be read exactly once
across stops and restarts.  No streaming state store is needed: the current
table is the per-key ``max`` of the winners over all epochs, the same
order-independent merge the batch dedup uses, so late and repeated reports
merge instead of being dropped.  ``compact`` folds the epochs so far into one
snapshot, and reads then start from the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlens.operators.calls import CALL_KEY
from ringlens.plans.batches import call_candidates, calls_view
from ringlens.session import path_exists
from ringlens.sources import reports as rep
from ringlens.sources.sinks import in_small_pieces, stored
from ringlens.sources.tables import REPORT_LINES

LINE_SCHEMA = "batch_file STRING, line_no BIGINT, received_at TIMESTAMP_NTZ, value STRING"


def _apply_epoch(state_dir: str):
    def apply(batch: DataFrame, epoch: int) -> None:
        from ringlens.plans.builds import stage_reports
        parsed = stored(stage_reports(batch), "staged-reports", long_rows=True)
        (rep.quarantine(parsed).dropDuplicates(["batch_file", "line_no"])
         .write.mode("overwrite").json(f"{state_dir}/quarantine/epoch={epoch}"))
        (call_candidates(parsed)
         .write.mode("overwrite").parquet(f"{state_dir}/calls/epoch={epoch}"))
    return apply


def run_report_stream(spark: SparkSession, source: str, state_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume) the stream from ``source`` into ``state_dir``.

    ``source`` is a folder of report-line files, or a glob of files or folders.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    lines = in_small_pieces(spark, lambda s: s.readStream.schema(LINE_SCHEMA).options(**options).parquet(source))
    writer = (lines.writeStream.foreachBatch(_apply_epoch(state_dir))
              .option("checkpointLocation", f"{state_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _winners(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per call key, the winner of the newest snapshot and the epochs after it."""
    found = spark.read.parquet(f"{state_dir}/calls")
    log = f"{state_dir}/_snapshots"
    if path_exists(spark, log):
        newest = spark.read.json(log, "path STRING, epoch BIGINT").orderBy(F.desc("epoch")).first()
        found = found.where(F.col("epoch") > newest["epoch"]).drop("epoch")
        found = found.unionByName(spark.read.parquet(newest["path"]))
    return found.groupBy(*CALL_KEY).agg(F.max("w").alias("w"))


def current_calls(spark: SparkSession, state_dir: str) -> DataFrame:
    """The deduplicated call table as of the last committed epoch."""
    return calls_view(_winners(spark, state_dir))


def compact(spark: SparkSession, state_dir: str) -> None:
    """Fold all epochs so far into one snapshot, which later reads start from.

    Run it between runs of the stream.  The snapshot is listed once it is
    complete, so a failed call changes nothing.
    """
    epoch = spark.read.parquet(f"{state_dir}/calls").agg(F.max("epoch")).first()[0]
    if epoch is None:
        return
    path = f"{state_dir}/snapshots/{epoch}"
    _winners(spark, state_dir).write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(path, int(epoch))], "path STRING, epoch BIGINT").write.mode("append").json(f"{state_dir}/_snapshots")


def stream_report_calls(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over a data folder's report lines and return the calls table."""
    from ringlens.session import fresh_path
    state = state_dir or fresh_path(spark, "report-stream")
    # As a glob, the table may be one file or a folder of part files.
    run_report_stream(spark, f"{data_dir.rstrip('/')}/{REPORT_LINES}[.]parquet", state)
    return current_calls(spark, state)
