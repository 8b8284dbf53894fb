"""Alerts when a subscriber turns out to have talked with an overdue borrower.

Reports and watchlists arrive as two streams, and either may name a number
first, by any length of time.  One streaming query reads both, so a single
checkpoint holds the progress of the two.  Every micro-batch adds to two
tables on shared storage that never expire, in folders named by its epoch:

* ``contacts``  subscriber, other number, when the contact first arrived;
* ``listed``    overdue number, when a list first named it.

New contacts are joined with all listed numbers.  Only when a list brings a
number that no list had named before are the earlier contacts read again.
A match goes to ``alerts`` unless an earlier epoch has it already.  An epoch
that is replayed after a crash overwrites its own folders and looks at earlier
epochs only, so no alert is lost or repeated.

Joins of stored tables let adaptive execution split a number that very many
subscribers call, which the keyed state of a streaming join cannot do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlens.functions.phones import is_human_counterpart
from ringlens.operators.calls import explode_calls
from ringlens.session import fresh_path, path_exists
from ringlens.sources.reports import parse_lines
from ringlens.sources.sinks import in_small_pieces, stored
from ringlens.sources.tables import OVERDUE_LISTS, REPORT_LINES
from ringlens.sources.watchlist import listed_numbers
from ringlens.streaming.report_stream import LINE_SCHEMA

LIST_SCHEMA = "list_id BIGINT, received_at TIMESTAMP_NTZ, doc STRING"

_TABLES = {
    "contacts": "user_mobile STRING, number STRING, at TIMESTAMP_NTZ, epoch BIGINT",
    "listed": "number STRING, at TIMESTAMP_NTZ, epoch BIGINT",
    "alerts": "user_mobile STRING, number STRING, contact_at TIMESTAMP_NTZ, "
              "listed_at TIMESTAMP_NTZ, epoch BIGINT",
}


def contact_events(lines: DataFrame) -> DataFrame:
    """One row per call to or from a plausible person, before any dedup."""
    raw = explode_calls(parse_lines(lines), "received_at")
    return (raw.where(is_human_counterpart())
            .select("user_mobile", F.col("call_other_number").alias("number"),
                    F.col("received_at").alias("at")))


def listing_events(lists: DataFrame) -> DataFrame:
    """One row per number on a delivered list; it has no subscriber."""
    return listed_numbers(lists).select(F.lit(None).cast("string").alias("user_mobile"),
                                        F.col("user_mobile").alias("number"),
                                        F.col("received_at").alias("at"))


def _table(spark: SparkSession, state_dir: str, name: str, before: int | None = None) -> DataFrame:
    """A table of the state folder, up to but without the epoch ``before``."""
    path = f"{state_dir}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _TABLES[name])
    rows = spark.read.schema(_TABLES[name]).parquet(path)
    return rows if before is None else rows.where(F.col("epoch") < before)


def _matches(contacts: DataFrame, listed: DataFrame) -> DataFrame:
    """Contacts with a listed number, with the first time of either."""
    first = listed.groupBy("number").agg(F.min("at").alias("listed_at"))
    return (contacts.join(first, "number")
            .groupBy("user_mobile", "number")
            .agg(F.min("at").alias("contact_at"), F.min("listed_at").alias("listed_at")))


def _apply_epoch(state_dir: str):
    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        events = stored(batch.groupBy("user_mobile", "number").agg(F.min("at").alias("at")),
                        "alert-events")
        contacts = events.where(F.col("user_mobile").isNotNull())
        listed = events.where(F.col("user_mobile").isNull()).select("number", "at")
        known = _table(spark, state_dir, "listed", epoch).select("number", "at")
        found = _matches(contacts, known.unionByName(listed))
        fresh = listed.join(known, "number", "left_anti")
        if not fresh.isEmpty():
            earlier = _table(spark, state_dir, "contacts", epoch).drop("epoch")
            found = _matches(earlier.unionByName(contacts), fresh).unionByName(found)
        found = (found.groupBy("user_mobile", "number")
                 .agg(F.min("contact_at").alias("contact_at"), F.min("listed_at").alias("listed_at"))
                 .join(_table(spark, state_dir, "alerts", epoch), ["user_mobile", "number"], "left_anti"))
        for name, rows in (("contacts", contacts), ("listed", listed), ("alerts", found)):
            rows.write.mode("overwrite").parquet(f"{state_dir}/{name}/epoch={epoch}")
    return apply


def run_alert_stream(spark: SparkSession, reports: str, lists: str, state_dir: str,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume) the stream from two folders into ``state_dir``.

    ``reports`` and ``lists`` are folders, or globs, of Parquet files with the
    columns of report lines and watchlists.  With ``available_now`` the query
    processes what has arrived and stops; otherwise it keeps running and the
    caller owns the returned query.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}

    def arriving(session: SparkSession, schema: str, source: str) -> DataFrame:
        return session.readStream.schema(schema).options(**options).parquet(source)

    lines = in_small_pieces(spark, lambda s: arriving(s, LINE_SCHEMA, reports))
    events = contact_events(lines).unionByName(listing_events(arriving(spark, LIST_SCHEMA, lists)))
    writer = (events.writeStream.foreachBatch(_apply_epoch(state_dir))
              .option("checkpointLocation", f"{state_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def overdue_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts so far: who talked with which overdue number, and since when.

    Files may arrive out of order, so the times are those of the earliest
    report and list known by now, not by the moment of the alert.
    """
    alerts = _table(spark, state_dir, "alerts").select("user_mobile", "number")
    contacts = _table(spark, state_dir, "contacts").join(alerts, ["user_mobile", "number"], "left_semi")
    return (_matches(contacts, _table(spark, state_dir, "listed"))
            .select("user_mobile", F.col("number").alias("overdue_number"), "contact_at", "listed_at",
                    F.greatest("contact_at", "listed_at").alias("alert_at")))


def stream_overdue_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over a data folder's reports and watchlists; return the alerts."""
    state = state_dir or fresh_path(spark, "alert-stream")
    folder = data_dir.rstrip("/")
    # As globs, the tables may be single files or folders of part files.
    run_alert_stream(spark, f"{folder}/{REPORT_LINES}[.]parquet", f"{folder}/{OVERDUE_LISTS}[.]parquet", state)
    return overdue_alerts(spark, state)
