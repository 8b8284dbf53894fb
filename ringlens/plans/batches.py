"""Standing profile and call tables, updated one upload batch at a time.

Monthly upload files arrive late, repeat earlier reports, and may be applied
twice.  The standing tables therefore hold, per key, the *candidate* that
wins under the same order the batch jobs use (the most complete profile with
its earliest creation time; the call copy from the latest report).  Merging
a batch is a union and a per-key ``min``/``max`` over those ordered structs:
associative, commutative and idempotent, so the tables after any sequence of
batches equal the batch jobs over all lines applied, whatever the order and
however often a batch is repeated.

Each batch adds a run of its own winners and rejected lines and never rewrites
earlier ones; readers merge the runs.  A run counts once it is listed in the
log, so a failed update is never seen.  ``compact`` folds all runs into one when
there are many.

People can be erased at their request: all runs are folded into one that leaves
them out, and their numbers are remembered, so that no later or repeated batch
brings them back.  Folders of older runs are never removed here; whoever runs the
tables deletes them to complete an erasure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ringlens.operators.calls import CALL_KEY, call_winner, explode_calls
from ringlens.operators.profiles import profile_candidates, profiles_of
from ringlens.plans.reports import DEFAULT_PAIR
from ringlens.session import fresh_path, path_exists
from ringlens.sources import reports as rep
from ringlens.sources.sinks import stored
from ringlens.sources.tables import of_month, report_lines

_LOG = "_log"
_LOG_SCHEMA = "version INT, batch STRING, run STRING, whole BOOLEAN"
_ERASED = "_erased"


def call_candidates(parsed: DataFrame) -> DataFrame:
    """Per call key, the winning copy among these reports, with its sort key."""
    return explode_calls(parsed).groupBy(*CALL_KEY).agg(call_winner().alias("w"))


def calls_view(candidates: DataFrame) -> DataFrame:
    """Standing calls in the deduplicated-call layout."""
    return candidates.select(*CALL_KEY, "w.call_address", "w.call_time", "w.call_type_name")


def holds_any(column: str, numbers: list[str]) -> Column:
    """Whether the text holds one of the numbers anywhere, as in ``+86138...``; NULL never does."""
    found = F.lit(False)
    for number in numbers:
        found = found | F.coalesce(F.col(column).contains(number), F.lit(False))
    return found


class StandingTables:
    """Profile, call and quarantine tables under one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _entries(self) -> list[Row]:
        """The log in order: one entry per applied batch, compaction or erasure."""
        path = f"{self.root}/{_LOG}"
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema(_LOG_SCHEMA).parquet(path).orderBy("version", "run").collect()

    def version(self) -> int:
        """How many updates are committed, 0 when nothing is applied yet."""
        return max((e["version"] for e in self._entries()), default=0)

    def runs(self) -> list[str]:
        """Folders that make up the tables: the last run that holds everything, and all since."""
        entries = self._entries()
        start = max((i for i, e in enumerate(entries) if e["whole"]), default=0)
        return [f"{self.root}/runs/{e['run']}" for e in entries[start:]]

    def _stored(self, table: str) -> DataFrame | None:
        """The rows of all runs, not merged yet."""
        runs = self.runs()
        return self.spark.read.parquet(*(f"{run}/{table}" for run in runs)) if runs else None

    def candidates(self, table: str) -> DataFrame | None:
        """The winner of each key of ``profiles`` or ``calls``, with its sort key."""
        found = self._stored(table)
        if found is None:
            return None
        if table == "profiles":
            return found.groupBy("user_mobile").agg(F.min("best").alias("best"), F.min("earliest").alias("earliest"))
        return found.groupBy(*CALL_KEY).agg(F.max("w").alias("w"))

    def profiles(self) -> DataFrame | None:
        c = self.candidates("profiles")
        return None if c is None else profiles_of(c)

    def calls(self) -> DataFrame | None:
        c = self.candidates("calls")
        return None if c is None else calls_view(c)

    def quarantined(self) -> DataFrame | None:
        """Rejected lines with their batch, owner and reason, each once per batch."""
        found = self._stored("quarantine")
        return None if found is None else found.dropDuplicates(["batch", "batch_file", "line_no"])

    def erased(self) -> list[str]:
        """The numbers of people who were erased at their request."""
        path = f"{self.root}/{_ERASED}"
        if not path_exists(self.spark, path):
            return []
        return sorted(r[0] for r in self.spark.read.schema("number STRING").parquet(path).distinct().collect())

    def _commit(self, profiles: DataFrame, calls: DataFrame, rejected: DataFrame, batch: str, whole: bool = False) -> int:
        """Write a run without erased people, then list it in the log."""
        run, gone, version = uuid.uuid4().hex, self.erased(), self.version() + 1
        folder = f"{self.root}/runs/{run}"
        profiles.where(~holds_any("user_mobile", gone)).write.parquet(f"{folder}/profiles")
        (calls.where(~holds_any("user_mobile", gone) & ~holds_any("call_other_number", gone))
         .write.parquet(f"{folder}/calls"))
        rejected.where(~holds_any("line", gone)).write.parquet(f"{folder}/quarantine")
        entry = self.spark.createDataFrame([(version, batch, run, whole)], _LOG_SCHEMA)
        entry.write.mode("append").parquet(f"{self.root}/{_LOG}")
        return version

    def apply(self, lines: DataFrame, batch: str) -> int:
        """Fold one batch of report lines in; returns the new version.

        The batch is parsed once into a narrow staged table on shared storage,
        which feeds all three tables.  The work grows with the batch alone.
        """
        from ringlens.plans.builds import stage_reports
        parsed = stored(stage_reports(lines), "staged-reports", long_rows=True)
        rejected = (rep.quarantine(parsed).dropDuplicates(["batch_file", "line_no"])
                    .withColumn("batch", F.lit(batch)))
        return self._commit(profile_candidates(parsed), call_candidates(parsed), rejected, batch)

    def compact(self, reason: str = "compaction") -> int:
        """Fold all runs into one, from which later reads start; returns the new version.

        No batch may be applied meanwhile.
        """
        if not self.runs():
            return 0
        return self._commit(self.candidates("profiles"), self.candidates("calls"), self.quarantined(), reason, whole=True)

    def erase(self, numbers: list[str]) -> int:
        """Leave people out of all tables from now on; returns the new version.

        A profile goes if its owner's number holds one of ``numbers``, a call if
        either party's does, whoever reported it, and a rejected line if its text
        does.  The numbers are stored first, so a call that was cut off can be repeated.
        """
        if not all(numbers):
            raise ValueError("an empty number would erase everybody")
        (self.spark.createDataFrame([(n,) for n in numbers], "number STRING")
         .write.mode("append").parquet(f"{self.root}/{_ERASED}"))
        return self.compact("erasure")


def upload_months(lines: DataFrame) -> list[str]:
    """The distinct months named by the upload files, in order; empty for no name.

    One value per month, so the list is small whatever the data size.
    """
    month = F.coalesce(F.substring_index(F.col("batch_file"), "/", 1), F.lit(""))
    return [r[0] for r in lines.select(month.alias("m")).distinct().orderBy("m").collect()]


def fold_batches(spark: SparkSession, lines: DataFrame, root: str) -> StandingTables:
    """Apply every month of ``lines`` in month order to the tables at ``root``."""
    tables = StandingTables(spark, root)
    for month in upload_months(lines):
        tables.apply(of_month(lines, month), month or "unnamed")
    return tables


def merge_report_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fold all months of report lines into standing tables; return the profiles."""
    tables = fold_batches(spark, report_lines(spark, data_dir), root or fresh_path(spark, "standing"))
    return tables.profiles()


def erase_subscribers(spark: SparkSession, data_dir: str, numbers: tuple[str, ...] = DEFAULT_PAIR,
                      root: str | None = None) -> DataFrame:
    """Erase people from the standing tables of all months; return the remaining calls.

    The last month is applied once more afterwards, as a repeated upload would be.
    """
    lines = report_lines(spark, data_dir)
    tables = fold_batches(spark, lines, root or fresh_path(spark, "standing"))
    tables.erase(list(numbers))
    for month in upload_months(lines)[-1:]:
        tables.apply(of_month(lines, month), month or "unnamed")
    return tables.calls()
