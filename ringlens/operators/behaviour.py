"""How subscribers use their phone, and whether their reports hold true.

Every operator takes the deduplicated call table.  Calls whose start time is
not a real ``yyyy-MM-dd HH:mm:ss`` are left out.  An owner with very many calls
is first reduced per contact, day or time slot, so no task holds all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlens.functions.times import DAY, clock_seconds, is_clock_time
from ringlens.operators.calls import human_calls
from ringlens.schemas import INCOMING, OUTGOING
from ringlens.sources.sinks import stored

NIGHT_ENDS = 6 * 3600

# Width of the time slots within which calls of two reports are compared.
SLOT = 60


def timed(calls: DataFrame) -> DataFrame:
    """Calls with a valid start time, as ``at`` in seconds."""
    # Filtered on the text alone, which Spark also does before the dedup.
    return calls.where(is_clock_time("call_start_time")).withColumn("at", clock_seconds("call_start_time"))


def calling_behaviour(calls: DataFrame) -> DataFrame:
    """One row of features per owner of a human call; shares lie between 0 and 1.

    ``longest_gap_days`` runs from one active date to the next: 1 for
    neighbouring dates, 0 with a single one.
    """
    outgoing = F.coalesce(F.col("call_type_name") == OUTGOING, F.lit(False))
    daily = stored(
        timed(human_calls(calls))
        .groupBy("user_mobile", "call_other_number", F.floor(F.col("at") / DAY).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(outgoing).alias("outgoing"),
             F.count_if(F.pmod("at", F.lit(DAY)) < NIGHT_ENDS).alias("night")), "daily-contacts")
    contacts = daily.groupBy("user_mobile", "call_other_number").agg(
        *[F.sum(c).alias(c) for c in ("n", "outgoing", "night")])
    n = F.sum("n")
    habits = contacts.groupBy("user_mobile").agg(
        n.alias("n_calls"), F.count(F.lit(1)).alias("n_contacts"), (F.sum("outgoing") / n).alias("outgoing_share"),
        (F.sum("night") / n).alias("night_share"), (F.max("n") / n).alias("top_contact_share"))
    # One row per owner and date, so a window holds no more rows than there are days.
    before = F.lag("day").over(Window.partitionBy("user_mobile").orderBy("day"))
    days = (daily.select("user_mobile", "day").distinct().withColumn("gap", F.col("day") - before)
            .groupBy("user_mobile").agg(F.count(F.lit(1)).alias("active_days"),
                                        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days")))
    return habits.join(days, "user_mobile")


def incoming_bursts(calls: DataFrame) -> DataFrame:
    """Each owner's busiest 24 hours of incoming calls, from any kind of number.

    The span starts with a call and leaves out a call exactly 24 hours later;
    of equally busy spans the earliest counts.
    """
    other = F.col("call_other_number")
    incoming = stored(timed(calls).where(
        (F.col("call_type_name") == INCOMING) & (other != "") & (other != F.col("user_mobile")))
        .select("user_mobile", "call_start_time", "at", other.alias("caller")), "incoming-calls")
    # A span reaches into the next day at most, so each day is a group of its own
    # that also sees the calls of the day after.
    day = F.floor(F.col("at") / DAY)
    seen = incoming.select("user_mobile", "call_start_time", "at", F.explode(F.array(day, day - 1)).alias("day"))
    span = Window.partitionBy("user_mobile", "day").orderBy("at").rangeBetween(0, DAY - 1)
    starts = seen.withColumn("n", F.count(F.lit(1)).over(span)).where(day == F.col("day"))
    peaks = starts.groupBy("user_mobile").agg(
        F.count(F.lit(1)).alias("n_incoming"),
        F.max(F.struct("n", (-F.col("at")).alias("before"), "call_start_time")).alias("peak"))
    peaks = stored(peaks.select("user_mobile", "n_incoming", F.col("peak.call_start_time").alias("peak_start"),
                                F.col("peak.n").alias("peak_calls"), (-F.col("peak.before")).alias("first")), "peaks")
    callers = (incoming.join(peaks, "user_mobile")
               .where(F.col("at").between(F.col("first"), F.col("first") + DAY - 1))
               .groupBy("user_mobile").agg(F.count_distinct("caller").alias("peak_callers")))
    return (peaks.join(callers, "user_mobile")
            .select("user_mobile", "n_incoming", "peak_start", "peak_calls", "peak_callers"))


def cross_check(calls: DataFrame) -> DataFrame:
    """Per owner, how many human calls the other party's own report confirms.

    A call can be checked where the other number reports calls itself, from no
    later to no earlier than this one.  It is confirmed by a call of the other
    number with this owner, of any type and length, that starts at most a second
    earlier or later; one such call may confirm several.
    """
    known = stored(timed(calls).select("user_mobile", "call_other_number", "call_time", "at"), "timed-calls")
    human = human_calls(known)
    spans = stored(known.groupBy(F.col("user_mobile").alias("call_other_number"))
                   .agg(F.min("at").alias("first"), F.max("at").alias("last")), "report-spans")
    checkable = (human.join(spans, "call_other_number")
                 .where(F.col("at").between(F.col("first"), F.col("last")))
                 .withColumn("slot", F.floor(F.col("at") / SLOT)))
    # A witness near the border of a slot is placed in both.
    borders = F.array_distinct(F.array(*[F.floor((F.col("at") + d) / SLOT) for d in (-1, 1)]))
    witness = known.select(F.col("call_other_number").alias("w_user"), F.col("user_mobile").alias("w_other"),
                           F.col("at").alias("w_at"), F.explode(borders).alias("w_slot"))
    same = ((F.col("user_mobile") == F.col("w_user")) & (F.col("call_other_number") == F.col("w_other"))
            & (F.col("slot") == F.col("w_slot")) & (F.abs(F.col("at") - F.col("w_at")) <= 1))
    confirmed = checkable.join(witness, same, "left_semi")

    def counted(rows: DataFrame, *marks: int) -> DataFrame:
        return rows.select("user_mobile", *[F.lit(m).alias(c) for m, c in zip(marks, names)])

    names = ["n_calls", "n_checkable", "n_confirmed"]
    marks = counted(human, 1, 0, 0).unionByName(counted(checkable, 0, 1, 0)).unionByName(counted(confirmed, 0, 0, 1))
    return (marks.groupBy("user_mobile").agg(*[F.sum(c).alias(c) for c in names])
            .withColumn("confirmed_share", F.try_divide("n_confirmed", "n_checkable")))
