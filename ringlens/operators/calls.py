"""Call records: flattening, deduplication across uploads, and filters.

The deduplicated call table is keyed by (user_mobile, call_other_number,
call_start_time).  A subscriber uploads several reports whose histories
overlap; the copy from the report with the latest ``created_time`` wins (a
NULL time loses), then the larger report hash, then the later position.  The
winner is chosen with one ``max`` over a struct, which Spark aggregates
partially on the map side, so repeated uploads collapse before the shuffle
and the choice does not depend on the order of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlens.functions.phones import (
    is_digit_mobile,
    is_human_counterpart,
    orient_caller,
    orient_for_timeline,
)
from ringlens.functions.text import starts_with_char
from ringlens.schemas import CALL_COLUMNS, INCOMING, OUTGOING
from ringlens.sources.reports import usable

CALL_KEY = ["user_mobile", "call_other_number", "call_start_time"]


def explode_calls(parsed: DataFrame, *more: str) -> DataFrame:
    """One row per call record of every usable report, copies of lines included.

    ``pos`` numbers the records of a line from 0, taking ``call_info``
    elements in order and the records of each in order.  Deduplication
    downstream is insensitive to copies, so they are not removed here.
    ``more`` names further columns of the lines to keep.
    """
    records = F.flatten(F.transform(F.col("report.task_data.call_info"),
                                    lambda e: e["call_record"]))
    exploded = usable(parsed).select(
        "batch_file", "line_no", "user_mobile",
        F.col("report.created_time").alias("created_time"),
        "report_hash", *more,
        F.posexplode(records).alias("pos", "c"),
    )
    return exploded.select(
        "batch_file", "line_no", F.col("pos").cast("bigint").alias("pos"), "user_mobile",
        "created_time", "report_hash",
        F.col("c.call_other_number").alias("call_other_number"),
        F.col("c.call_start_time").alias("call_start_time"),
        F.col("c.call_address").alias("call_address"),
        F.col("c.call_time").try_cast("bigint").alias("call_time"),
        F.col("c.call_type_name").alias("call_type_name"), *more,
    )


def extract_calls(parsed: DataFrame) -> DataFrame:
    """Raw calls before dedup: one row per (batch_file, line_no, pos)."""
    return (explode_calls(parsed)
            .dropDuplicates(["batch_file", "line_no", "pos"])
            .select("batch_file", "line_no", "pos", "user_mobile", "created_time",
                    *CALL_COLUMNS[1:]))


def call_winner() -> Column:
    """The copy of a call that wins, as an aggregate over raw calls.

    A struct whose first fields are the order and whose last are the call's
    own values, so winners of separate batches merge with another ``max``.
    """
    return F.max(F.struct(
        F.col("created_time").isNotNull().alias("has_time"),
        F.col("created_time").alias("created_time"),
        # The 16 bytes of the hash sort as its 32 hexadecimal digits do.
        F.unhex("report_hash").alias("report_hash"),
        F.col("pos").alias("pos"),
        F.col("call_address").alias("call_address"),
        F.col("call_time").alias("call_time"),
        F.col("call_type_name").alias("call_type_name"),
    ))


def dedup_calls(raw_calls: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One call per owner, other number and start time (NULL parts are equal).

    ``raw_calls`` needs ``created_time``, ``report_hash`` and ``pos`` besides
    the call columns; copies of a line may be present.  ``by`` adds leading
    key columns (for example an upload month) so that groups are deduplicated
    separately in the same pass.
    """
    keys = [*(by or []), *CALL_KEY]
    return (raw_calls.groupBy(*keys).agg(call_winner().alias("w"))
            .select(*keys, "w.call_address", "w.call_time", "w.call_type_name"))


def human_calls(calls: DataFrame) -> DataFrame:
    """Calls to another plausible person's mobile with a positive duration."""
    return calls.where(is_human_counterpart())


def digit_human_calls(calls: DataFrame) -> DataFrame:
    """Human calls whose other number is 11 ASCII digits (masked numbers out)."""
    return human_calls(calls).where(is_digit_mobile())


def is_self_call():
    """The other number is the owner's own number."""
    return F.coalesce(F.col("call_other_number") == F.col("user_mobile"), F.lit(False))


def is_non_mobile():
    """The other number does not start with 1 (NULL and empty included)."""
    return ~starts_with_char("call_other_number", "1")


def is_bad_length():
    """The other number is not exactly 11 characters long (NULL included)."""
    return ~F.char_length("call_other_number").eqNullSafe(11)


def is_unknown_type():
    """The type is neither outgoing nor incoming (NULL included)."""
    t = F.col("call_type_name")
    return t.isNull() | ~t.isin(OUTGOING, INCOMING)


def self_calls(calls: DataFrame) -> DataFrame:
    """Calls whose other number is the owner's own number."""
    return calls.where(is_self_call())


def non_mobile_calls(calls: DataFrame) -> DataFrame:
    """Calls whose other number does not start with 1 (NULL and empty included)."""
    return calls.where(is_non_mobile())


def bad_length_calls(calls: DataFrame) -> DataFrame:
    """Calls whose other number is not exactly 11 characters (NULL included)."""
    return calls.where(is_bad_length())


def unknown_type_calls(calls: DataFrame) -> DataFrame:
    """Calls whose type is neither outgoing nor incoming, NULL included."""
    return calls.where(is_unknown_type())


def orient_calls(human: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Directed caller-to-callee records, with the owner who observed each."""
    src, dst = orient_caller()
    return human.select(*(by or []), src.alias("src"), dst.alias("dst"),
                        F.col("user_mobile").alias("observer"),
                        "call_start_time", "call_time")


def pair_timeline(calls: DataFrame, a: str, b: str) -> DataFrame:
    """Every call between numbers ``a`` and ``b`` from both owners' reports.

    Rows are oriented (an incoming call reads other number first) and ordered
    by start time, then the reporting owner.
    """
    owner, other = F.col("user_mobile"), F.col("call_other_number")
    between = ((owner == a) & (other == b)) | ((owner == b) & (other == a))
    phone1, phone2 = orient_for_timeline()
    return (calls.where(between)
            .select(owner.alias("file_phone"), phone1.alias("phone1"), phone2.alias("phone2"),
                    F.col("call_start_time").alias("dt"), F.col("call_address").alias("area"),
                    F.col("call_time").alias("times"), F.col("call_type_name").alias("type"))
            .orderBy(F.col("dt").asc_nulls_first(), F.col("file_phone").asc_nulls_first()))


def preview_calls(calls: DataFrame, n: int = 20) -> DataFrame:
    """A fixed first page of calls in key order (a top-n, not a full sort)."""
    return (calls.orderBy(F.col("user_mobile").asc_nulls_first(),
                          F.col("call_start_time").asc_nulls_first(),
                          F.col("call_other_number").asc_nulls_first())
            .limit(n))
