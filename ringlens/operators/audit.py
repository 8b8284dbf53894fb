"""Data-quality audits and per-subscriber statistics.

Each audit is a keyed aggregate with a map-side partial step, or a single
global aggregate; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.operators.calls import (
    is_bad_length,
    is_non_mobile,
    is_self_call,
    is_unknown_type,
    unknown_type_calls,
)
from ringlens.sources.reports import owned


# ---- shapes of the other number ------------------------------------------

def number_shapes(calls: DataFrame) -> DataFrame:
    """First three characters and character length of every other number."""
    other = F.col("call_other_number")
    return calls.select(F.substring(other, 1, 3).alias("otherphone_3"),
                        F.char_length(other).cast("bigint").alias("len"))


def mobile_shapes(shapes: DataFrame) -> DataFrame:
    """Shapes that start with 1 and are 11 characters long; repeats kept."""
    return shapes.where(F.col("otherphone_3").startswith("1") & (F.col("len") == 11))


def prefix_histogram(shapes: DataFrame) -> DataFrame:
    """Calls per three-character prefix among 11-character numbers, ordered."""
    return (shapes.where(F.col("len") == 11)
            .groupBy("otherphone_3", "len").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("otherphone_3", "cnt"))


# ---- call classes --------------------------------------------------------

def unknown_type_count(calls: DataFrame) -> DataFrame:
    """Number of distinct non-standard call types; a missing type is one value."""
    return (unknown_type_calls(calls).select("call_type_name").distinct()
            .agg(F.count(F.lit(1)).alias("n")))


def call_quality_shares(calls: DataFrame) -> DataFrame:
    """Counts and shares of self, non-mobile, wrong-length and unknown-type calls."""
    classes = {"self": is_self_call(), "non_mobile": is_non_mobile(),
               "bad_length": is_bad_length(), "unknown_type": is_unknown_type()}
    counts = calls.agg(F.count(F.lit(1)).alias("n_calls"),
                       *[F.count_if(c).alias(f"n_{name}") for name, c in classes.items()])
    return counts.select(
        "n_calls", *[f"n_{name}" for name in classes],
        *[F.try_divide(F.col(f"n_{name}").cast("double"), F.col("n_calls")).alias(f"share_{name}")
          for name in classes])


# ---- reports -------------------------------------------------------------

def channel_completeness(profiles: DataFrame) -> DataFrame:
    """Owned reports per (channel_attr, channel_code) pair, NULL as a value."""
    return profiles.groupBy("channel_attr", "channel_code").agg(F.count(F.lit(1)).alias("n"))


def payload_shapes(parsed: DataFrame) -> DataFrame:
    """Reports per fingerprint of the top-level keys of their ``task_data`` object.

    The keys are read from the raw section text, since unknown sections such
    as ``bill_info`` are not in the declared schema.
    """
    keys = F.json_object_keys(F.get_json_object("value", "$.task_data"))
    shape = F.array_join(F.array_sort(F.array_distinct(keys)), ",")
    per_line = (owned(parsed).where(F.col("report.task_data").isNotNull())
                .select("batch_file", "line_no", shape.alias("shape"))
                .dropDuplicates(["batch_file", "line_no"]))
    return (per_line.groupBy("shape").agg(F.count(F.lit(1)).alias("n"))
            .select("shape", F.md5("shape").alias("shape_md5"), "n"))


def upload_volume(parsed: DataFrame) -> DataFrame:
    """Per owner, raw call records and reports; a bad-calls report adds 0 and 1."""
    records = F.flatten(F.transform(F.col("report.task_data.call_info"),
                                    lambda e: e["call_record"]))
    n_calls = F.when(F.col("bad_calls"), F.lit(0)).otherwise(F.size(records))
    per_line = (owned(parsed)
                .select("batch_file", "line_no", "user_mobile", n_calls.alias("n"))
                .dropDuplicates(["batch_file", "line_no"]))
    return (per_line.groupBy("user_mobile")
            .agg(F.sum("n").cast("bigint").alias("n_calls"),
                 F.count(F.lit(1)).alias("n_reports")))


# ---- subscribers ---------------------------------------------------------

def subscriber_stats(calls: DataFrame) -> DataFrame:
    """Per owner: number, total and mean duration of deduplicated calls."""
    return (calls.groupBy("user_mobile")
            .agg(F.count(F.lit(1)).alias("call_count"),
                 F.sum("call_time").alias("calltime_sum"))
            .select("user_mobile", "call_count", "calltime_sum",
                    F.try_divide(F.col("calltime_sum").cast("double"), F.col("call_count"))
                    .alias("calltime_mean")))


def address_histogram(calls: DataFrame) -> DataFrame:
    """Per owner and call address (NULL a group of its own), the number of calls."""
    return calls.groupBy("user_mobile", "call_address").agg(F.count(F.lit(1)).alias("n"))


def address_dict(histogram: DataFrame) -> DataFrame:
    """Per owner, the address histogram as compact JSON text with sorted keys.

    A NULL address is keyed by the empty string.  The list per owner holds one
    entry per distinct address, which is small.
    """
    entries = F.sort_array(F.collect_list(F.struct(
        F.coalesce(F.col("call_address"), F.lit("")).alias("k"), F.col("n").alias("v"))))
    return (histogram.groupBy("user_mobile").agg(entries.alias("_e"))
            .select("user_mobile",
                    F.to_json(F.map_from_entries("_e")).alias("address_dict")))


def sms_peer_stats(sms: DataFrame) -> DataFrame:
    """Per owner, messages with 11-character numbers and distinct such numbers."""
    return (sms.where(F.char_length("msg_other_num") == 11)
            .groupBy("user_mobile")
            .agg(F.count(F.lit(1)).alias("n_sms"),
                 F.count_distinct("msg_other_num").alias("n_peers")))


def non_mobile_class_counts(calls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per owner and class of the other number, the number of calls.

    The class is that of the longest listed prefix the number starts with;
    ``other`` when none matches (the empty string included), ``missing`` for
    a NULL number.  The prefix list is tiny, and every candidate prefix length
    is tried as an equi-join key, so no call is compared with every prefix.
    """
    lengths = [r[0] for r in prefixes.select(F.char_length("prefix")).distinct().collect()]
    table = prefixes.select("prefix", "kind")
    other = F.col("call_other_number")
    keyed = calls.select("user_mobile", other.alias("_o"),
                         *[F.when(F.char_length(other) >= n, F.substring(other, 1, n))
                           .alias(f"_p{n}") for n in sorted(lengths)])
    for n in sorted(lengths, reverse=True):
        hit = table.select(F.col("prefix").alias(f"_p{n}"), F.col("kind").alias(f"_k{n}"))
        keyed = keyed.join(F.broadcast(hit), f"_p{n}", "left")
    kind = F.coalesce(*[F.col(f"_k{n}") for n in sorted(lengths, reverse=True)],
                      F.when(F.col("_o").isNull(), F.lit("missing")).otherwise(F.lit("other")))
    return keyed.groupBy("user_mobile", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))


def approx_contact_counts(human: DataFrame, size: int = 14) -> DataFrame:
    """Per owner, a HyperLogLog estimate of distinct other numbers.

    The sketch has at most 2^``size`` registers and starts as a short list of
    hashes, so it stays small and exact for ordinary owners.  Sketches merge
    on the map side, so an owner with millions of calls never holds them in
    one buffer.
    """
    sketch = F.hll_sketch_agg("call_other_number", size)
    return (human.groupBy("user_mobile")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_contacts_approx")))
