"""Secret scans with an incremental ledger of contents.

Every version of every file is addressed by the SHA-256 of its text. The ledger
is a folder of two tables: `scans` says which rule versions have seen which
contents, `findings` holds what they found. An update scans only pairs of
content and rule version that are not in the ledger, however many paths share a
content, and findings are joined back to all paths.

Everything is a DataFrame expression. Positions come from splitting a text at the
matches of a rule: the lengths of the pieces and of the matches add up to them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlens.llm.tables import stored
from ringlens.session import path_exists


class Rule(NamedTuple):
    """A pattern; group `value` must have at least `least` characters. Raise `version` with any change."""

    name: str
    version: int
    pattern: str
    value: int = 0
    least: int = 0


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    # starts where a run of its characters starts, so that no run is read again from within
    Rule("web_token", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++"),
)
BASE_RULES = ("assign", "access", "hex")

SCANS = "blob string, rule string, version int"
FINDINGS = "blob string, rule string, version int, start long, end long"


def content_address(text: Column) -> Column:
    return F.sha2(text, 256)


def _pieces(rule: Rule) -> Column:
    """Per match of a rule: characters since the match before, its own, and whether it counts."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    empty = F.array().cast("array<struct<rule:string,version:int,gap:long,length:long,valid:boolean>>")
    every = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"),
    )
    pieces = F.transform(
        F.filter(every, lambda x: x["match"].isNotNull()),
        lambda x: F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"), F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["match"]).cast("long").alias("length"), (F.length(x["value"]) >= rule.least).alias("valid"),
        ),
    )
    wanted = F.array_contains("pending", F.lit(f"{rule.name}@{rule.version}"))
    return F.when(wanted & text.rlike(rule.pattern), pieces).otherwise(empty)


def scan(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in contents (blob, text, pending: names of rule versions to apply)."""
    matches = contents.select("blob", F.posexplode(F.concat(*map(_pieces, rules)))).select("blob", "pos", "col.*")
    order = Window.partitionBy("blob", "rule").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    placed = matches.withColumn("end", end).where("valid")
    return placed.select("blob", "rule", "version", (F.col("end") - F.col("length")).alias("start"), "end")


def update_ledger(versions: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in folder has not seen, and return all its findings.

    versions: any rows with a text; null and empty texts have no content. A first
    update creates the ledger. Findings are stored before the scans that made
    them, so an update that was cut off is repeated, not lost.
    """
    spark = versions.sparkSession
    names = F.array(*(F.lit(f"{r.name}@{r.version}") for r in rules))
    contents = versions.where("text <> ''").select(content_address(F.col("text")).alias("blob"), "text")
    if path_exists(spark, f"{folder}/scans"):
        seen = spark.read.schema(SCANS).parquet(f"{folder}/scans").groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("seen"))
        none = F.array().cast("array<string>")
        contents = contents.join(seen, "blob", "left").withColumn("pending", F.array_except(names, F.coalesce("seen", none))).where(F.size("pending") > 0)
    else:
        contents = contents.withColumn("pending", names)
    new = contents.groupBy("blob").agg(F.first("text").alias("text"), F.first("pending").alias("pending"))
    scanned = contents.select("blob", "pending").distinct().select("blob", F.explode("pending").alias("name"))
    scanned = scanned.select("blob", F.split_part("name", F.lit("@"), F.lit(1)).alias("rule"), F.split_part("name", F.lit("@"), F.lit(2)).cast("int").alias("version"))
    scan(new, rules).write.mode("append").parquet(f"{folder}/findings")
    scanned.write.mode("append").parquet(f"{folder}/scans")
    return findings(spark, folder)


def findings(spark: SparkSession, folder: str) -> DataFrame:
    """(blob, rule, version, start, end) of a ledger; ends are exclusive, in characters."""
    return spark.read.schema(FINDINGS).parquet(f"{folder}/findings").distinct()


def findings_by_path(versions: DataFrame, found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """versions without text, with `spans` (start, place, rule, end) found by the current rules.

    Spans are sorted by start, then by the rules' order. Texts without findings,
    and null texts, have an empty list.
    """
    order = F.array(*(F.lit(r.name) for r in rules))
    current = F.col("version") == F.element_at(F.array(*(F.lit(r.version) for r in rules)), F.array_position(order, F.col("rule")).cast("int"))
    span = F.struct("start", F.array_position(order, F.col("rule")).alias("place"), "rule", "end")
    listed = found.where(F.array_contains(order, F.col("rule"))).where(current).groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    # stored before it is joined, so that the many paths of one content can be split
    listed = stored(listed, "findings")
    paths = versions.withColumn("blob", content_address(F.col("text"))).drop("text", "spans")
    none = F.array().cast("array<struct<start:long,place:long,rule:string,end:long>>")
    return paths.join(listed, "blob", "left").withColumn("spans", F.coalesce("spans", none))
