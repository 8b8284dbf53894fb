"""URL filter: stated rules first, then trust and distrust along links between hosts.

Pages that rules allow make their hosts trusted seeds; pages that rules block make
theirs distrusted ones. Personalised PageRank carries trust from a host to the
hosts it links to, and distrust backwards, to the hosts that link to a bad one.
A host whose distrust clearly exceeds its trust is blocked. All steps are
DataFrame expressions over one row per host or per pair of hosts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlens.llm.tables import stored


class Rule(NamedTuple):
    """Fits a host, its subdomains, and paths that start with `path`."""

    verdict: str
    host: str
    path: str


DAMPING = 0.85
#: Ranks have settled when each changes by less than this part of itself; they are stored every few rounds.
TOLERANCE, ROUNDS = 1e-4, 5
#: A host is blocked if its distrust is more than this many times its trust.
RATIO = 3.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: An absolute link. A tag ends before the next `<`, so unclosed ones are not read twice.
_LINK = r"""(?i)<a\s[^<>]*?href\s*+=\s*+["']?\s*+((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matched_rule(rules: tuple[Rule, ...]) -> Column:
    """(length, rule, verdict) of the longest rule that fits `host` and `path`, or null."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst): pairs of hosts joined by a link from a page of src to dst."""
    links = pages.select(host_of(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return links.select("src", target.alias("dst")).where("src <> '' AND dst <> '' AND src <> dst").distinct()


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, rank): personalised PageRank of each kind of seed.

    edges: kind, src, dst; seeds: kind, host, seed, which sum to 1 for each kind.
    Rank that reaches a host without edges ends there. A host reached since the
    last look has changed by its whole rank, so every chain is followed to its end.
    """
    # stored before it is joined, so that the edges of a popular host can be split
    degree = stored(edges.groupBy("kind", "src").agg(F.count("*").alias("degree")), "host-degrees")
    edges = stored(edges.join(degree, ["kind", "src"]).withColumn("part", DAMPING / F.col("degree")), "host-edges")
    start = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
    rank = start
    while True:
        before = rank
        for _ in range(ROUNDS):
            moved = edges.join(rank.withColumnRenamed("host", "src"), ["kind", "src"]).select("kind", F.col("dst").alias("host"), (F.col("part") * F.col("rank")).alias("rank"))
            rank = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        rank = stored(rank, "host-ranks")
        both = rank.unionByName(before.withColumn("rank", -F.col("rank"))).groupBy("kind", "host").agg(F.try_divide(F.abs(F.sum("rank")), F.max("rank")).alias("change"))
        if (both.agg(F.max("change")).first()[0] or 0) < TOLERANCE:
            return rank


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """pages (url, html and any others, without html) with host, path, rule, verdict, trust and distrust.

    The longest fitting rule decides, and `rule` names it. Elsewhere the host's
    ranks decide; hosts that neither seeds nor links reach are allowed, as are
    pages without an address.
    """
    placed = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))).drop("html", "rule", "verdict", "trust", "distrust")
    placed = placed.withColumn("_rule", matched_rule(rules))
    kind = F.when(F.col("_rule.verdict") == "allow", "trust").when(F.col("_rule.verdict") == "block", "distrust")
    counted = placed.where("_rule IS NOT NULL").groupBy(kind.alias("kind"), "host").agg(F.count("*").alias("n"))
    totals = counted.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = stored(counted.join(totals, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("seed")), "host-seeds")
    links = stored(host_edges(pages), "links")
    forward = links.select(F.lit("trust").alias("kind"), "src", "dst")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    ranks = propagate(forward.unionByName(backward), seeds)
    rank = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("rank"))), F.lit(0.0)).alias(name)
    # stored, so that the pages of a popular host can be split
    hosts = stored(ranks.groupBy("host").agg(rank("trust"), rank("distrust")), "hosts")
    by_host = F.when(F.col("distrust") > RATIO * F.col("trust"), "block").otherwise("allow")
    judged = placed.join(hosts, "host", "left")
    return judged.select(
        *(F.col(f"`{c}`") for c in placed.columns if c != "_rule"), F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", by_host).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
