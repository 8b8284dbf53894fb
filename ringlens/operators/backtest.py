"""Exposure to overdue numbers as it was known at the time of each decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlens.functions.phones import is_human_counterpart
from ringlens.operators.calls import explode_calls
from ringlens.sources.reports import owned
from ringlens.sources.sinks import stored
from ringlens.sources.watchlist import listed_numbers


def backtest_exposure(parsed: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per decision: a subscriber and a time at which a report of theirs arrived.

    ``over_num`` counts the subscriber's contacts that were known from reports and
    named by a list by then, so nothing that arrives later changes it.
    ``listed_at`` is when the subscriber was listed later; decisions on
    subscribers who were listed already are left out.
    """
    decisions = stored(owned(parsed).select("user_mobile", F.col("received_at").alias("at")).distinct(), "decisions")
    contacts = (explode_calls(parsed, "received_at").where(is_human_counterpart())
                .groupBy("user_mobile", F.col("call_other_number").alias("number"))
                .agg(F.min("received_at").alias("known_at")))
    listed = stored(listed_numbers(lists).groupBy(F.col("user_mobile").alias("number"))
                    .agg(F.min("received_at").alias("listed_at")), "first-listings")
    # Contacts become overdue ones at few different times, so an owner's rows are few.
    exposed = (stored(contacts, "first-contacts").join(listed, "number")
               .groupBy("user_mobile", F.greatest("known_at", "listed_at").alias("at"))
               .agg(F.count(F.lit(1)).alias("n")))
    events = decisions.withColumn("decision", F.lit(True)).unionByName(
        exposed.withColumn("decision", F.lit(False)), allowMissingColumns=True)
    by_then = Window.partitionBy("user_mobile").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("over_num", F.coalesce(F.sum("n").over(by_then), F.lit(0))).where("decision")
    own = listed.withColumnRenamed("number", "user_mobile")
    return (counted.join(own, "user_mobile", "left")
            .where(F.col("listed_at").isNull() | (F.col("listed_at") > F.col("at")))
            .select("user_mobile", F.col("at").alias("decided_at"), "over_num", "listed_at"))


def listed_later(decisions: DataFrame) -> DataFrame:
    """Per number of overdue contacts: decisions, and subscribers who were listed later."""
    later = F.when(F.col("listed_at").isNotNull(), F.col("user_mobile"))
    return decisions.groupBy("over_num").agg(F.count(F.lit(1)).alias("decisions"),
                                             F.count_distinct(later).alias("listed_later"))
