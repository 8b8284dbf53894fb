"""Jobs on the subscribers behind the reports: their habits, history and honesty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringlens.operators import backtest, behaviour, profiles, similar_people
from ringlens.plans.circles import HUBS
from ringlens.plans.reports import deduplicated_calls, human_call_table, parsed_reports
from ringlens.session import fresh_path
from ringlens.sources import sinks
from ringlens.sources.tables import overdue_lists

LEAST_SIMILARITY = 0.2


def calling_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of each subscriber, as input to credit scoring."""
    return behaviour.calling_behaviour(deduplicated_calls(spark, data_dir))


def collector_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's busiest 24 hours of incoming calls, a sign of debt collectors."""
    return behaviour.incoming_bursts(deduplicated_calls(spark, data_dir))


def cross_check_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the other parties' own reports confirm each subscriber's calls."""
    return behaviour.cross_check(deduplicated_calls(spark, data_dir))


def same_person_pairs(spark: SparkSession, data_dir: str, least: float = LEAST_SIMILARITY,
                      hubs: tuple[str, ...] = HUBS) -> DataFrame:
    """Pairs of subscribers who may be one person, since they talk with the same people."""
    sets = similar_people.contact_sets(human_call_table(spark, data_dir), hubs)
    return similar_people.similar_sets(sets, least)


def profile_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every subscriber's profile versions, written as a Parquet table and read back."""
    path = out_path or fresh_path(spark, "profile-history")
    sinks.save_table(profiles.profile_history(parsed_reports(spark, data_dir)), path)
    return sinks.load_table(spark, path)


def backtest_exposure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test on past data whether contact with overdue numbers foretold a listing.

    Writes ``decisions.parquet``, which is returned as read back, and its summary
    ``listed_later.parquet`` under ``out_dir`` (a fresh folder under the shared
    state folder by default).
    """
    out = out_dir or fresh_path(spark, "backtest")
    found = backtest.backtest_exposure(parsed_reports(spark, data_dir), overdue_lists(spark, data_dir))
    sinks.save_table(found, f"{out}/decisions.parquet")
    decisions = sinks.load_table(spark, f"{out}/decisions.parquet")
    sinks.save_table(backtest.listed_later(decisions), f"{out}/listed_later.parquet")
    return decisions
