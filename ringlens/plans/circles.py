"""Jobs on a number's wider circle in the exported call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringlens.operators import circles, groups, risk_model
from ringlens.plans import exports, reports
from ringlens.session import fresh_path
from ringlens.sources.sinks import stored

# The masked number and the shared test account: everybody calls them.
HUBS = ("158********", exports.TEST_ACCOUNT)

MIN_CALLS = 10


def two_hop_exposure(spark: SparkSession, data_dir: str, hubs: tuple[str, ...] = HUBS) -> DataFrame:
    """Overdue numbers that each number reaches through one other contact."""
    return circles.two_hop_exposure(exports.flagged_graph(spark, data_dir), hubs)


def contact_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each number's contacts talk with each other."""
    return circles.contact_closeness(exports.undirected_edges(spark, data_dir))


def contact_groups(spark: SparkSession, data_dir: str, min_calls: int = MIN_CALLS, hubs: tuple[str, ...] = HUBS) -> DataFrame:
    """Groups of numbers tied by frequent calls, with their overdue members."""
    ties = groups.frequent_ties(exports.undirected_edges(spark, data_dir), min_calls, hubs)
    return groups.contact_groups(ties, exports.load_watchlist(spark, data_dir))


def overdue_risk_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train the risk model, save it at ``path`` and score every number from the saved copy."""
    path = path or fresh_path(spark, "risk-model")
    features = stored(risk_model.risk_features(exports.flagged_graph(spark, data_dir), exports.load_watchlist(spark, data_dir)), "risk-features")
    risk_model.train_risk_model(features, path)
    return risk_model.score_risk(features, path)


def compare_graph_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would change, pair by pair, if a build from all reports replaced the export."""
    return circles.compare_builds(exports.exported_edges(spark, data_dir), reports.call_edge_table(spark, data_dir))
