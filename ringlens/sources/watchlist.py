"""Watchlists of overdue borrowers.

Each delivered list is one JSON object whose keys are arbitrary labels and
whose values are phone numbers.  The watchlist is the set of distinct values
over all lists; it stays a DataFrame (never a driver-side set), and joins
against it are left to adaptive execution, which broadcasts it only when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.sources.reports import only_object, wrapped_json


def listed_numbers(lists: DataFrame, doc_column: str = "doc") -> DataFrame:
    """Each list's columns with one of its non-NULL values, as ``user_mobile``.

    A string value is taken as is (not trimmed), a number as its JSON text;
    a document that is not a JSON object contributes nothing.
    """
    values = F.map_values(only_object(wrapped_json(F.col(doc_column), "MAP<STRING, STRING>")))
    return (lists.withColumn("user_mobile", F.explode(values))
            .where(F.col("user_mobile").isNotNull()))


def load_watchlist(lists: DataFrame, doc_column: str = "doc") -> DataFrame:
    """Distinct values of all list objects, as ``user_mobile``."""
    return listed_numbers(lists, doc_column).select("user_mobile").distinct()
