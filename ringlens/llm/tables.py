"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringlens.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet in the shared state folder and read it back.

    What follows starts from files that every executor sees, so a lost executor
    repeats single tasks only, and the next query plan knows the table's size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
