"""Ordered reports over a score: top-k and exact positions.

``top_k`` is for short lists: every partition hands its first k rows to one
task.  For long lists (the 100,000-number hand-off) use ``ranked_top``, which
computes positions fully distributed: a range-partitioned sort, a row id that
encodes (partition, row), a per-partition row count, and running offsets over
those counts.  Only the offsets table, one row per partition, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def exposure_order() -> list[Column]:
    """Most watchlisted neighbours first, ties by number (code-point order)."""
    return [F.col("over_num").desc(), F.col("user_mobile").asc()]


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its exact 1-based position in ``order``.

    ``order`` must be total (break ties with a key).  The sorted rows are
    checkpointed once so that the row ids and the per-partition counts are
    read from the same materialised partitions.
    """
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    counts = ids.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p",
        F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    row_in_part = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ids.withColumn("_p", part)
            .join(F.broadcast(offsets), "_p")
            .withColumn(rank_col, (F.col("_off") + row_in_part + 1).cast("bigint"))
            .drop("_p", "_off", "_id"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their position (fewer if fewer exist).

    All k rows pass through one task; ``ranked_top`` returns the same rows
    without that.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their position, for a k of any size."""
    return global_rank(df, order, rank_col).where(F.col(rank_col) <= k)


def rank_window(df: DataFrame, order: list[Column], k: int, n: int,
                rank_col: str = "rank") -> DataFrame:
    """The last ``n`` rows inside the first ``k`` of ``order``, with positions."""
    ranked = ranked_top(df, order, k, rank_col)
    # The last position held is a one-row scalar subquery, not a join.
    last = ranked.agg(F.max(rank_col)).scalar()
    return ranked.where(F.col(rank_col) > last - F.lit(n))
