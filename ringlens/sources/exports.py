"""Readers of the graph exported by an earlier build, as headerless CSV text.

The exports arrive as one text line per row (a ``value`` column, as
``spark.read.text`` gives it), so they are parsed with column expressions
rather than by the CSV file source; the same functions apply to text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlens.functions.text import integer_or_null, is_integer_text
from ringlens.schemas import VERTEX_COLUMNS


def parse_edge_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed directed edges from ``src,dst,calltime_sum,calltime_cnt`` lines.

    Identical lines count once.  A line is kept when it has exactly four
    comma-separated fields, the first two non-empty and the last two 64-bit
    integers; the header and damaged lines are dropped.  Self-loops and
    repeated pairs with different totals are kept.
    """
    fields = F.split(F.col(value), ",", -1)
    parts = lines.select(F.col(value)).distinct().select(fields.alias("f"))
    ok = ((F.size("f") == 4)
          & (F.col("f")[0] != "") & (F.col("f")[1] != "")
          & is_integer_text(F.col("f")[2]) & is_integer_text(F.col("f")[3]))
    return parts.where(ok).select(
        F.col("f")[0].alias("src"), F.col("f")[1].alias("dst"),
        F.col("f")[2].cast("bigint").alias("calltime_sum"),
        F.col("f")[3].cast("bigint").alias("calltime_cnt"))


def _csv_fields(lines: DataFrame, names: list[str], value: str) -> DataFrame:
    """Split CSV lines into string fields: double quotes may enclose commas, and
    a doubled one inside them is a quote; empty fields are NULL; missing
    trailing fields are NULL; extra ones ignored."""
    schema = ", ".join(f"`{n}` STRING" for n in names)
    parsed = F.from_csv(F.col(value), schema, {"mode": "PERMISSIVE", "escape": '"'})
    return lines.select(parsed.alias("r")).select("r.*")


def scan_csv_positional(lines: DataFrame, width: int = 15, value: str = "value") -> DataFrame:
    """CSV lines as untyped string columns ``_c0`` .. ``_c{width-1}``."""
    return _csv_fields(lines, [f"_c{i}" for i in range(width)], value)


def scan_csv_typed(lines: DataFrame, value: str = "value") -> DataFrame:
    """The 15-column vertex table with its declared types.

    Integers are 64-bit (optional minus and digits); ``file_people`` is True
    for ``true`` and False for ``false``.  A field that is not a valid value
    of its type is NULL, and a line is never dropped.
    """
    names = [n for n, _ in VERTEX_COLUMNS]
    raw = _csv_fields(lines, names, value)
    cols = []
    for name, kind in VERTEX_COLUMNS:
        c = F.col(name)
        if kind == "bigint":
            c = integer_or_null(c)
        elif kind == "boolean":
            c = F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))
        cols.append(c.alias(name))
    return raw.select(*cols)
