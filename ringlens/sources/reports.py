"""Tolerant parsing of carrier report lines.

A line is classified once, with three flags:

* ``bad_json``  the value is not a JSON object (broken text, array, scalar);
* ``no_owner``  the object's ``user_mobile`` is missing, null or empty;
* ``bad_calls`` the call section is unusable: ``task_data`` is not an object,
  ``call_info`` is missing, null, not an array or empty, some element's
  ``call_record`` is missing or null, or some ``call_time`` is not integer text.

A bad-calls report keeps its profile but contributes no call.  Rows that
repeat the same (batch_file, line_no) are copies of one line.

The JSON is parsed once per line with a declared schema.  The parse sits
behind a one-row generator so that filters on parsed fields cannot be pushed
beneath it, which would make Catalyst parse every line a second time.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlens.functions.text import is_integer_text, not_blank
from ringlens.schemas import PROFILE_ATTRS, PROFILE_FIELDS, REPORT_TYPE

# Strict JSON: neither single-quoted strings nor NaN and infinities.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}

# The field that closes the wrapper below.  Its name is new in every process, so
# no line can be written to close the wrapper itself.
_CLOSED = f"closed_{token_hex(8)}"


def wrapped_json(text: Column, kind: str) -> Column:
    """``text`` parsed as the only element of an array inside one more object.

    The parser stops after the first complete value, so a second value or
    stray text after an object goes unseen.  Inside the wrapper it breaks the
    array, adds an element, or hides the closing field; see ``only_object``.
    """
    whole = F.concat(F.lit('{"values":['), text, F.lit(f'],"{_CLOSED}":1}}'))
    return F.from_json(whole, f"values ARRAY<{kind}>, {_CLOSED} STRING", _PARSE_OPTIONS)


def only_object(wrapped: Column) -> Column:
    """The object of ``wrapped_json``, or NULL when the text is anything else."""
    alone = (F.size(wrapped["values"]) == 1) & (wrapped[_CLOSED] == "1")
    return F.when(alone, wrapped["values"][0])


def _calls_usable(task: Column) -> Column:
    info = task["call_info"]
    return F.coalesce(
        task.isNotNull()
        & info.isNotNull()
        & (F.size(info) > 0)
        & F.forall(info, lambda e: e["call_record"].isNotNull()
                   & F.forall(e["call_record"], lambda c: is_integer_text(c["call_time"]))),
        F.lit(False),
    )


def _owner(text: Column, line: Column) -> Column:
    """``user_mobile`` where it is a JSON string or number, else NULL.

    Objects, lists and booleans arrive as their JSON text.  Only where the
    text looks like one of those is the line read again for the value's type.
    """
    other = F.coalesce(text.rlike(r"\A(?:[{\[]|(?:true|false)\z)"), F.lit(False))
    value = F.try_variant_get(F.try_parse_json(line), "$.user_mobile", "variant")
    return F.when(~other, text).when(F.schema_of_variant(value) == "STRING", text)


def parse_lines(lines: DataFrame, partitions: int | None = None,
                with_blank: bool = False) -> DataFrame:
    """Parse every non-blank line; copies of a line are not removed here.

    Output: the input's columns but ``value``'s text is kept as ``value``, plus
    ``report_hash`` (MD5 of the line's UTF-8 bytes), ``report`` (the parsed
    struct, NULL for bad JSON), ``user_mobile`` and the three flags.  Columns a
    caller does not use are pruned by Catalyst, so the hash is computed only
    when needed.  ``partitions`` spreads the lines over that many tasks first:
    a few large Parquet row groups would leave cores idle, at the price of a
    shuffle of the raw text.  ``with_blank`` keeps blank lines too, as bad JSON
    without an owner, for jobs that count them.
    """
    if partitions:
        lines = lines.repartition(partitions)
    keep = [c for c in lines.columns if c != "value"]
    parsed = ((lines if with_blank else lines.where(not_blank("value")))
              .select(*keep, "value",
                      F.inline(F.array(F.struct(
                          wrapped_json(F.col("value"), REPORT_TYPE).alias("_r"))))))
    report = only_object(F.col("_r"))
    flagged = parsed.select(
        *keep, "value",
        F.md5(F.col("value")).alias("report_hash"),
        report.isNull().alias("bad_json"),
        report.alias("report"),
    )
    owner = _owner(F.col("report.user_mobile"), F.col("value"))
    return flagged.select(
        *keep, "value", "report_hash", "report",
        owner.alias("user_mobile"),
        "bad_json",
        (~F.col("bad_json") & F.coalesce(owner == "", F.lit(True))).alias("no_owner"),
        (~F.col("bad_json") & ~_calls_usable(F.col("report.task_data"))).alias("bad_calls"),
    )


def owned(parsed: DataFrame) -> DataFrame:
    """Reports that parse and have an owner (bad-calls reports included)."""
    return parsed.where(~F.col("bad_json") & ~F.col("no_owner"))


def usable(parsed: DataFrame) -> DataFrame:
    """Reports with no flag set: the ones whose calls are used."""
    return parsed.where(~F.col("bad_json") & ~F.col("no_owner") & ~F.col("bad_calls"))


def parse_reports(lines: DataFrame) -> DataFrame:
    """One row per distinct non-blank line with its owner and three flags.

    Copies of a line are removed on these narrow rows, so the raw text is
    never shuffled.
    """
    return (parse_lines(lines)
            .select("batch_file", "line_no", "user_mobile", "bad_json", "no_owner", "bad_calls")
            .dropDuplicates(["batch_file", "line_no"]))


def scan_json_inferred(lines: DataFrame) -> DataFrame:
    """The eight top-level profile fields of every line that is a JSON object.

    Whatever the other flags say, one row per distinct line.  Fields are read
    as text with a declared schema rather than by inference, which would cost
    a full extra pass over the data and type numeric fields differently.
    """
    return (parse_lines(lines)
            .where(~F.col("bad_json"))
            .select("batch_file", "line_no",
                    *[F.col(f"report.{f}").alias(f) for f in PROFILE_FIELDS])
            .dropDuplicates(["batch_file", "line_no"]))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their owner, the reasons and the line itself.

    ``reason`` lists the flags that hold, comma separated.  A bad-calls line is
    listed although its profile is still used.
    """
    reason = F.concat_ws(",",
                         F.when(F.col("bad_json"), F.lit("bad_json")),
                         F.when(F.col("no_owner"), F.lit("no_owner")),
                         F.when(F.col("bad_calls"), F.lit("bad_calls")))
    return (parsed.where(F.col("bad_json") | F.col("no_owner") | F.col("bad_calls"))
            .select("batch_file", "line_no", "user_mobile", reason.alias("reason"),
                    F.col("value").alias("line")))


def profile_columns() -> list[Column]:
    """The seven profile attributes of a parsed report, as output columns."""
    return [F.col(f"report.{f}").alias(f) for f in PROFILE_ATTRS]
