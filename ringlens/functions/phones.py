"""Predicates on phone numbers and call direction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringlens.schemas import INCOMING, OUTGOING


def is_human_counterpart(other: str = "call_other_number", owner: str = "user_mobile",
                         duration: str = "call_time") -> Column:
    """A call that plausibly links two people.

    The other number starts with the character 1, is exactly 11 characters
    long, differs from the owner, and the call lasted more than 0 seconds.
    There is no digit check, so a masked number passes as one person.
    """
    o = F.col(other)
    return F.coalesce(
        o.startswith("1")
        & (F.char_length(o) == 11)
        & (o != F.col(owner))
        & (F.col(duration) > 0),
        F.lit(False),
    )


def is_digit_mobile(c: str = "call_other_number") -> Column:
    """Exactly 11 ASCII digits, which rules out masked numbers."""
    return F.coalesce(F.col(c).rlike(r"^[0-9]{11}$"), F.lit(False))


def orient_caller(owner: str = "user_mobile", other: str = "call_other_number",
                  kind: str = "call_type_name") -> tuple[Column, Column]:
    """(src, dst) of a call for the graph.

    An outgoing call goes from the owner to the other number; any other type,
    a missing one included, is taken as incoming.
    """
    outgoing = F.coalesce(F.col(kind) == OUTGOING, F.lit(False))
    src = F.when(outgoing, F.col(owner)).otherwise(F.col(other))
    dst = F.when(outgoing, F.col(other)).otherwise(F.col(owner))
    return src, dst


def orient_for_timeline(owner: str = "user_mobile", other: str = "call_other_number",
                        kind: str = "call_type_name") -> tuple[Column, Column]:
    """(phone1, phone2) of a call for a pair timeline.

    Here only an incoming call is flipped; any other type reads owner first.
    """
    incoming = F.coalesce(F.col(kind) == INCOMING, F.lit(False))
    first = F.when(incoming, F.col(other)).otherwise(F.col(owner))
    second = F.when(incoming, F.col(owner)).otherwise(F.col(other))
    return first, second
