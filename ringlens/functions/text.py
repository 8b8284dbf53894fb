"""Text predicates and conversions as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's UNICODE_CHARACTER_CLASS makes \S mean "not Unicode White_Space", so
# tabs, CR, no-break and ideographic spaces all count as blank.
_NON_BLANK = r"(?U)\S"

# An integer as the reports and exports write it: optional minus, ASCII digits.
# \z is the very end of the text; $ would also match before a last line end.
_INTEGER = r"\A-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c) -> Column:
    """True when the text holds at least one non-white-space character."""
    return _col(c).rlike(_NON_BLANK)


def is_integer_text(c) -> Column:
    """True when the text is an integer that fits in 64 bits; NULL input is False."""
    c = _col(c)
    return F.coalesce(c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull(), F.lit(False))


def integer_or_null(c) -> Column:
    """The 64-bit integer the text spells, or NULL when it is anything else."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def starts_with_char(c, prefix: str) -> Column:
    """Exact-text prefix test on characters, NULL-safe (NULL gives False)."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))
