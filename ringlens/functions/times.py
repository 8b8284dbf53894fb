"""Clock times of calls as numbers: no time zone is involved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400

_CLOCK = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_clock_time(c: str) -> Column:
    """True for a real date and time in the form ``yyyy-MM-dd HH:mm:ss``."""
    return F.col(c).rlike(_CLOCK) & _date(c).isNotNull()


def clock_seconds(c: str) -> Column:
    """Seconds from 1970-01-01 00:00:00 on the same clock to a text that ``is_clock_time``."""
    def part(start: int) -> Column:
        return F.substring(c, start, 2).try_cast("bigint")

    days = F.datediff(_date(c), F.lit("1970-01-01").cast("date"))
    return days.cast("bigint") * DAY + part(12) * 3600 + part(15) * 60 + part(18)


def _date(c: str) -> Column:
    return F.substring(c, 1, 10).try_cast("date")
