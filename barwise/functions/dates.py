"""Reading the date bounds users type into backtest requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted bound forms, all UTC: YYYY-MM-DD, YYYY-MM-DDTHH:MM:SS and
# YYYY-MM-DD HH:MM:SS, each optionally followed by Z.
BOUND_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2}))?Z?$"


def parse_bound(c: str | Column) -> Column:
    """The UTC instant a typed bound names, or NULL when it is null or unreadable.

    Impossible calendar dates and times (February 30, second 60) are unreadable.
    """
    s = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
    ok = s.rlike(BOUND_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(s, BOUND_PATTERN, i)

    def num(i: int) -> Column:
        return F.when(part(i) == "", F.lit(0)).otherwise(part(i).cast("int"))

    ts = F.try_make_timestamp(num(1), num(2), num(3), num(4), num(5), num(6), F.lit("UTC"))
    return F.when(ok & (num(6) < 60), ts)


def iso_text(ts: str | Column) -> Column:
    """ISO 8601 text of a UTC instant, to the second: yyyy-MM-ddTHH:mm:ss."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd'T'HH:mm:ss")


def parse_report_time(c: str | Column) -> Column:
    """A report time written as YYYY-MM-DD HH:MM:SS (UTC)."""
    return parse_bound(c)
