"""Arithmetic and time helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for checksum totals: 14 decimal places hold every stored
# price and volume, and 18 integer digits leave room for long windows.
EXACT = "decimal(32,14)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, or NULL when b is zero or NULL (never an error, never infinity)."""
    return F.try_divide(col(a), col(b))


def no_neg_zero(c: str | Column) -> Column:
    """Turn -0.0 into 0.0 and leave every other value, NULL included, unchanged."""
    return col(c) + F.lit(0.0)


def bucket_start(ts: str | Column, minutes: int | str | Column) -> Column:
    """Epoch-aligned start of the ``minutes``-wide bucket that holds ``ts`` (UTC)."""
    width = F.lit(60 * minutes) if isinstance(minutes, int) else col(minutes).cast("long") * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / width) * width)


def month_end(ts: str | Column) -> Column:
    """Last calendar day (UTC) of the month that holds ``ts``."""
    return F.last_day(F.to_date(col(ts)))


def exact(c: str | Column) -> Column:
    """The stored double as the decimal it prints as, so sums do not depend on order."""
    return col(c).cast(EXACT)


def seconds_between(a: str | Column, b: str | Column) -> Column:
    """Whole seconds from a to b."""
    return F.unix_seconds(col(b)) - F.unix_seconds(col(a))


def epoch_to_timestamp(df, cols: list[str]):
    """Replace epoch-second columns with UTC timestamps."""
    for c in cols:
        df = df.withColumn(c, F.timestamp_seconds(F.col(c).cast("long")))
    return df
