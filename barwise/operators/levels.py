"""Candles kept at several sizes, so that a long range is read as few rows.

A backtest on four-hour candles over a year needs no minutes except at the two ends of
the year. Hour and day candles are built once for all ranges; each range then takes the largest that
fit inside it and fit its own candle size, and minutes only at its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.resample import resample_candles
from barwise.sources.tables import MARKET

LEVELS = (1, 60, 1440)  # minutes; each divides the next
CHUNK = 1440  # candles of any level that share a join key: a day of minutes, 60 days of hours
MINUTE = 60_000_000  # microseconds


def candle_levels(minutes: DataFrame) -> DataFrame:
    """Minute candles along with the larger ones built from them; ``level`` is a candle's size in minutes."""
    candles = minutes.select(*MARKET, "ts", "open", "high", "low", "close", "volume", "trades")
    out = candles.withColumn("level", F.lit(LEVELS[0]))
    for level in LEVELS[1:]:
        candles = resample_candles(candles, level, MARKET, with_vwp=False)
        out = out.unionByName(candles.withColumn("level", F.lit(level)))
    return out


def pieces(start: Column, end: Column, size: Column) -> Column:
    """The range from ``start`` up to ``end`` (microseconds) as an array of (level, since, until), some of them empty.

    The pieces do not overlap. A level is used only if it divides ``size``, so that no candle
    of that level reaches over the edge of a candle of the wanted size.
    """
    found = []
    for finer, level in zip(LEVELS, LEVELS[1:]):
        width = level * MINUTE
        low, high = start + F.pmod(-start, F.lit(width)), end - F.pmod(end, F.lit(width))
        fits = (size % level == 0) & (low < high)
        low, high = F.when(fits, low).otherwise(end), F.when(fits, high).otherwise(end)
        found += [(finer, start, low), (finer, high, end)]
        start, end = low, high
    found.append((LEVELS[-1], start, end))
    return F.array(*[F.struct(F.lit(level).alias("level"), low.alias("since"), high.alias("until")) for level, low, high in found])


def _chunk(at: Column) -> Column:
    width = F.col("level") * F.lit(CHUNK * MINUTE)
    return ((at - F.pmod(at, width)) / width).cast("long")


def candles_in_ranges(levels: DataFrame, ranges: DataFrame, key: str) -> DataFrame:
    """Candles of each range (key, market, candle_size, date_start, date_end) at its own size.

    ``levels`` comes from candle_levels. Ranges are clipped to the days their market has, and
    meet the candles on (market, level, chunk of time), so neither a busy market nor a
    long range lands in one task. Empty and inverted ranges give no rows.
    """
    day = F.unix_micros("ts")
    stored = (levels.where(F.col("level") == LEVELS[-1]).groupBy(*MARKET)
              .agg(F.min(day).alias("first"), (F.max(day) + LEVELS[-1] * MINUTE).alias("last")))
    start = F.greatest(F.unix_micros("date_start"), F.col("first"))
    end = F.least(F.unix_micros("date_end"), F.col("last"))
    wanted = (ranges.join(stored, MARKET).withColumns({"start": start, "end": end}).where("start < end")
              .select(key, *MARKET, "candle_size", F.inline(pieces(F.col("start"), F.col("end"), F.col("candle_size"))))
              .where("since < until")
              .withColumn("chunk", F.explode(F.sequence(_chunk(F.col("since")), _chunk(F.col("until") - 1)))))
    inside = (levels.withColumns({"at": F.unix_micros("ts"), "chunk": _chunk(F.unix_micros("ts"))})
              .join(wanted, [*MARKET, "level", "chunk"]).where("at >= since and at < until"))
    return resample_candles(inside, "candle_size", [key], with_vwp=False)
