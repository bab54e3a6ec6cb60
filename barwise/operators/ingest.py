"""Validation, de-duplication and upserts of the raw input tables.

Each cleaner returns a pair (clean, quarantine). Rows that share their store id
are exact copies, so validity is decided per row and copies are collapsed
after the filter, which keeps the de-duplication shuffle as small as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.advice import read_responses
from barwise.sources.tables import MARKET

TICK_COLUMNS = ["tick_id", "exchange", "asset", "currency", "ts", "seq", "price", "size", "side",
                "received_at"]
CANDLE_COLUMNS = ["candle_id", "exchange", "asset", "currency", "ts", "open", "high", "low", "close",
                  "volume", "vwp", "trades"]
ADVICE_SERIES = MARKET + ["strategy", "candle_size"]

# Trade sides a print may carry after trimming and lower-casing.
SIDES = ["buy", "sell"]


def _positive(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (x > 0)


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for bad, why in reversed(checks):
        out = F.when(bad, F.lit(why)).otherwise(out)
    return out


def tick_reason() -> Column:
    """Why a print is unusable, or NULL when it is valid."""
    return _first_reason(
        (F.col("price").isNull() | F.isnan("price"), "price missing"),
        (F.col("price") <= 0, "price not positive"),
        (F.col("size").isNull() | F.isnan("size"), "size missing"),
        (F.col("size") <= 0, "size not positive"),
    )


def clean_ticks(raw: DataFrame, by_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid, distinct prints and the quarantined rest (one row per tick_id each).

    Copies share their tick_id and therefore their ts. With ``by_time`` the
    de-duplication shuffle is a range partitioning on ts, so each task holds
    a contiguous stretch of time (a few date folders when written) and the
    copies still meet in one task; otherwise it hashes on tick_id.
    """
    tagged = raw.withColumn("reason", tick_reason())
    side = F.lower(F.trim("side"))
    valid = (tagged.where(F.col("reason").isNull())
             .withColumn("side", F.when(side.isin(SIDES), side))
             .select(*TICK_COLUMNS))
    if by_time:
        clean = valid.repartitionByRange("ts").dropDuplicates(["tick_id", "ts"])
    else:
        clean = valid.dropDuplicates(["tick_id"])
    quarantine = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["tick_id"])
    return clean, quarantine


def candle_reason() -> Column:
    """Why a store candle is unusable, or NULL when it is valid."""
    prices = ["open", "high", "low", "close"]
    missing = F.lit(False)
    for p in prices:
        missing = missing | F.col(p).isNull() | F.isnan(p) | (F.col(p) <= 0)
    return _first_reason(
        (missing, "price missing or not positive"),
        (F.col("low") > F.least("open", "close"), "low above open or close"),
        (F.col("high") < F.greatest("open", "close"), "high below open or close"),
        (F.col("volume").isNull() | F.isnan("volume") | (F.col("volume") < 0), "bad volume"),
        (F.col("trades").isNull() | (F.col("trades") < 0), "bad trade count"),
    )


def clean_candles(raw: DataFrame, by_time: bool = False) -> tuple[DataFrame, DataFrame]:
    """Upsert of the candle export: one valid candle per market and minute.

    Among valid rows of one market and ts the largest candle_id wins, so a
    revision replaces the earlier row whatever the load order. The pick is an
    aggregate, so it is combined map-side before the shuffle.
    """
    tagged = raw.withColumn("reason", candle_reason())
    valid = tagged.where(F.col("reason").isNull())
    if by_time:
        # a range shuffle on ts keeps each task on a stretch of time for the
        # date-partitioned write, and still co-locates every (market, ts)
        valid = valid.repartitionByRange("ts")
    latest = _latest_per_minute(valid)
    quarantine = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["candle_id"])
    return latest, quarantine


def _latest_per_minute(candles: DataFrame) -> DataFrame:
    # Market and ts come from the grouping keys, so filters on them are pushed
    # below the aggregate into the scan.
    values = [c for c in CANDLE_COLUMNS if c not in MARKET and c != "ts"]
    picked = (candles.groupBy(*MARKET, "ts")
              .agg(F.max_by(F.struct(*values), F.col("candle_id")).alias("c")))
    return picked.select(*[F.col(c) if c in MARKET or c == "ts" else F.col(f"c.{c}").alias(c) for c in CANDLE_COLUMNS])


def upsert_candles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a new export to an existing clean table: the larger candle_id wins."""
    both = current.select(*CANDLE_COLUMNS).unionByName(updates.select(*CANDLE_COLUMNS))
    return _latest_per_minute(both)


def clean_advice(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest usable answer per series and candle, and the unusable answers.

    An answer is usable when it reads as exactly long, short or hold. Among
    usable answers for one candle the latest received_at wins, ties to the
    larger signal_id.
    """
    parsed = read_responses(raw)
    usable = parsed.where(F.col("advice").isNotNull())
    keep = ["signal_id", "received_at", "advice", "extras"]
    latest = (usable.groupBy(*ADVICE_SERIES, "ts")
              .agg(F.max_by(F.struct(*keep), F.struct("received_at", "signal_id")).alias("a"))
              .select(*ADVICE_SERIES, "ts", "a.*"))
    quarantine = (parsed.where(F.col("advice").isNull())
                  .withColumn("reason", F.when(F.col("response").isNull(), "no response")
                              .otherwise("not a usable advice"))
                  .drop("advice", "extras")
                  .dropDuplicates(["signal_id"]))
    return latest, quarantine
