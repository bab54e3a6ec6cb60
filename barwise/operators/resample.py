"""Building OHLCV candles from prints and rolling candles up to larger sizes.

Every measure is an aggregate that Spark combines map-side (partial
aggregation), so the shuffle carries one partial row per bucket and input
partition instead of every print. A hot market is spread over its many
buckets; no key holds a whole market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import bucket_start, safe_div

OHLCV = ["open", "high", "low", "close", "volume", "vwp", "trades"]


def resample_ticks(ticks: DataFrame, minutes: int, keys: list[str], copies: bool = False) -> DataFrame:
    """OHLCV candles with a volume-weighted price from valid prints.

    Prints are ordered by (ts, seq, tick_id): the first gives the open and the
    last the close. Buckets are epoch-aligned and labelled by their start; a
    late print belongs to the bucket of its own ts. Empty buckets are omitted.
    With ``copies`` the prints may hold exact copies, which count once; as they share
    a bucket, the shuffle that builds the candles also brings them together.
    """
    order = F.struct("ts", "seq", "tick_id")
    prints = ticks.select(*keys, "ts", "seq", "tick_id", "price", "size", bucket_start("ts", minutes).alias("bucket"))
    if copies:
        prints = prints.repartition(*keys, "bucket").distinct()
    return (prints
            .groupBy(*keys, "bucket")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("size").alias("volume"),
                 F.sum(F.col("price") * F.col("size")).alias("pv"),
                 F.count(F.lit(1)).alias("trades"))
            .select(*keys, F.col("bucket").alias("ts"), "open", "high", "low", "close", "volume",
                    safe_div("pv", "volume").alias("vwp"), "trades"))


def resample_candles(candles: DataFrame, minutes: int | str | Column, keys: list[str],
                     with_vwp: bool = True) -> DataFrame:
    """Roll candles up to ``minutes``-wide candles (a literal or a per-row column).

    Open is the earliest candle's open and close the latest's close; high and
    low are the extremes, volume and trades the sums. vwp is the
    volume-weighted mean of the candles' vwp over candles with a vwp and
    positive volume, NULL when there are none. Partial buckets are kept.
    """
    weighted = F.col("vwp").isNotNull() & (F.col("volume") > 0)
    aggs = [F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades")]
    if with_vwp:
        aggs += [F.sum(F.when(weighted, F.col("vwp") * F.col("volume"))).alias("pv"),
                 F.sum(F.when(weighted, F.col("volume"))).alias("wv")]
    out = (candles
           .withColumn("bucket", bucket_start("ts", minutes))
           .groupBy(*keys, "bucket")
           .agg(*aggs)
           .withColumnRenamed("bucket", "ts"))
    cols = [*keys, "ts", "open", "high", "low", "close", "volume"]
    if with_vwp:
        return out.select(*cols, safe_div("pv", "wv").alias("vwp"), "trades")
    return out.select(*cols, "trades")


def scan_candles(candles: DataFrame, market: tuple[str, str, str], minutes: int,
                 start=None, end=None) -> DataFrame:
    """One market's candles with ``start <= ts < end`` (either bound may be None),
    resampled to ``minutes``. The market and time filters reach the Parquet
    scan; resampling happens after the filter."""
    from barwise.sources.tables import MARKET
    cond = F.lit(True)
    for name, value in zip(MARKET, market):
        cond = cond & (F.col(name) == F.lit(value))
    if start is not None:
        cond = cond & (F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("ts") < F.to_timestamp(F.lit(end)))
    return resample_candles(candles.where(cond), minutes, MARKET)
