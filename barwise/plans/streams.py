"""Streaming jobs run to completion over the files present, then read back.

Each job reads its input folder as a file stream, keeps its state in a
checkpoint below the shared folder and writes to a table there. A later run
with the same checkpoint picks up only new files; here every call starts a
fresh checkpoint and processes everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.plans.market import SERVED
from barwise.plans.runs import paper_trades
from barwise.session import fresh_path, use_utc
from barwise.sources.tables import read_stream, read_table
from barwise.streaming import advice, candles, strategies, trades


def stream_candles(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candles built live from the tick stream, as the table now stands."""
    use_utc(spark)
    root = fresh_path(spark, "stream-candles")
    q = candles.start_candle_stream(read_stream(spark, folder, "ticks"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return candles.read_candles(spark, f"{root}/table")


def stream_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly drawdown kept up to date from the tick stream, as the table now stands."""
    use_utc(spark)
    root = fresh_path(spark, "stream-drawdown")
    q = candles.start_drawdown_stream(read_stream(spark, folder, "ticks"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return candles.read_drawdown(spark, f"{root}/table")


def stream_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Checksum advice emitted per market and candle as the candle export streams in."""
    use_utc(spark)
    root = fresh_path(spark, "stream-advice")
    q = advice.start_advice_stream(read_stream(spark, folder, "candles"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(advice.OUTPUT).parquet(f"{root}/table")


def stream_advice_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The advice that the stream must end with, computed from the whole candle export at once."""
    return advice.batch_advice(read_table(spark, folder, "candles"))


def stream_strategy_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Advice of the served user strategies on every market's candles as the export streams in."""
    use_utc(spark)
    root = fresh_path(spark, "stream-strategies")
    strategies.start_strategy_stream(read_stream(spark, folder, "candles"), SERVED, f"{root}/table",
                                     f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(strategies.OUTPUT).parquet(f"{root}/table")


def stream_paper_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of the default MACD strategy on hourly candles, kept current from the tick stream."""
    use_utc(spark)
    root = fresh_path(spark, "stream-trades")
    trades.start_trade_stream(read_stream(spark, folder, "ticks"), paper_trades, f"{root}/table",
                              f"{root}/checkpoint").awaitTermination()
    return trades.read_trades(spark, f"{root}/table")
