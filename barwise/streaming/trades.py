"""Paper trading on the tick stream.

A late print may change an old candle, and with it the advice and every trade after it.
So each batch rebuilds the candles that it touches, trades the markets it touches anew
from their current candles, and replaces their trades as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barwise.sources.tables import MARKET
from barwise.streaming.candles import CANDLE_KEY, CANDLE_SCHEMA, rebuild_touched
from barwise.streaming.changelog import read_batch, read_current, read_series, write_batch, write_series

TRADES = T.StructType([*[CANDLE_SCHEMA[name] for name in CANDLE_KEY], T.StructField("action", T.StringType()),
                       *[T.StructField(name, T.DoubleType()) for name in ("price", "amount", "balance")]])


def start_trade_stream(ticks: DataFrame, trade: Callable[[DataFrame, int], DataFrame], table: str, checkpoint: str,
                       minutes: int = 60, trigger: dict | None = None):
    """Keep the trades below ``table`` up to date; ``trade`` turns candles of that size into trades."""
    candles_path = f"{table}/candles"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(rebuild_touched(batch, batch_id, f"{table}/prints", minutes), candles_path, batch_id)
        touched = read_batch(spark, candles_path, CANDLE_SCHEMA, batch_id).select(*MARKET).distinct()
        current = read_current(spark, candles_path, CANDLE_SCHEMA, CANDLE_KEY).join(touched, MARKET, "left_semi")
        write_series(trade(current, minutes), touched, f"{table}/trades", batch_id)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_trades(spark: SparkSession, table: str) -> DataFrame:
    return read_series(spark, f"{table}/trades", TRADES, MARKET)
