"""Live one-minute candles and hourly drawdown from the tick stream.

A print may arrive any time after its trade, so no candle is ever final. Each
micro-batch therefore adds its valid prints to a table laid out by trade date and
rebuilds the candles they fall into from all their stored prints. Nothing is
dropped for lateness, and the stream keeps no state besides that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import bucket_start
from barwise.operators.equity import market_drawdown
from barwise.operators.ingest import tick_reason
from barwise.operators.resample import resample_ticks
from barwise.sources.tables import MARKET, TICKS
from barwise.streaming.changelog import read_batch, read_current, write_batch

CANDLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("exchange", T.StringType()), ("asset", T.StringType()), ("currency", T.StringType()), ("ts", T.TimestampType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()), ("close", T.DoubleType()),
    ("volume", T.DoubleType()), ("vwp", T.DoubleType()), ("trades", T.LongType())]])
CANDLE_KEY = [*MARKET, "ts"]

CLOSE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("exchange", T.StringType()), ("asset", T.StringType()), ("currency", T.StringType()), ("ts", T.TimestampType()),
    ("close", T.DoubleType())]])
DRAWDOWN_SCHEMA = T.StructType([*CLOSE_SCHEMA.fields, *[T.StructField(n, T.DoubleType())
                                                        for n in ("marketP", "marketMax", "marketDrawdown")]])


PRINT_FIELDS = [*MARKET, "ts", "seq", "tick_id", "price", "size"]
PRINTS = T.StructType([*[TICKS[f] for f in PRINT_FIELDS], T.StructField("trade_date", T.DateType()),
                       T.StructField("batch_id", T.LongType())])


def rebuild_touched(batch: DataFrame, batch_id: int, prints_path: str, minutes: int) -> DataFrame:
    """Store a batch of prints and return the candles that it changes, rebuilt from all stored prints.

    A replayed batch replaces the files it wrote before. Only the dates that the batch
    touches are read back.
    """
    spark = batch.sparkSession
    (batch.where(tick_reason().isNull()).select(*PRINT_FIELDS)
     .withColumn("trade_date", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date", "batch_id").parquet(prints_path))
    stored = spark.read.schema(PRINTS).parquet(prints_path).withColumn("bucket", bucket_start("ts", minutes))
    new = stored.where(F.col("batch_id") == batch_id)
    dates = [r.trade_date for r in new.select("trade_date").distinct().collect()]
    touched = new.select(*MARKET, "bucket").distinct()
    prints = stored.where(F.col("trade_date").isin(dates)).join(touched, [*MARKET, "bucket"], "left_semi")
    return resample_ticks(prints.select(*PRINT_FIELDS), minutes, MARKET, copies=True)


def start_candle_stream(ticks: DataFrame, table: str, checkpoint: str, minutes: int = 1, trigger: dict | None = None):
    """Start the stream that keeps the candles below ``table`` up to date."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(rebuild_touched(batch, batch_id, f"{table}/prints", minutes), f"{table}/candles", batch_id)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_candles(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, f"{table}/candles", CANDLE_SCHEMA, CANDLE_KEY)


def start_drawdown_stream(ticks: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Keep hourly closes and each market's drawdown up to date.

    Each batch upserts the hourly closes it changed, then recomputes the
    drawdown of the markets it touched from their current closes, so a late
    print that changes an old hour also refreshes every later hour's peak.
    """
    closes_path, drawdown_path = f"{table}/closes", f"{table}/drawdown"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = rebuild_touched(batch, batch_id, f"{table}/prints", 60).select(*MARKET, "ts", "close")
        write_batch(changed, closes_path, batch_id)
        touched = read_batch(spark, closes_path, CLOSE_SCHEMA, batch_id).select(*MARKET).distinct()
        closes = read_current(spark, closes_path, CLOSE_SCHEMA, CANDLE_KEY).join(touched, MARKET, "left_semi")
        dd = market_drawdown(closes, MARKET).select(*[f.name for f in DRAWDOWN_SCHEMA.fields])
        write_batch(dd, drawdown_path, batch_id)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_drawdown(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, f"{table}/drawdown", DRAWDOWN_SCHEMA, CANDLE_KEY)
