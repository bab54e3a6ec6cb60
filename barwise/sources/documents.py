"""JSON documents a candle store answers with: catalog listings and candle arrays.

Both are read with declared schemas; epoch seconds become UTC timestamps.
A catalog document lists datasets, each a market with the stretches of
candles stored for it; a candle document is an array of candles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources.tables import RANGE

CATALOG_DOCUMENT = T.StructType([T.StructField("datasets", T.ArrayType(T.StructType([
    T.StructField("exchange", T.StringType()), T.StructField("asset", T.StringType()),
    T.StructField("currency", T.StringType()), T.StructField("ranges", T.ArrayType(RANGE))])))])

CANDLE = T.StructType([T.StructField(n, t) for n, t in [
    ("start", T.LongType()), ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.DoubleType()), ("vwp", T.DoubleType()), ("trades", T.LongType())]])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_catalog_documents(docs: DataFrame, body: str | Column = "body") -> DataFrame:
    """One row per listed dataset: market fields and its ranges (epoch seconds)."""
    parsed = docs.withColumn("_doc", F.from_json(_col(body), CATALOG_DOCUMENT))
    keep = [c for c in docs.columns if c != body]
    return parsed.select(*keep, F.inline("_doc.datasets"))


def read_candle_documents(docs: DataFrame, body: str | Column = "body") -> DataFrame:
    """One row per candle of each document; ``start`` becomes the UTC timestamp ``ts``."""
    parsed = docs.withColumn("_doc", F.from_json(_col(body), T.ArrayType(CANDLE)))
    keep = [c for c in docs.columns if c != body]
    out = parsed.select(*keep, F.inline("_doc"))
    return out.withColumn("ts", F.timestamp_seconds("start")).drop("start")
