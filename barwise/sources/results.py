"""Backtest result documents: one JSON body per answered run.

A body is parsed once with a declared schema and split into candles, strategy
updates, trades, round trips and the report. Numbers are read as text and
cast afterwards, so one odd value cannot void a whole document, while a body
that is not JSON, or lacks a ``stratCandles`` array, goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import safe_div, seconds_between
from barwise.functions.dates import parse_report_time
from barwise.functions.json import json_object
from barwise.sources.tables import MARKET

_S = T.StringType()

# Report fields a result document carries, with the type each becomes.
REPORT_FIELDS = [
    ("startTime", "timestamp"), ("endTime", "timestamp"), ("timespan", "string"),
    ("market", "double"), ("balance", "double"), ("profit", "double"), ("relativeProfit", "double"),
    ("yearlyProfit", "double"), ("relativeYearlyProfit", "double"), ("startPrice", "double"),
    ("endPrice", "double"), ("trades", "bigint"), ("startBalance", "double"), ("exposure", "double"),
    ("sharpe", "double"), ("downside", "double"), ("alpha", "double"),
]


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S, True) for n in names])


BODY = T.StructType([
    T.StructField("stratCandles", T.ArrayType(_struct("start", "open", "high", "low", "close")), True),
    T.StructField("stratUpdates", T.ArrayType(T.StructType([
        T.StructField("date", _S, True),
        T.StructField("indicators", T.MapType(_S, T.VariantType(), True), True)])), True),
    T.StructField("trades", T.ArrayType(_struct("date", "action", "price", "amount", "balance")), True),
    T.StructField("roundtrips", T.ArrayType(_struct("entryAt", "exitAt", "entryBalance", "exitBalance")), True),
    T.StructField("performanceReport", _struct(*[n for n, _ in REPORT_FIELDS]), True),
])

KEY = ["result_id"]


def _num(c: str, kind: str = "double"):
    return F.col(c).try_cast(kind)


def _epoch(c: str):
    return F.timestamp_seconds(F.col(c).try_cast("double").cast("long"))


def _document(body: Column) -> Column:
    """The sections of a result body; one that is missing or of the wrong type is NULL."""
    sections = [F.try_variant_get(body, f"$.{field.name}", field.dataType.simpleString()).alias(field.name)
                for field in BODY.fields]
    return F.struct(*sections)


def parse_documents(results: DataFrame) -> DataFrame:
    """Each distinct result with its parsed ``doc`` and the ``reason`` to reject it, NULL for a valid one.

    A valid document is one JSON object with a ``stratCandles`` array. Exact repeated
    rows count once.
    """
    parsed = results.dropDuplicates(["result_id"]).withColumn("_body", json_object("body"))
    reason = (F.when(F.col("_body").isNull(), "not a JSON object")
              .when(F.col("doc.stratCandles").isNull(), "no stratCandles array"))
    return parsed.withColumn("doc", _document(F.col("_body"))).withColumn("reason", reason).drop("_body")


def result_candles(docs: DataFrame) -> DataFrame:
    """result_id, ts, open, high, low, close: one row per stored candle of a document."""
    return (docs.select(*KEY, F.inline("doc.stratCandles"))
            .select(*KEY, _epoch("start").alias("ts"), _num("open").alias("open"), _num("high").alias("high"),
                    _num("low").alias("low"), _num("close").alias("close")))


def result_updates(docs: DataFrame) -> DataFrame:
    """result_id, update_pos, ts, indicators (map of name to JSON value)."""
    return (docs.select(*KEY, F.posexplode("doc.stratUpdates").alias("update_pos", "u"))
            .select(*KEY, "update_pos", _epoch("u.date").alias("ts"), F.col("u.indicators").alias("indicators")))


def result_trades(docs: DataFrame) -> DataFrame:
    """result_id, trade_pos (0-based array position), ts, action, price, amount, balance."""
    return (docs.select(*KEY, F.posexplode("doc.trades").alias("trade_pos", "t"))
            .select(*KEY, F.col("trade_pos").cast("int").alias("trade_pos"), _epoch("t.date").alias("ts"),
                    F.col("t.action").alias("action"), _num("t.price").alias("price"),
                    _num("t.amount").alias("amount"), _num("t.balance").alias("balance")))


def result_roundtrips(docs: DataFrame) -> DataFrame:
    """Round trips with duration in seconds and percent profit."""
    out = (docs.select(*KEY, F.inline("doc.roundtrips"))
           .select(*KEY, _epoch("entryAt").alias("entryAt"), _epoch("exitAt").alias("exitAt"),
                   _num("entryBalance").alias("entryBalance"), _num("exitBalance").alias("exitBalance")))
    return (out.withColumn("duration", seconds_between("entryAt", "exitAt"))
               .withColumn("profit", F.lit(100.0) * (safe_div("exitBalance", "entryBalance") - F.lit(1.0))))


def result_reports(docs: DataFrame) -> DataFrame:
    """One report row per document as the document states it, times parsed,
    timespan recomputed in seconds, and startPrice replaced by the close of
    the earliest candle."""
    cols = []
    for name, kind in REPORT_FIELDS:
        src = f"doc.performanceReport.{name}"
        if kind == "timestamp":
            cols.append(parse_report_time(F.col(src)).alias(name))
        elif name == "timespan":
            continue
        else:
            cols.append(F.col(src).try_cast(kind).alias(name))
    first_close = F.expr("aggregate(doc.stratCandles, cast(null as struct<t:double,c:double>), "
                         "(acc, x) -> case when acc is null or try_cast(x.start as double) < acc.t "
                         "then struct(try_cast(x.start as double) as t, try_cast(x.close as double) as c) "
                         "else acc end)")
    out = docs.select("result_id", "run_id", *MARKET, "candle_size", *cols, first_close.alias("fc"))
    out = out.withColumn("timespan", seconds_between("startTime", "endTime")).withColumn("startPrice", F.col("fc.c"))
    order = ["result_id", "run_id", *MARKET, "candle_size", "startTime", "endTime", "timespan", "market",
             "balance", "profit", "relativeProfit", "yearlyProfit", "relativeYearlyProfit", "startPrice",
             "endPrice", "trades", "startBalance", "exposure", "sharpe", "downside", "alpha"]
    return out.select(*order)
