"""Series cut into small blocks give the same as in one piece."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwise.operators import equity, indicators
from barwise.operators.blocks import time_block
from barwise.plans import imported, market
from barwise.sources.tables import MARKET
from tests.frames import diff_rows, rows_of


def _same(got, want):
    assert not diff_rows(rows_of(got.select(*want.columns).toPandas()), rows_of(want.toPandas()))


@pytest.fixture(scope="module")
def closes(spark, sf_dir):
    return market.resample_ticks(spark, sf_dir).select(*MARKET, "ts", "close").cache()


def test_drawdown(closes):
    blocks = closes.withColumn("block", time_block("ts", 3))
    assert blocks.select("block").distinct().count() > 20
    _same(equity.market_drawdown(blocks, MARKET, "block"), equity.market_drawdown(closes, MARKET))


def test_macd(closes):
    series = closes.select(F.xxhash64(*MARKET).alias("run_id"), "ts", "close", F.lit(10.0).alias("span_short"),
                           F.lit(21.0).alias("span_long"), F.lit(9.0).alias("span_signal"))
    _same(indicators.macd(series.withColumn("part", time_block("ts", 2)), "part"), indicators.macd(series))


def test_equity_curve(spark, sf_dir):
    """Blocks of one hour hold a few candles each; trades and their peaks reach across them."""
    frame = imported.ImportedResults(spark, sf_dir).framed().cache()
    blocks = frame.withColumn("block", F.floor(F.unix_seconds("ts") / 3600))
    order = ["ts", "trade_pos"]
    _same(equity.equity_curve(blocks, ["result_id"], order, 0.3, "block"), equity.equity_curve(frame, ["result_id"], order, 0.3))
