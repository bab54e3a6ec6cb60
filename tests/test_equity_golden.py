"""The eight-candle golden case: advice -> trades -> ledger -> equity curve.

One market, 1,000 currency, no asset, no costs, no warm-up. Expected values
follow the definitions of the trading rules (fill at the advising close,
stamped at the next candle).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.operators import equity, monthly, trades

DAYS = [dt.datetime(2024, 1, 28) + dt.timedelta(days=i) for i in range(8)]
CLOSES = [100.0, 100.0, 120.0, 90.0, 80.0, 100.0, 125.0, 100.0]
ADVICE = [None, "long", "hold", "short", "short", "long", "hold", "hold"]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(1, d, c, a) for d, c, a in zip(DAYS, CLOSES, ADVICE)]
    candles = spark.createDataFrame(rows, "run_id long, ts timestamp, close double, advice string")
    w = Window.partitionBy("run_id").orderBy("ts")
    advised = candles.withColumn("next_ts", F.lead("ts").over(w))
    t = trades.advice_to_trades(advised, ["run_id"]).select("run_id", "ts", "action", F.col("close").alias("price"))
    settings = spark.createDataFrame([(1, 0.0, 0.0, "maker", 0.0, 0.0, 1000.0)],
                                     "run_id long, fee_maker double, fee_taker double, fee_using string, "
                                     "slippage double, asset0 double, currency0 double")
    ledger = trades.trade_ledger(t, settings)
    frame = (candles.select("run_id", "ts", "close")
             .join(ledger.select("run_id", "ts", "action", "amount", "balance"), ["run_id", "ts"], "left")
             .withColumn("startPrice", F.lit(100.0)).withColumn("startBalance", F.lit(1000.0)))
    return ledger, frame


def test_ledger(golden):
    ledger, _ = golden
    got = [(r.ts, r.action, r.price, r.amount, r.balance) for r in ledger.orderBy("ts").collect()]
    assert got == [(DAYS[2], "buy", 100.0, 10.0, 1000.0), (DAYS[4], "sell", 90.0, 10.0, 900.0),
                   (DAYS[6], "buy", 100.0, 9.0, 900.0)]


def test_curve(golden):
    _, frame = golden
    curve = equity.equity_curve(frame, ["run_id"], ["ts"], 0.0).orderBy("ts").collect()
    assert [r.profit for r in curve] == pytest.approx([0, 0, 0.2, -0.3, 0, 0, 0.25, -0.25])
    assert [r.currentBalance for r in curve] == pytest.approx([1000, 1000, 1200, 900, 900, 900, 1125, 900])
    assert [r.marketDrawdown for r in curve] == pytest.approx([0, 0, 0, -0.25, -1 / 3, -1 / 6, 0, -0.2])
    assert [r.stratDrawdown for r in curve] == pytest.approx([0, 0, 0, -0.25, -0.25, -0.25, -0.0625, -0.25])
    assert all(str(r.marketDrawdown) != "-0.0" for r in curve)


def test_short_ratio_changes_profit_only(golden):
    _, frame = golden
    curve = equity.equity_curve(frame, ["run_id"], ["ts"], 0.5).orderBy("ts").collect()
    assert [r.profit for r in curve] == pytest.approx([0, 0, 0.1, -0.15, 0.05, -0.1, 0.125, -0.125])
    assert [r.currentBalance for r in curve] == pytest.approx([1000, 1000, 1200, 900, 900, 900, 1125, 900])


def test_costs(spark, golden):
    ledger, _ = golden
    t = ledger.select("run_id", "ts", "action", "price")
    settings = spark.createDataFrame([(1, None, None, None, None, 0.0, 1000.0)],
                                     "run_id long, fee_maker double, fee_taker double, fee_using string, "
                                     "slippage double, asset0 double, currency0 double")
    got = [r.amount if r.action == "buy" else r.balance for r in trades.trade_ledger(t, settings).orderBy("ts").collect()]
    assert got == pytest.approx([9.97, 894.6081, 8.919242757])


def test_monthly(golden):
    _, frame = golden
    curve = equity.equity_curve(frame, ["run_id"], ["ts"], 0.0)
    ends = monthly.monthly_profit(monthly.monthly_endpoints(curve, ["run_id"], ["ts"], ["currentBalance", "close"]))
    got = {r.month.month: (r.marketProfit, r.stratProfit) for r in ends.collect()}
    assert got[1] == pytest.approx((-0.1, -0.1))
    assert got[2] == pytest.approx((0.25, 0.0))


def test_roundtrips(golden):
    ledger, _ = golden
    rts = trades.pair_roundtrips(ledger).collect()
    assert len(rts) == 1
    assert (rts[0].entryAt, rts[0].exitAt) == (DAYS[2], DAYS[4])
    assert rts[0].profit == pytest.approx(-10.0)
    assert rts[0].duration == 2 * 86400
