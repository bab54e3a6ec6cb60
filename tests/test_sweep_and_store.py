"""Laws of the MACD sweep, trade costs, the completed store and catalog-bound scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from barwise.operators import reports, trades
from barwise.plans import market, runs
from barwise.sources.tables import MARKET
from tests.conftest import data_root


def test_costs_by_hand(spark):
    settings = spark.createDataFrame(
        [(1, 1.0, 3.0, "taker", 1.0, 0.0, 100.0), (2, None, None, None, None, None, None)],
        "run_id long, fee_maker double, fee_taker double, fee_using string, slippage double, asset0 double, currency0 double")
    signals = spark.createDataFrame([(1, 1, "buy", 10.0), (1, 2, "sell", 20.0), (1, 3, "buy", 5.0)],
                                    "run_id long, ts int, action string, price double")
    ledger = trades.trade_ledger(signals, settings)
    got = {r.run_id: r for r in trades.trade_costs(ledger, settings).collect()}
    held = 100 * 0.96 / 10
    traded = 100 + held * 20 + held * 20 * 0.96
    assert got[1].trades == 3 and got[1].fees == pytest.approx(0.03 * traded) and got[1].slippage == pytest.approx(0.01 * traded)
    assert (got[2].trades, got[2].fees, got[2].slippage) == (0, 0, 0)


def test_costs_cover_reported_runs(spark):
    folder = os.path.join(data_root(), "sf0.1")
    costs = {r.run_id: r.trades for r in runs.run_trade_costs(spark, folder).collect()}
    assert costs == {r.run_id: r.trades for r in runs.run_report(spark, folder).collect()}


def test_sweep_has_one_market_return_per_market(spark, sf_dir):
    rows = runs.macd_sweep(spark, sf_dir)
    per = rows.groupBy(*MARKET).agg(F.count("*").alias("n"), F.count_distinct("market").alias("returns"),
                                    F.max("maxDrawdown").alias("top")).collect()
    assert per and all(r.n == 9 and r.returns == 1 and r.top <= 0 for r in per)


def test_completed_store_keeps_the_store(spark, sf_dir):
    done = market.backfill_candles(spark, sf_dir)
    store = market.clean_candles(spark, sf_dir).drop("candle_id")
    kept = done.where("source = 'store'").drop("source")
    assert kept.exceptAll(store).count() == 0 and kept.count() == store.count()
    assert done.count() == done.select(*MARKET, "ts").distinct().count()
    built = market.candles_from_prints(spark, sf_dir, 1).select(*MARKET, "ts")
    assert done.where("source = 'ticks'").count() == built.join(store, [*MARKET, "ts"], "left_anti").count()


def test_downside_leaves_out_round_trips_without_profit(spark):
    trips = spark.createDataFrame([(1, 0, 60, 100.0, 90.0), (1, 60, 120, 0.0, 5.0), (1, 120, 180, 100.0, 110.0)],
                                  "run_id long, a int, b int, entryBalance double, exitBalance double")
    trips = trips.withColumns({"entryAt": F.timestamp_seconds("a"), "exitAt": F.timestamp_seconds("b")})
    report = spark.createDataFrame([(1, 180, 5.0, 1.0)], "run_id long, timespan long, relativeYearlyProfit double, risk_free double")
    got = reports.risk_metrics(trips, report, ["run_id"]).first()
    assert got.roundtrips == 3 and got.exposure == 1
    assert got.downside == pytest.approx(-(100 / 2) ** 0.5)
