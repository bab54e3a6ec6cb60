"""Jobs over backtest requests and live advice on small hand-computed tables."""

from __future__ import annotations

import random
from decimal import ROUND_CEILING, Decimal

import pytest
from pyspark.sql import functions as F

from barwise.plans import market, runs
from barwise.sources.tables import MARKET as MARKET_COLUMNS
from tests.small_tables import MARKET, START, at, write_tables

MINUTE = 60


def _candle(minute: int, close: float, volume: float = 0.0, **more) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close"], close)
    return {"candle_id": minute, "ts": at(minute * MINUTE), "volume": volume, "trades": 0, **prices, **MARKET, **more}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Four minutes whose totals say long, short, hold, hold to a strategy with a window of one."""
    run = {"created_at": at(0), "candle_size": 1, "params": "{}", "history": 0, "strategy": "one", "fee_maker": 0.0,
           "slippage": 0.0, "asset0": 0.0, "currency0": 100.0, **MARKET}
    whole = {"date_start": "2024-01-01", "date_end": "2024-01-02"}
    return write_tables(
        spark, tmp_path_factory.mktemp("runs"),
        runs=[{**run, **whole, "run_id": 1}, {**run, "run_id": 2, "strategy": "two"},
              {**run, "run_id": 3, "date_start": "yesterday", "date_end": "2024-01-02", "strategy": "ONE"},
              {**run, "run_id": 4, "date_start": "2024-01-03", "date_end": "2024-01-02", "params": "{", "slippage": 100.0},
              {**run, "run_id": 5, "asset": "unknown", "fee_using": "both"}],
        datasets=[{"dataset_id": 1, "scanned_at": at(0), "ranges": [(START + MINUTE, START + 3 * MINUTE), (START, START + 9999)], **MARKET}],
        strategies=[{"name": name, "kind": "checksum", "window_size": n, "protocol_version": 1, "params": "{}", "registered_at": at(0)}
                    for name, n in (("one", 1), ("two", 2))],
        candles=[_candle(0, 10.0), _candle(1, 20.0), _candle(2, 30.0, 3.0), _candle(3, 30.0, 6.0)])


def test_validation_names_every_fault(spark, folder):
    flags = ["bad_bounds", "inverted", "unknown_strategy", "bad_params", "unmatched", "bad_costs"]
    got = {r.run_id: {f for f in flags if r[f]} for r in runs.validate_runs(spark, folder).collect()}
    assert got == {1: set(), 2: set(), 3: {"bad_bounds", "unknown_strategy"}, 4: {"inverted", "bad_params", "bad_costs"},
                   5: {"unmatched", "bad_costs"}}
    assert {r.run_id for r in runs.validate_runs(spark, folder).where("valid").collect()} == {1, 2}


def test_backtest_by_hand(spark, folder):
    """Buys at 10 and sells at 20, each stamped a minute later, without costs."""
    got = {r.run_id: r for r in runs.backtest_runs(spark, folder).collect()}
    one = got[1]
    assert (one.startPrice, one.endPrice, one.startBalance, one.balance, one.trades, one.roundtrips) == (10, 30, 100, 200, 2, 1)
    assert [one.profit, one.market, one.relativeAlpha, one.exposure] == pytest.approx([100, 200, -100, 0.25])
    assert (one.strategy, one.candle_size, one.timespan, one.sharpe) == ("one", 1, 4 * MINUTE, None)


def test_windows_are_full_and_in_order(spark, folder):
    rows = runs.trailing_windows(spark, folder).orderBy("run_id", "ts").collect()
    closes = [(r.run_id, [c.close for c in r.window]) for r in rows]
    assert closes == [(1, [10]), (1, [20]), (1, [30]), (1, [30]), (2, [20, 30])]


def test_scan_takes_the_first_listed_range(spark, folder):
    got = market.scan_candles(spark, folder).collect()
    assert [(r.open, r.high, r.low, r.close, r.volume) for r in got] == [(20, 30, 20, 30, 3)]
    assert got[0].ts.timestamp() == START


def test_latency_percentiles(spark, tmp_path):
    log = [{"signal_id": i, "strategy": "s", "candle_size": 5, "ts": at(0), "received_at": at(300 + i), **MARKET} for i in range(1, 1001)]
    got = market.advice_latency_percentiles(spark, write_tables(spark, tmp_path, advice_log=log + log[:50])).collect()
    assert [(r.n, r.max_latency) for r in got] == [(1000, 1000)]
    assert all(abs(value - exact) <= 10 for value, exact in zip((got[0].p50, got[0].p90, got[0].p99), (500, 900, 990)))


def test_audit_rebuilds_the_strategy_window(spark):
    """Each verdict against decimal sums over candles built in plain Python."""
    draw = random.Random(4)
    ticks = [(i, *MARKET.values(), START + draw.randrange(3600), i, round(draw.uniform(1, 9), 3), round(draw.uniform(0.1, 2), 2))
             for i in range(400)]
    schema = "tick_id long, exchange string, asset string, currency string, s long, seq long, price double, size double"
    prints = spark.createDataFrame(ticks + ticks[:30], schema).withColumn("ts", F.timestamp_seconds("s")).drop("s")
    log = [(size * 100 + i, *MARKET.values(), name, size, START + i * size * 60, "long")
           for size in (5, 15) for i in range(60 // size + 1) for name in ("one", "three", "other")]
    advice = spark.createDataFrame(log, "signal_id long, exchange string, asset string, currency string, strategy string, candle_size int, s long, advice string")
    registry = spark.createDataFrame([("one", 1), ("three", 3)], "strategy string, window_size int")
    got = market.audit_advice(advice.withColumn("ts", F.timestamp_seconds("s")), registry, prints).collect()
    exact = lambda x: Decimal(repr(x))
    want = {}
    for size in (5, 15):
        totals = []
        for start in range(START, START + 3600, size * 60):
            inside = sorted((t[4], t[5], t[0], t[6], t[7]) for t in ticks if start <= t[4] < start + size * 60)
            prices = [exact(t[3]) for t in inside]
            totals.append(prices[0] + max(prices) + min(prices) + prices[-1] + sum(exact(t[4]) for t in inside) + len(inside))
        for name, n in (("one", 1), ("three", 3)):
            for i in range(60 // size + 1):
                full = n - 1 <= i < len(totals)
                word = ["hold", "long", "short"][int(sum(totals[i + 1 - n:i + 1]).to_integral_value(ROUND_CEILING)) % 3] if full else None
                want[name, size, START + i * size * 60] = (word, "match" if word == "long" else "mismatch" if word else "unchecked")
    assert {(r.strategy, r.candle_size, r.ts.timestamp()): (r.expected, r.verdict) for r in got} == want
    assert {verdict for _, verdict in want.values()} == {"match", "mismatch", "unchecked"}


def test_settings_are_chosen_by_the_month_before(spark):
    rows = [("a", 5, 21, "2024-01-31", 0.1, 0.0), ("a", 5, 30, "2024-01-31", 0.1 + 1e-12, 0.0), ("a", 10, 21, "2024-01-31", None, 0.0),
            ("a", 5, 21, "2024-02-29", -0.5, 0.3), ("a", 5, 30, "2024-02-29", 0.9, 0.3), ("a", 10, 21, "2024-02-29", 0.2, 0.3),
            ("a", 5, 30, "2024-04-30", 0.7, 0.1), ("b", 5, 21, "2024-01-31", None, 0.0), ("b", 5, 21, "2024-02-29", 1.0, 0.0)]
    returns = spark.createDataFrame(rows, "series string, short int, long int, month string, stratProfit double, marketProfit double")
    returns = returns.withColumn("month", F.to_date("month"))
    got = runs.choose_settings(returns, ["series"]).collect()
    assert [(r.series, str(r.month), r.short, r.long, r.trainProfit, r.stratProfit, r.marketProfit) for r in got] == [
        ("a", "2024-02-29", 5, 21, 0.1, -0.5, 0.3)]
    later = returns.where("month < '2024-02-01'").union(returns.where("month > '2024-02-01'").withColumn("stratProfit", F.lit(0.0)))
    assert runs.choose_settings(later, ["series"]).first().short == 5  # a month never changes its own choice


def test_portfolio_averages_started_and_waiting_markets(spark):
    rows = [("a", 1, 1.0, 1.0), ("a", 2, 1.4, 0.8), ("b", 2, 1.0, 1.0), ("a", 4, 1.2, 0.6), ("b", 5, 0.5, 1.2)]
    got = runs.portfolio_curve(spark.createDataFrame(rows, "run string, ts int, marketP double, stratP double"), ["run"])
    values = [(r.ts, r.markets, *(round(r[c], 9) for c in ("marketP", "stratP", "marketMax", "marketDrawdown"))) for r in got.orderBy("ts").collect()]
    assert values == [(1, 1, 1, 1, 1, 0), (2, 2, 1.2, 0.9, 1.2, 0), (4, 2, 1.1, 0.8, 1.2, round(1.1 / 1.2 - 1, 9)),
                      (5, 2, 0.85, 0.9, 1.2, round(0.85 / 1.2 - 1, 9))]


def test_single_market_portfolio_is_its_own_curve(spark, sf_dir):
    one = market.resample_ticks(spark, sf_dir).where("exchange = 'northgate' and asset = 'QRX' and currency = 'USD'")
    curve = runs.Sweep(one, market.HOUR, [runs.DEFAULT_PAIR]).curve
    both = runs.portfolio_curve(curve, ["run_id"]).withColumnRenamed("stratP", "mean").join(curve.select("ts", "stratP"), "ts")
    assert both.where("abs(mean - stratP) > 1e-9").isEmpty() and both.count() == curve.count() > 500
    assert MARKET_COLUMNS == list(MARKET)
