"""Jobs over imported results on one hand-computed backtest of four hourly candles."""

from __future__ import annotations

import re
import statistics

import pytest
from pyspark.sql import functions as F

from barwise.plans import imported
from barwise.session import fresh_path
from tests.small_tables import MARKET, at, result, write_tables

HOUR = 3600


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    one = result(
        1, closes=[10, 12, 9, 15],
        updates=[(0, {"macd": 1.5, "Extra": 3}), (1, {"macd": None, "MACD": 4}), (3, {"hist": 1}), (3, {"hist": 2, "signal": 5}), (0.5, {"macd": 9})],
        trades=[(1, "buy", 12, 8, 96), (3, "sell", 15, 8, 118)], roundtrips=[(1, 3, 96, 118), (0, 1, 100, 90)])
    others = [result(i, closes=[5, 5], relativeProfit=p) for i, p in ((2, 5), (3, 9), (4, 9), (5, None), (6, 1))]
    runs = [{"run_id": 10, "strategy": "mine", "risk_free": 5.0}, {"run_id": 30, "strategy": "third", "params": "{}"}]
    return write_tables(spark, tmp_path_factory.mktemp("imported"), backtest_results=[one, *others], runs=runs)


def _rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.where("result_id = 1").orderBy("ts").collect()]


def test_indicators(spark, folder):
    flat = imported.flatten_indicators(spark, folder).collect()
    named = {(r.ts.timestamp() - at(0).timestamp(), r.name, r.value) for r in flat}
    assert (0, "ind_macd", 1.5) in named and (HOUR, "ind_macd", None) in named and (HOUR / 2, "ind_macd", 9) in named
    assert len(flat) == 8
    maps = [r.indicators for r in imported.join_indicators(spark, folder).where("result_id = 1").orderBy("ts").collect()]
    assert maps == [{"ind_macd": 1.5, "ind_Extra": 3}, {"ind_macd": None, "ind_MACD": 4}, None, {"ind_hist": 2, "ind_signal": 5}]


@pytest.mark.parametrize("job", ["join_indicators", "joint_indicators", "join_trades", "join_roundtrip_balances"])
def test_events_are_never_broadcast(spark, folder, job):
    """However small the documents look, what they unpack to is merged with the candles."""
    plan = getattr(imported, job)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[result_id#\d+L, ts#", plan)
    assert not re.search(r"BroadcastHashJoin \[result_id#\d+L, ts#", plan)


def test_joint_indicators_repeat_rows_but_not_profit(spark, folder):
    joint = imported.joint_indicators(spark, folder)
    got = _rows(joint.orderBy("ts", "ind_hist"), "close", "ind_macd", "ind_signal", "ind_hist", "ind_ema_short", "ind_other")
    assert got[:3] == [(10, 1.5, None, None, None, {"ind_Extra": 3}), (12, None, None, None, None, {"ind_MACD": 4}),
                       (9, None, None, None, None, None)]
    assert sorted(got[3:], key=str) == [(15, None, 5, 2, None, None), (15, None, None, 1, None, None)]
    # With a second update on a candle that earns something, its profit counts once.
    twice = result(1, closes=[10, 12, 15], updates=[(2, {"macd": 1}), (2, {"macd": 2})], trades=[(1, "buy", 12, 8, 96)])
    again = write_tables(spark, fresh_path(spark, "twice"), backtest_results=[twice])
    profits = {r.ind_macd: r.profit for r in imported.joint_indicators(spark, again).collect()}
    assert profits[1] == pytest.approx(0.3) and profits[2] == 0


def test_markers_and_charts(spark, folder):
    markers = _rows(imported.trade_markers(spark, folder), "trade_pos", "action", "close", "stratP")
    assert markers == [(0, "buy", 12, 0.96), (1, "sell", 15, 1.18)]
    chart = {(r.panel, r.series, r.ts.replace(tzinfo=None)): r.value for r in imported.chart_series(spark, folder).where("result_id = 1").collect()}
    assert len(chart) == 5 * 4 + 2
    times = [at(i * HOUR).replace(tzinfo=None) for i in range(4)]
    assert [chart["price", "close", t] for t in times] == [10, 12, 9, 15]
    assert [chart["relative", "stratP", t] for t in times] == pytest.approx([1, 0.96, 0.72, 1.18])
    assert [chart["drawdown", "marketDrawdown", t] for t in times] == pytest.approx([0, 0, -0.25, 0])
    monthly = {series: value for (panel, series, ts), value in chart.items() if panel == "monthly" and ts.day == 31}
    assert monthly == pytest.approx({"marketProfit": 0.5, "stratProfit": 0.18})


def test_reports_and_risk(spark, folder):
    got = imported.performance_report(spark, folder).where("result_id = 1").first()
    yearly = 18 / (4 * HOUR / 86400 / 365.2425)
    assert (got.timespan, got.startPrice, got.endPrice, got.balance, got.trades) == (4 * HOUR, 10, 15, 118, 2)
    assert [got.profit, got.relativeProfit, got.yearlyProfit, got.relativeYearlyProfit] == pytest.approx([18, 18, yearly, yearly])
    assert [got.market, got.alpha, got.relativeAlpha] == pytest.approx([50, -32, -32])
    risk = {r.result_id: r for r in imported.risk_metrics(spark, folder).collect()}
    profits = [100 * (118 / 96 - 1), -10]
    assert risk[1].sharpe == pytest.approx((yearly - 5) / statistics.stdev(profits))
    assert risk[1].downside == pytest.approx(-(100 / 2) ** 0.5) and risk[1].exposure == 0.75
    assert (risk[2].roundtrips, risk[2].sharpe, risk[2].exposure) == (0, None, None)
    deepest = imported.max_drawdown_per_result(spark, folder).where("result_id = 1").first()
    assert [deepest.market_drawdown, deepest.strat_drawdown] == pytest.approx([-0.25, -0.28])
    assert deepest.strat_trough_ts.minute == 0 and deepest.strat_trough_ts.timestamp() == at(2 * HOUR).timestamp()


def test_leaderboard_keeps_the_best_three(spark, folder):
    got = imported.run_leaderboard(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.result_id, r.strategy, r.params, r.relativeProfit) for r in got] == [
        (1, 3, "third", "{}", 9), (2, 4, None, None, 9), (3, 2, None, None, 5)]


def test_reruns_leave_no_old_rows_in_an_export(spark, tmp_path):
    """A result that moves to another market, or whose rerun has no rows, keeps nothing from before."""
    out = fresh_path(spark, "export-test")
    other = {**MARKET, "asset": "C d/é"}

    def export(*results):
        source = write_tables(spark, tmp_path / f"in{len(results)}{results[0]['asset'][:1]}{len(results[0]['body'])}", backtest_results=list(results))
        imported.export_results(spark, source, out)
        tables = {name: spark.read.option("mergeSchema", "true").parquet(f"{out}/{name}") for name in ("report", "joint")}
        return {name: sorted((r.result_id, r.asset) for r in t.select("result_id", "asset").collect()) for name, t in tables.items()}

    first = export(result(1, [1, 2], market=other), result(2, [1], market=MARKET))
    assert first == {"report": [(1, "C d/é"), (2, "A")], "joint": [(1, "C d/é"), (1, "C d/é"), (2, "A")]}
    moved = export(result(1, [1, 2, 3], market=MARKET))
    assert moved == {"report": [(1, "A"), (2, "A")], "joint": [(1, "A")] * 3 + [(2, "A")]}
    assert export(result(1, [], market=MARKET), result(2, [], market=MARKET))["joint"] == []
